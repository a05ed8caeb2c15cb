"""Toxicity of documents by their nearest labelled examples.

``fit`` draws at most about ``max_examples`` labelled documents, chooses the
``vocabulary`` terms that go most clearly with one of the labels, and keeps each
example as a TF-IDF vector of unit length over them.  Terms are words and their
first four letters, which stand for inflected forms.

``score`` finds the ``NEIGHBOURS`` examples with the largest cosine.  The inverted
index lists the examples of each term in blocks and knows each term's largest
weight per block.  These give a bound on any cosine within a block; blocks are
searched from the highest bound down until none can hold a nearer example, so the
result is exact.  Neighbours vote with the square of their cosine, against the
share of toxic examples among those without any of the terms.  That share is
also the score of a text without terms, an empty one too.

Without labelled examples of both kinds every score is the share of toxic ones,
or 0.  Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import WordCache, doc_text, materialize

WORD = re.compile(r"[^\W\d_]+")
NEIGHBOURS = 15
BLOCK = 64
#: Weight of the vote that all texts share.
PRIOR_WEIGHT = 0.05


def terms(text: str) -> Counter:
    """Words of a text, and ``~`` with the first letters of the longer ones."""
    words = Counter(WORD.findall(text.lower()))
    stems: Counter = Counter()
    for word, n in words.items():
        if len(word) > 4:
            stems["~" + word[:4]] += n
    return words + stems


@dataclass
class Examples:
    """Labelled examples in an inverted index with block maxima."""

    weight: dict[str, tuple[int, float]]  # term: number and inverse document frequency
    label: np.ndarray
    prior: float
    postings: list[tuple[np.ndarray, np.ndarray]]  # by term: examples, weights
    block_max: np.ndarray  # term by block

    def nearest(self, vector: dict[int, float], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosines over 0, and these."""
        numbers, weights = np.array([*vector], int), np.array([*vector.values()])
        bounds = weights @ self.block_max[numbers]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        ids, cosines, done, step = np.zeros(0, int), np.zeros(0), 0, 8
        while done < len(order):
            if len(cosines) == k and bounds[order[done]] < cosines[-1]:
                break
            blocks = np.zeros(self.block_max.shape[1], bool)
            blocks[order[done : done + step]] = True
            found = np.zeros(len(self.label))
            for t, w in zip(numbers, weights):
                examples, own = self.postings[t]
                inside = blocks[examples // BLOCK]
                found[examples[inside]] += w * own[inside]
            hit = np.flatnonzero(found)
            ids, cosines = np.concatenate([ids, hit]), np.concatenate([cosines, found[hit]])
            best = np.lexsort((ids, -cosines))[:k]
            ids, cosines = ids[best], cosines[best]
            done, step = done + step, step * 2
        return ids, cosines

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        """The unit TF-IDF vector over known terms."""
        known = [(*self.weight[t], n) for t, n in counts.items() if t in self.weight]
        size = sum((idf * (1 + np.log(n))) ** 2 for _, idf, n in known) ** 0.5
        return {i: idf * (1 + np.log(n)) / size for i, idf, n in known}

    def score(self, counts: dict[str, int]) -> tuple[float, list[int]]:
        """Chance that a text is toxic, and the numbers of the nearest examples."""
        vector = self.vector(counts)
        if not vector:
            return self.prior, []
        ids, cosines = self.nearest(vector)
        votes = cosines**2
        return float((votes @ self.label[ids] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)), ids.tolist()


def drawn(labels: DataFrame, max_examples: int = 20_000, id_col: str = "doc_id", label_col: str = "toxic") -> DataFrame:
    """About ``max_examples`` rows of ``labels`` (ids with labels 0 and 1), chosen by a
    hash of the id before any text is read, so that a rerun has the same examples."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, label_col)
    share = min(1.0, max_examples / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))


def fit(labelled: DataFrame, max_examples: int = 20_000, vocabulary: int = 3_000, text_col: str = "text", label_col: str = "toxic") -> Examples:
    """Examples from ``labelled``, a table of texts with labels 0 and 1."""

    def term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [terms(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([[*c] for c in counts], pa.list_(pa.string())), pa.array([[*c.values()] for c in counts], pa.list_(pa.int64()))],
                names=["label", "terms", "n"],
            )

    rows = labelled.where(F.col(label_col).isin(0, 1)).select(doc_text(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, max_examples / max(rows.count(), 1))
    sample = materialize(rows.sample(share, seed=11).mapInArrow(term_rows, "label int, terms array<string>, n array<bigint>"))
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share_toxic = toxic / max(toxic + clean, 1)
    if not toxic or not clean:
        return Examples({}, np.zeros(0), share_toxic, [], np.zeros((0, 0)))
    # Evidence that a term goes with toxic texts: log-likelihood against chance,
    # beyond what the best of so many terms would reach by chance.
    found = materialize(
        sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("t"))
    )
    t, n = F.col("t"), F.col("n")
    clean_part = F.when(t < n, (n - t) * F.log((n - t) / n / (1 - share_toxic))).otherwise(0.0)
    evidence = t * F.log(t / n / share_toxic) + clean_part
    chosen = (
        found.where(t / n > share_toxic)
        .withColumn("evidence", evidence)
        .where(F.col("evidence") > float(np.log(found.count() + 1)) + 1)
        .orderBy(F.desc("evidence"), "term").limit(vocabulary).collect()
    )
    weight = {r["term"]: (i, float(np.log((toxic + clean + 1) / r["n"]))) for i, r in enumerate(chosen)}
    held = F.array(*[F.lit(x) for x in weight]) if weight else F.array().cast("array<string>")
    pairs = F.filter(F.arrays_zip("terms", "n"), lambda x: F.array_contains(held, x["terms"]))
    examples = sample.select("label", pairs.alias("pairs")).where(F.size("pairs") > 0).collect()  # at most ``max_examples`` short rows
    bare = toxic + clean - len(examples)
    prior = (toxic - sum(r["label"] for r in examples) + share_toxic) / (bare + 1)
    label = np.array([r["label"] for r in examples], float)
    index = Examples(weight, label, prior, [], np.zeros((len(weight), len(examples) // BLOCK + 1)))
    lists: list[list[tuple[int, float]]] = [[] for _ in weight]
    for i, r in enumerate(examples):
        for term, w in index.vector({p["terms"]: p["n"] for p in r["pairs"]}).items():
            lists[term].append((i, w))
            index.block_max[term, i // BLOCK] = max(index.block_max[term, i // BLOCK], w)
    index.postings = [(np.array([i for i, _ in x], int), np.array([w for _, w in x])) for x in lists]
    return index


def score(docs: DataFrame, examples: Examples, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Adds ``score_col``, from 0 to 1, higher for texts likelier to be toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(examples)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = sent.value
        # Which term numbers a word brings: its own and that of its first letters.
        of_word = WordCache(lambda w: tuple(t for t in (w, "~" + w[:4] if len(w) > 4 else "") if t in known.weight), limit=100_000)
        for texts in batches:
            out = []
            for text in texts:
                counts: Counter = Counter()
                for word in WORD.findall((text.as_py() or "").lower()):
                    if found := of_word[word]:
                        counts.update(found)
                out.append(known.score(counts)[0])
            yield pa.array(out, pa.float64())

    return docs.withColumn(score_col, scored.asNondeterministic()(F.col(text_col).cast("string")))
