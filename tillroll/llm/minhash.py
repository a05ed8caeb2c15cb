"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles.  Two are linked when their Jaccard
similarity reaches the threshold, and linked documents form groups.

1. Each text gives its set's hash, ``COORDINATES`` minwise tokens (a byte of
   each) and the first chosen token of every tree.  Equal sets become one
   representative, so copies cost nothing more.
2. In every tree a node holds the documents that share the tokens chosen so
   far.  Small nodes are compared exhaustively.  In a large node all documents
   are compared with one pivot: those nearly equal to it are done, since by the
   triangle inequality whatever is linked to them is close to the pivot too.
   The rest branch by further tokens, on average 1 / threshold of them, so a
   similar pair is expected to stay together in some branch.  ``trees``
   independent trees bring recall to 1 - (1 - threshold) ** trees or more for a
   pair at the threshold.
3. The comparisons up to here estimate similarity with a wide margin and only
   form candidate groups.  Within those, links are confirmed on the full sets of
   shingles.  A group of more than ``GROUP_DOCS`` is dealt out in parts that
   share the group's first document.  Whatever isn't connected to it there is
   compared with the whole group, in pairs of blocks of about ``NODE_DOCS``, so
   that no task holds more than two blocks of a group at once.

Texts without words are linked with nothing.  Rows that repeat an id count as one
document.  A row without an id can't be named as a copy: it stays, without a
group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import materialize
from tillroll.llm.components import components
from tillroll.llm.shingles import mixed, shingle_sets, text_slices

COORDINATES = 64
#: What one task compares exhaustively in a fraction of a second.
NODE_DOCS = 2000
GROUP_DOCS = 1000
MARGIN = 0.2
_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 63, COORDINATES + 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = [f"s{i}" for i in range(COORDINATES // 8)]


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def sketches(docs: DataFrame, text_col: str, words: int, trees: int) -> DataFrame:
    """Adds ``sketch``: the set's size and two hashes, its minwise bytes packed
    in whole numbers, and its root node in every tree."""
    fields = "n bigint, h1 bigint, h2 bigint, " + ", ".join(f"{s} bigint" for s in _SIGNATURE)

    @F.arrow_udf(f"struct<{fields.replace(' bigint', ':bigint')}, roots:array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_sketch(shingle_sets(some, words), trees) for some in text_slices(texts)])

    return docs.withColumn("sketch", sketch.asNondeterministic()(F.col(text_col).cast("string")))


def _sketch(sets: list[np.ndarray], trees: int) -> pa.Array:
    sizes = np.array([len(s) for s in sets])
    filled = np.flatnonzero(sizes)
    mins = np.zeros((len(sets), COORDINATES + trees), np.uint64)
    hashes = np.zeros((2, len(sets)), np.uint64)
    if len(filled):
        all_hashes = np.concatenate(sets)
        starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        for k in range(COORDINATES + trees):
            mins[filled, k] = np.minimum.reduceat(all_hashes * _MULTIPLIERS[k], starts)
        hashes[0, filled] = np.add.reduceat(mixed(all_hashes), starts)
        hashes[1, filled] = np.add.reduceat(mixed(all_hashes ^ _MULTIPLIERS[0]), starts)
    mins = mixed(mins)
    packed = _signed(mins[:, :COORDINATES].astype(np.uint8)).reshape(len(sets), -1)
    roots = _signed(mixed(mins[:, COORDINATES:] + np.arange(trees, dtype=np.uint64)))
    ends = np.arange(len(sets) + 1, dtype=np.int32) * trees
    columns = [sizes, *_signed(hashes), *packed.T]
    return pa.StructArray.from_arrays(
        [pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns]
        + [pa.ListArray.from_arrays(pa.array(ends), pa.array(roots.ravel()))],
        names=["n", "h1", "h2", *_SIGNATURE, "roots"],
    )


def grouped_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by their first column, in tables that never part equal keys,
    with the places where a new key begins (and the end)."""
    held: list[pa.RecordBatch] = []

    def table(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = rows.column(0).to_numpy()
        return rows, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[0].column(0)[0].as_py() != keys[0]:
            if first := [*held, *[batch.slice(0, cut)] * bool(cut)]:
                yield table(pa.Table.from_batches(first))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield table(pa.Table.from_batches(held))


def _roots_of(n: int, reach: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the first one connected to it.  ``reach(i, rest)``
    tells which of ``rest`` are linked to ``i``.  Connected items leave ``rest``,
    so a dense group costs few comparisons."""
    root, rest = np.arange(n), np.arange(1, n)
    for start in range(n):
        if root[start] != start:
            continue
        rest, queue = rest[rest != start], [start]
        while queue and len(rest):
            found = reach(queue.pop(), rest)
            root[rest[found]] = start
            queue += rest[found].tolist()
            rest = rest[~found]
        if not len(rest):
            break
    return root


def _candidate_links(reps: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that connect all representatives whose estimated
    similarity comes near the threshold."""
    close = round((threshold - MARGIN) * COORDINATES)
    equal = COORDINATES - 3

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in grouped_rows(batches):
            ids = rows.column("id").to_numpy()
            tokens = np.column_stack([rows.column(s).to_numpy() for s in _SIGNATURE]).view(np.uint8)
            a, b = [], []
            for start, stop in zip(bounds, bounds[1:]):
                if stop - start > 1:
                    own = tokens[start:stop]
                    root = _roots_of(len(own), lambda i, rest: (own[rest] == own[i]).sum(axis=1) >= close)
                    linked = np.flatnonzero(root != np.arange(len(own)))
                    a.append(ids[start + linked])
                    b.append(ids[start + root[linked]])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], names=["a", "b"])

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, pivot = (
                np.column_stack([batch.column(p + s).to_numpy() for s in _SIGNATURE]).view(np.uint8) for p in ("", "p_")
            )
            same = (own == pivot).sum(axis=1)
            node = batch.column("node").to_numpy().view(np.uint64)
            # Which tokens branch depends on the node alone; the first always does.
            for k in range(2):
                lot = mixed(node + np.uint64(k + 1))
                token = own[np.arange(len(own)), lot % np.uint64(COORDINATES)]
                child = mixed(lot + token)
                goes_on = (same < equal) & ((k == 0) | (lot >> np.uint64(32) < np.uint64((1 / threshold - 1) * (1 << 32))))
                linked = (same >= close) & (k == 0)
                mask = goes_on | linked
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(_signed(child)[mask]),
                        batch.column("id").filter(pa.array(mask)),
                        *[batch.column(s).filter(pa.array(mask)) for s in _SIGNATURE],
                        batch.column("pivot").filter(pa.array(mask)),
                        pa.array(linked[mask]),
                        pa.array(goes_on[mask]),
                    ],
                    names=["node", "id", *_SIGNATURE, "pivot", "linked", "goes_on"],
                )

    columns = ["node", "id", *_SIGNATURE]
    nodes = reps.select(F.explode("roots").alias("node"), "id", *_SIGNATURE)
    schema = ", ".join(f"{c} bigint" for c in columns)
    found = None
    while True:
        large = materialize(
            nodes.groupBy("node")
            .agg(F.count("*").alias("size"), F.min("id").alias("pivot"))
            .where(F.col("size") > NODE_DOCS)
            .drop("size")
        )
        more = not large.isEmpty()
        small = nodes.join(large, "node", "left_anti") if more else nodes
        links = small.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a bigint, b bigint")
        found = links if found is None else found.unionByName(links)
        if not more:
            return found
        pivots = large.join(reps.select(F.col("id").alias("pivot"), *[F.col(s).alias("p_" + s) for s in _SIGNATURE]), "pivot")
        nodes = materialize(
            nodes.join(pivots, "node").mapInArrow(branch, f"{schema}, pivot bigint, linked boolean, goes_on boolean")
        )
        found = found.unionByName(nodes.where("linked and id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        nodes = nodes.where("goes_on").select(*columns)


def _confirmed(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """``(part, id, root)``: within each part, the first document to which each
    one is connected by links confirmed on full sets.  ``texts`` has ``part``,
    ``place``, ``id`` and ``text``."""
    exact = Fraction(str(threshold))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in grouped_rows(batches):
            ids, texts = rows.column("id").to_numpy(), rows.column("text").combine_chunks()
            for start, stop in zip(bounds, bounds[1:]):
                sets = [s for some in text_slices(texts.slice(start, stop - start)) for s in shingle_sets(some, words)]
                sizes = np.array([len(s) for s in sets])
                _, number = np.unique(np.concatenate(sets), return_inverse=True)
                ends = np.concatenate([[0], np.cumsum(sizes)])

                def linked(i: int, rest: np.ndarray) -> np.ndarray:
                    marked = np.zeros(number.max() + 1, np.int64)
                    marked[number[ends[i] : ends[i + 1]]] = 1
                    if len(rest) * 4 < len(sets):
                        both = np.array([marked[number[ends[j] : ends[j + 1]]].sum() for j in rest])
                    else:
                        both = np.add.reduceat(marked[number], ends[:-1])[rest]
                    union = sizes[i] + sizes[rest] - both
                    return both * exact.denominator >= union * exact.numerator

                root = _roots_of(len(sets), linked)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part").slice(start, stop - start).combine_chunks(), pa.array(ids[start:stop]), pa.array(ids[start + root])],
                    names=["part", "id", "root"],
                )

    return (
        texts.repartition("part")
        .sortWithinPartitions("part", "place", "id")
        .select("part", "id", "text")
        .mapInArrow(confirm, "part bigint, id bigint, root bigint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    trees: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id of the group) and ``kept`` (true for that document)."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = materialize(sketches(texts, "text", words, trees).select("id", "sketch.*"))
    reps = materialize(
        sketched.where("n > 0 and id is not null")
        .groupBy("h1", "h2")
        .agg(F.min("id").alias("id"), *[F.min(s).alias(s) for s in _SIGNATURE], F.min("roots").alias("roots"))
    )
    grouped = reps.select("h1", "h2", "id").join(_linked(texts, reps, words, threshold), "id", "left")
    grouped = grouped.select("h1", "h2", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketched.select("id", "n", "h1", "h2").join(grouped, ["h1", "h2"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _linked(texts: DataFrame, reps: DataFrame, words: int, threshold: float) -> DataFrame:
    """``(id, component)`` of the representatives in groups of several."""
    candidates = materialize(components(_candidate_links(reps, threshold)))
    parts = candidates.groupBy("component").agg(F.ceil(F.count("*") / GROUP_DOCS).alias("parts"))
    placed = candidates.join(parts, "component").withColumn("share", F.pmod(F.xxhash64("id"), F.col("parts")))
    first, shares = F.col("id") == F.col("component"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = placed.where(~first).unionByName(placed.where(first).withColumn("share", shares))

    def confirmed(rows: DataFrame) -> DataFrame:
        part = F.xxhash64("component", "share").alias("part")
        place = F.when(first, 0).otherwise(1).alias("place")
        return materialize(_confirmed(rows.join(texts, "id").select(part, place, "id", "text"), words, threshold))

    roots = confirmed(dealt)
    connected = F.col("root") == F.col("component")
    split = placed.where("parts > 1").select("component", "id").join(roots.select("id", "root").distinct(), "id")
    blocks = (
        split.groupBy("component")
        .agg(F.ceil(F.count_if(~connected) / NODE_DOCS).alias("apart"), F.ceil(F.count_if(connected) / NODE_DOCS).alias("joined"))
        .where("apart > 0")
    )
    blocks = materialize(blocks)
    if blocks.isEmpty():
        return roots.where("id <> root").select("id", F.col("root").alias("component"))
    # Blocks of documents apart from the group's first one come before those of
    # documents connected to it, which needn't meet each other again.
    lot, count = F.xxhash64("id", F.lit(1)), F.col("apart") + F.col("joined")
    block = F.when(connected, F.col("apart") + F.pmod(lot, "joined")).otherwise(F.pmod(lot, "apart"))
    others = F.sequence(F.lit(0).cast("bigint"), F.when(connected, F.col("apart")).otherwise(count) - 1)
    met = split.join(blocks, "component").select("component", "id", block.alias("block"), count.alias("count"), F.explode(others).alias("other"))
    pair = F.least("block", "other") * F.col("count") + F.greatest("block", "other")
    again = confirmed(met.where("block <> other").select("component", "id", pair.alias("share")))
    return components(roots.unionByName(again).select(F.col("id").alias("a"), F.col("root").alias("b")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    groups = near_duplicate_groups(docs, id_col=id_col, **options)
    gone = materialize(groups.where("not kept").select(id_col).distinct())
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
