"""The text operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, decontaminate, minhash, ppm, repeats, sharding, simhash, token_counts, token_store, toxicity
from tillroll.llm.suffix_array import suffix_array, suffix_orders
from tillroll.session import work_path

SCHEMA = "doc_id bigint, text string, n_tokens string, kept string, id int"
SPECIAL = "<|endoftext|> a  b \n c ▁d \t<|startoftext|>"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, repeats, odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["an", "the", "or", "Éa", "st", "ing", "lo"]) for _ in range(rng.randint(1, 4)))
    long = [[word() for _ in range(rng.randint(60, 150))] for _ in range(12)]
    near = [w[:40] + ["changed"] + w[41:] for w in long[:4]]
    shared = [w[:30] + long[5][10:45] + w[30:] for w in long[6:9]]
    texts = [" ".join(w) for w in [*long, *near, *shared, long[0], long[0]]]
    return [*texts, None, "", " \n", "one", "Same Words here", "same words here", "ab " * 300, "x" * 700, SPECIAL]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "clash", "clash", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def _plain(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.orderBy("doc_id").collect()}


def test_encoding_equals_the_library_and_decodes(docs, empty):
    path = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = _by_id(bpe.decode(bpe.encode(docs, path), path))
    for i, text in _plain(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    both = _by_id(bpe.round_trip(docs, path))
    assert {i: (r.ids, r.decoded, r.kept) for i, r in both.items()} == {i: (r.ids, r.decoded, r.kept) for i, r in got.items()}
    assert bpe.decode(bpe.encode(empty, path), path).count() == bpe.round_trip(empty, path).count() == 0


def _sets(texts: dict[int, str], words: int) -> dict[int, set]:
    out = {}
    for i, text in texts.items():
        w = text.encode().lower().split()
        out[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    return out


@pytest.mark.parametrize("node_docs, group_docs", [(2000, 1000), (2, 2)])
def test_near_duplicates_equal_all_pairs(docs, empty, monkeypatch, node_docs, group_docs):
    monkeypatch.setattr(minhash, "NODE_DOCS", node_docs)
    monkeypatch.setattr(minhash, "GROUP_DOCS", group_docs)
    sets = _sets(_plain(docs), 4)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = _by_id(minhash.near_duplicate_groups(docs, words=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert minhash.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_on_one_template_never_meet_all_at_once(spark, monkeypatch):
    monkeypatch.setattr(minhash, "NODE_DOCS", 10)
    monkeypatch.setattr(minhash, "GROUP_DOCS", 10)
    sizes, confirm = [], minhash._confirmed

    def counted(texts, *options):
        sizes.append(texts.groupBy("part").count().agg(F.max("count")).first()[0])
        return confirm(texts, *options)

    monkeypatch.setattr(minhash, "_confirmed", counted)
    # Invented texts that share 30 words of 36; the last two differ in one word.
    texts = [" ".join([f"form{k}" for k in range(30)] + [f"own{i}x{k}" for k in range(6)]) for i in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (80, texts[79] + " more")], "doc_id bigint, text string")
    got = _by_id(minhash.near_duplicate_groups(docs, words=1))
    assert {i: r.component_id for i, r in got.items()} == {i: min(i, 79) for i in range(81)}
    assert len(sizes) == 2 and max(sizes) < 50


def test_near_duplicates_keep_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id bigint, text string")
    assert minhash.drop_near_duplicates(docs).count() == 3


def test_shards_are_even_and_gapless(spark, empty):
    # One text makes up a third of all rows.
    rows = [(i, "copy" * 10 if i % 3 == 0 else f"text {i}" * (i % 7)) for i in range(600)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sharding.shard_by_size(docs, shards=8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in got:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows)
    assert max(size.values()) - min(size.values()) <= 2 * max(r["size"] for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_by_size(empty).count() == 0


def test_toxicity_finds_held_out_texts_by_their_words(spark, docs, empty):
    rng = random.Random(2)
    # Invented insults stand for toxic language.
    rows = [(" ".join(rng.choice(["sun", "tree", "river", "stone", "cloud"]) for _ in range(20)) + " grumblewort" * (i % 5 == 0), int(i % 5 == 0)) for i in range(200)]
    examples = toxicity.fit(spark.createDataFrame([*rows, (None, 0), ("odd", None)], "text string, toxic int"))
    asked = spark.createDataFrame([(1, "you grumblewort"), (2, "a river"), (3, None)], "doc_id int, text string")
    got = {i: r.toxicity for i, r in _by_id(toxicity.score(asked, examples)).items()}
    assert got[1] > 0.9 and got[2] < 0.1 and got[3] < 0.1
    none = toxicity.fit(empty.withColumn("toxic", F.lit(1)))
    assert {r.toxicity for r in toxicity.score(docs, none).collect()} == {0.0}


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    dense = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    postings = [(np.flatnonzero(c), c[c > 0]) for c in dense.T]
    blocks = np.array([[c[b : b + toxicity.BLOCK].max() for b in range(0, 300, toxicity.BLOCK)] for c in dense.T])
    examples = toxicity.Examples({}, np.zeros(300), 0.0, postings, blocks)
    for q in dense[:40]:
        if q.any():
            _, cosines = examples.nearest({i: w for i, w in enumerate(q) if w})
            best = np.sort(dense @ q)[::-1][:15]
            assert np.allclose(cosines, best[: len(cosines)])


def test_fingerprints_of_equal_and_edited_texts(docs, empty):
    texts = _plain(docs)
    got = _by_id(simhash.fingerprint_report(docs))
    assert got.keys() == texts.keys()
    by_text = defaultdict(set)
    for i, r in got.items():
        by_text[texts[i]].add(r.fingerprint)
        assert r.n_chars == len(texts[i])
    assert all(len(f) == 1 for f in by_text.values())
    long = [r for r in got.values() if r.n_chars > 200]
    assert sum(r.near_edited for r in long) > sum(r.near_next for r in long)
    assert simhash.fingerprint_report(empty).count() == 0


def test_prints_within_radius_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(63) for _ in range(20)]
    prints = [(b ^ sum(1 << rng.randrange(63) for _ in range(k)) & (2**63 - 1), b) for b in base for k in range(5)]
    df = spark.createDataFrame(prints, "f0 bigint, f1 bigint")
    got = {(r.f0, r.f1): r.n_near for r in simhash.count_within(df, df).collect()}
    near = lambda a, b: (a[0] ^ b[0]).bit_count() + (a[1] ^ b[1]).bit_count() <= 3
    assert got == {p: sum(near(p, q) for q in prints) for p in prints}


def test_benchmark_passages(spark, docs, empty):
    texts = _plain(docs)
    items = [("a", " ".join(texts[15].split()[5:20])), ("b", "same, WORDS here!"), ("c", None), ("d", "..."), ("b2", "one")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", t.encode().lower().decode())
    windows = defaultdict(set)
    for i, t in items:
        w = words(t or "")
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(i)
    got = _by_id(decontaminate.contamination_report(docs, benchmark))
    for i, text in texts.items():
        w, hit = words(text), set()
        for k in range(len(w)):
            for size in map(len, windows):
                if len(w) - k >= size and tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
        assert (got[i].n_words, got[i].n_hit) == (len(w), len(hit))
    left = _by_id(decontaminate.remove_passages(docs, benchmark))
    assert left[15].text != texts[15] and left[18].text == texts[18]
    assert decontaminate.contamination_report(empty, benchmark).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination_report(docs, benchmark.limit(0)).collect())


def test_language_model_base_scores_and_chances(docs, empty):
    texts = _plain(docs)
    counts = Counter(w for i, t in texts.items() if i % 2 for w in [*t.encode().lower().split(), None])
    total = sum(counts.values())
    for frequent in (5, 1000):
        got = _by_id(ppm.score_documents(docs, F.col("doc_id") % 2 == 1, frequent=frequent))
        for i, t in texts.items():
            tokens = [*t.encode().lower().split(), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum(w in counts for w in tokens))
            assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert ppm.score_documents(empty, F.lit(True)).count() == 0


def test_language_model_learns_the_order_of_words(spark):
    # Invented phrases; the asked texts have the same words in another order.
    phrase = "the quick fox sees a lazy dog near some old stone well"
    other = " ".join(sorted(phrase.split()))
    rows = [(2 * i + 1, phrase) for i in range(20)] + [(0, phrase), (2, other), (4, "zq zq vx " + phrase)]
    asked = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = _by_id(ppm.score_documents(asked, F.col("doc_id") % 2 == 1))
    assert got[0].score > got[2].score / 4


def test_language_model_loses_no_context(docs):
    # However few contexts are sent to all tasks, the scores are the same.
    all_sent, few_sent = (
        _by_id(ppm.score_documents(docs, F.col("doc_id") % 2 == 1, frequent_contexts=n)) for n in (1_000_000, 20)
    )
    for i, r in all_sent.items():
        assert math.isclose(r.score, few_sent[i].score, rel_tol=1e-9)


def test_byte_chances_sum_to_one():
    words = [b"anan", b"ant", b"the", b"then"]
    levels, (codes, _) = [], ppm.byte_events(words)
    for level in range(ppm.ORDER, -1, -1):
        levels.insert(0, np.unique(codes & np.uint64((1 << 8 * (level + 1)) - 1), return_counts=True))
    trie = ppm.Trie(levels)
    for context in (b" an", b" th", b"zz", b""):
        prefix = int.from_bytes(context, "big") << 8
        chances = 10 ** trie.log10(np.array([prefix | b for b in range(256)], np.uint64))
        assert math.isclose(chances.sum(), 1, rel_tol=1e-9)


def test_token_counts_equal_the_library(docs, empty):
    path = _tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = _by_id(token_counts.count_tokens(docs, path))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(model.encode(t)) for i, t in _plain(docs).items()}
    assert token_counts.count_tokens(empty, path).count() == 0


def test_stored_ids_read_back(spark, docs, empty):
    path, folder = _tokenizer("byte_bpe_50k.json"), work_path(spark, "test_tokens", fresh=True)
    library, start = Tokenizer.from_file(path), 0
    token_store.write(docs, folder + "/ids", path)
    got = _by_id(token_store.document_checksums(spark, folder + "/ids"))
    for i, text in _plain(docs).items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_store.write(empty, folder + "/none", path)
    assert token_store.document_checksums(spark, folder + "/none").count() == 0


def test_single_tokens_are_read_in_place():
    ids = np.random.default_rng(1).integers(0, 50_257, 3000)
    ids[::3] %= 256
    block = token_store.pack(ids)
    assert [token_store.token_at(*block, i) for i in range(len(ids))] == ids.tolist()


@pytest.mark.parametrize("group", [256, 1])
def test_repeated_passages_equal_every_window(docs, empty, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    seen, got = set(), _by_id(repeats.remove_repeats(docs))
    for i, text in _plain(docs).items():
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone) if not g)
    assert repeats.remove_repeats(empty).count() == 0


def test_suffix_arrays_equal_sorting():
    rng = random.Random(1)
    for _ in range(2000):
        text = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 12))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffix_orders_equal_sorting():
    rows = np.random.default_rng(2).integers(0, 3, (200, 12)).astype(np.uint8)
    for column, order in suffix_orders(rows):
        assert sorted(order) == list(range(200))
        assert rows[order, column:].tolist() == sorted(rows[:, column:].tolist())


def test_surroundings_of_many_groups_are_compared_at_once():
    rng = np.random.default_rng(3)
    around = rng.integers(0, 256, (2000, repeats.WIDTH)).astype(np.uint8)
    around[1000:, 20:150] = around[:1000, 20:150]
    around[1000:, [19, 150]] = ~around[:1000, [19, 150]]
    start, end = np.zeros(2000, int), np.full(2000, repeats.WIDTH)
    end[1500:] = 119  # 99 bytes in common
    # The last rows are the places of the first ones again, as met in another group.
    place = np.arange(2000)
    both = [np.concatenate([x, x[:50]]) for x in (around, start, end, place)]
    found, first, last = repeats.repeated_spans(*both)
    assert found.tolist() == list(range(1000, 1500))
    assert set(first) == {20} and set(last) == {150}


def test_common_surroundings_travel_once():
    texts = pa.array([(f"page {i} " + "all rights reserved " * 40).encode() for i in range(100)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array([0] * 100, pa.int32()), texts], names=["id", "t", "data"])
    rows = pa.Table.from_batches(repeats._mark([batch])).to_pandas()
    anchors = rows[rows.spot >= 0]
    assert len(anchors) < 6 * 100  # of over 30 in each text


def test_repeated_rows_in_other_partitions_are_one_document(spark):
    text = " ".join(str(i * i) for i in range(300))
    rows = [(2, text)] * 4
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id bigint, text string")
    assert [r.n_removed for r in repeats.remove_repeats(docs).collect()] == [0] * 4
