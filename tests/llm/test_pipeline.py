"""The whole pipeline over small tables with odd rows."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from tillroll.llm import repeats, simhash

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, n_removed int, judged string"


def _prose(seed: str, words: int) -> str:
    """Invented words that no other seed has."""
    digest = "".join(hashlib.sha256(f"{seed}{i}".encode()).hexdigest() for i in range(words // 8 + 1))
    letters = digest.translate(str.maketrans("0123456789", "ghijklmnop"))
    return " ".join(letters[8 * i : 8 * i + 8] for i in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents; ``grubl`` stands for an insult."""
    passage, item = _prose("passage", 60), _prose("item", 20)
    near = _prose("near", 100).split()
    texts = {
        1: _prose("one", 50), 2: " ".join(near), 3: " ".join([*near[:50], "changed", *near[51:]]), 4: _prose("four", 30) + " " + passage,
        5: passage + " " + _prose("five", 30), 6: _prose("six", 40) + " " + item + " " + _prose("end", 10), 7: "you grubl grubl", 8: None, 9: "", 10: " \n",
    }
    texts |= {100 + i: ("such a grubl " if i % 2 else "such a garden ") + _prose(f"label{i}", 12) for i in range(60)}
    rows = [(i, t, "en", "made up", len(t or ""), "own", 5, "own") for i, t in texts.items()]
    rows += [rows[0], (None, _prose("none", 20), None, None, None, "own", 5, "own")]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, i % 2) for i in range(60)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts, passage, item


def test_every_document_is_kept_or_goes_for_a_reason(spark, folder):
    path, texts, passage, item = folder
    rows = corpus_pipeline.run(spark, path).collect()
    got = {r.doc_id: r for r in rows}
    insulting = {i for i, t in texts.items() if "grubl" in (t or "")}
    assert set(texts) - set(got) == insulting | {3}
    assert sorted(r.doc_id for r in rows if r.doc_id is not None and r.doc_id < 3) == [1, 1, 2] and None in got
    assert {(r.kept, r.n_removed, r.judged) for r in rows} == {("own", 5, "own")}
    # Tokens are parted by spaces; the last of a word says so.
    left = {i: "".join(r.decoded.split(" ")).replace("</w>", " ").split() for i, r in got.items()}
    assert left[4] == texts[4].split() and left[1] == texts[1].split()
    assert left[5][-30:] == texts[5].split()[-30:] and len(left[5]) <= 32
    assert left[6] == [w for w in texts[6].split() if w not in item.split()]
    assert all(got[i].n_tokens == 0 for i in (8, 9, 10))


def test_stages_keep_the_columns_and_accept_empty_tables(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder[0])
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.encode(spark, docs, folder[0]).count() == 0


def test_cutting_repeats_leaves_columns_of_the_same_names(spark):
    text = _prose("twice", 30)
    docs = spark.createDataFrame([(1, "a", text, 7), (2, "b", text + " end", 8), (3, "c", None, 9)], "doc_id int, kept string, text string, n_spans int")
    got = repeats.without_repeats(docs).orderBy("doc_id").collect()
    assert [(r.kept, r.n_spans) for r in got] == [("a", 7), ("b", 8), ("c", 9)]
    assert [r.text for r in got] == [text, " end", None]


def test_repeated_rows_have_a_fingerprint_each(spark):
    rows = [(1, "same words here"), (1, "same words here"), (1, "same words here"), (2, "others"), (2, None)]
    got = simhash.fingerprint_report(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(r.doc_id for r in got) == [1, 1, 1, 2, 2]
    assert len({r.fingerprint for r in got if r.doc_id == 1}) == 1


def test_cutting_repeats_takes_one_python_worker_a_task(spark):
    text = "é" * 60
    docs = spark.createDataFrame([(1, text), (2, "a" + text + "ü")], "doc_id int, text string")
    cut = repeats.without_repeats(docs)
    # The last character loses a byte that ends a repeated string, so it goes as well.
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "é", 2: "a"}
    # Each further evaluation in the same task holds a worker of its own.
    assert cut._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
