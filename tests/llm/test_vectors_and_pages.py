"""Embedding and address operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fixed_point, jobs, url_filter, vector_codes, whitening
from tillroll.llm.url_filter import Rule

SCHEMA = "vec_id bigint, embedding array<float>, label int, x string, white string, coded string, dims int"


def _vectors(dims: int = 6, count: int = 90) -> list[list | None]:
    """Invented vectors: correlated ones, copies, and ones that can't be used."""
    rng = random.Random(8)
    base = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(3)]
    good = [[sum(rng.gauss(0, 0.3) * b[i] for b in base) + rng.gauss(0, 0.05) for i in range(dims)] for _ in range(count)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [None] * dims, [*good[0][:-1], None], [*good[0][:-1], nan], [*good[0][:-1], -inf], good[0][:-1]]
    return [*odd, *good, *good[:9], *[good[3]] * 30, [0.0] * dims, [-1.0] * dims]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(5 * i, v, None if i % 7 == 0 else i % 3, "a", "b", "c", 1) for i, v in enumerate(_vectors())]
    return spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(5).cache()


def _usable(vectors, scale: int) -> list[tuple[int, list[int]]]:
    rows = [(r.vec_id, r.embedding) for r in vectors.orderBy("vec_id").collect()]
    whole = [(i, v) for i, v in rows if v and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)]
    return [(i, [math.floor(scale * c) for c in v]) for i, v in whole]


def test_bit_slices_give_exact_sums():
    rng = np.random.default_rng(3)
    for high, rows in ((2, 1), (300, 130), (2**40, 65), (2**61, 64)):
        x = rng.integers(-high, high, (rows, 5))
        sums, products = whitening.exact_sums(x)
        plain = x.astype(object)
        assert sums.tolist() == plain.sum(axis=0).tolist()
        assert products.tolist() == (plain.T @ plain).tolist()


def test_whitening_equals_a_dense_computation(vectors):
    rows = _usable(vectors, 256)
    distinct = np.array(sorted({tuple(x) for _, x in rows}), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.astype(float).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    fitted = whitening.fit(vectors, components=4)
    assert fitted.n == n and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values[:4] / values.sum())
    got = whitening.whiten(vectors, fitted).select("vec_id", "white.*", "x", "dims").orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == [i for i, _ in rows]
    for r, (_, x) in zip(got, rows):
        plain = (np.array(x) - sums.astype(float) / n) @ axes[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(r.whitened), np.abs(plain))
        assert int(r.deviation) == sum((n * a - int(s)) ** 2 for a, s in zip(x, sums))
        assert (r.x, r.dims) == ("a", 1)


def test_whitening_of_wide_entries_stays_exact(spark):
    rows = [(i, [float(i * 2**40), float(i * i)]) for i in range(6)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    fitted = whitening.fit(df, scale=1)
    x = np.array([[int(c) for c in v] for _, v in rows], object)
    assert fitted.sums.tolist() == x.sum(axis=0).tolist()
    got = whitening.whiten(df, fitted).orderBy("vec_id").collect()
    assert [int(r.white.deviation) for r in got] == [((6 * v - fitted.sums) ** 2).sum() for v in x]


def _plain_codes(rows: list[list[int]], parts: int, size: int, rounds: int):
    """Codes by measuring every entry."""
    x = [np.array_split(np.array(r), parts) for r in rows]
    books = [[x[i][p].tolist() for i in range(min(size, len(x)))] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((int(a) - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p in range(parts):
            groups: dict[int, list] = {}
            for row in x:
                groups.setdefault(nearest(row[p], books[p])[0], []).append(row[p])
            for k, own in groups.items():
                books[p][k] = [int(sum(map(int, c))) // len(own) for c in zip(*own)]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in x]
    return books, [([k for k, _ in f], sum(d for _, d in f)) for f in found]


@pytest.mark.parametrize("parts, size", [(2, 16), (4, 70), (6, 3)])
def test_codes_equal_measuring_every_entry(vectors, parts, size):
    rows = _usable(vectors, 4096)
    books, expected = _plain_codes([x for _, x in rows], parts, size, rounds=3)
    fitted = vector_codes.fit(vectors, "vec_id", parts=parts, entries=size, rounds=3)
    assert [b.tolist() for b in fitted.entries] == books
    coded = vector_codes.encode(vectors, fitted)
    got = sorted((r.vec_id, r.coded.code, int(r.coded.error)) for r in coded.collect())
    assert got == sorted((i, code, error) for (i, _), (code, error) in zip(rows, expected))
    back = vector_codes.decode(coded, fitted, "coded.code", "again").select("coded", "again").first()
    assert back.again == [c / 4096 for book, k in zip(books, back.coded.code) for c in book[k]]


def test_nearest_entry_of_wide_vectors(spark):
    rows = [(i, [float((-1) ** i * i * 2**33), 1.0]) for i in range(12)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    _, expected = _plain_codes([[int(c) for c in v] for _, v in rows], 1, 4, 2)
    fitted = vector_codes.fit(df, "vec_id", parts=1, entries=4, rounds=2, scale=1)
    got = vector_codes.encode(df, fitted).orderBy("vec_id").collect()
    assert [(r.coded.code, int(r.coded.error)) for r in got] == expected


def test_no_usable_vectors_give_no_rows(spark):
    for rows in ([], [(1, None), (2, []), (3, [None])]):
        df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
        assert fixed_point.shape(df, "embedding", 256)[0] == 0
        assert whitening.whiten(df, whitening.fit(df)).select("white.whitened").where(F.size("whitened") > 0).count() == 0
        assert vector_codes.encode(df, vector_codes.fit(df, "vec_id")).count() == 0


PAGES = [
    # Invented addresses.
    ("http://a.shop.example/en/1?x=1#y", "a.shop.example", "/en/1", "example/en/"),
    ("HTTPS://A.Shop.EXAMPLE/EN/1", "a.shop.example", "/EN/1", None),
    ("http://shop.example/en/12", "shop.example", "/en/12", "shop.example/en/12"),
    ("http://notshop.example?/en/12", "notshop.example", "", None),
    ("http://myexample/en/1", "myexample", "/en/1", None),
    ("ftp://é.test#/a", "é.test", "", None),
    ("http://x://y/z\n/w", "x:", "//y/z\n/w", None),
    ("no address", "", "", None),
    ("http://", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def test_addresses_and_rules(spark):
    rules = [Rule("example", "/en/", True), Rule("shop.example", "/en/12", False)]
    rows = [(i, url, "clash", "clash") for i, (url, *_) in enumerate(PAGES)] * 2
    df = spark.createDataFrame(rows, "page_id bigint, url string, host string, page string")
    got = url_filter.judge(df, F.lit(None), rules).orderBy("page_id").collect()
    assert [(r.judged.host, r.judged.path, r.judged.rule) for r in got[::2]] == [tuple(p[1:]) for p in PAGES]
    assert [r.page_id for r in got if not r.judged.allow] == [2, 2]
    assert {(r.host, r.page) for r in got} == {("clash", "clash")}
    assert url_filter.judge(df.limit(0), F.lit(1), rules).count() == 0


def test_shares_are_shrunk_towards_the_domain(spark):
    """Hosts of one domain are mostly bad, those of another mostly good."""
    rng, rows = random.Random(1), []
    for domain, share in (("bad.example", 0.1), ("good.example", 0.9), ("mixed.co.uk", 0.5)):
        for host in range(30):
            for _ in range(6 if host else 400):
                rows.append((f"http://h{host}.{domain}/", int(rng.random() < share)))
        rows.append((f"http://unseen.{domain}/", None))
    df = spark.createDataFrame(rows, "url string, good int")
    known = {r.host: r for r in url_filter.reputations(df, F.col("good"), url_filter.host_of(F.col("url"))).collect()}
    assert known["h1.mixed.co.uk"].domain == "mixed.co.uk" and known["h1.mixed.co.uk"].suffix == "co.uk"
    for r in known.values():
        raw = r.good / r.n if r.n else None
        domain = {"bad.example": 0.1, "good.example": 0.9, "mixed.co.uk": 0.5}[r.domain]
        assert abs(r.share - domain) < 0.12
        assert raw is None or abs(r.share - domain) <= abs(raw - domain) + 0.03
        draws = np.random.default_rng(2).beta(r.a, r.b, 20_000)
        assert abs(draws.mean() - r.share) < 0.02
    allowed = {r.judged.host: r.judged.allow for r in url_filter.judge(df, F.col("good"), least_good=0.3).collect()}
    assert {h for h, ok in allowed.items() if not ok} == {h for h in known if h.endswith("bad.example")}


def test_named_jobs_on_odd_tables(spark, odd_dir):
    white = jobs.whitened_embeddings(spark, odd_dir)
    codes = jobs.embedding_codes(spark, odd_dir)
    kept = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where(fixed_point.usable("embedding", 4096)).count()
    assert white.count() == 4 * kept and codes.count() == kept
    by_label = codes.agg(F.sum("error")).first()[0]
    assert by_label == sum(r[0] for r in codes.join(spark.read.parquet(f"{odd_dir}/embeddings.parquet"), "vec_id").groupBy("label").agg(F.max("label_error").alias("e")).select("e").collect())
    pages = jobs.page_verdicts(spark, odd_dir)
    assert pages.count() == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    rules = {r.rule: r.verdict for r in pages.where("rule is not null").collect()}
    assert set(rules) <= {"org/", "example.org/es/", "example.org/en/1", "com/fr/", "com/de/"}
    assert all((v == "allow") == (k in ("org/", "com/fr/")) for k, v in rules.items())
