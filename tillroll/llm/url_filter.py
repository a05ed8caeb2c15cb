"""Which pages to keep by their address, from rules and from the reputation of hosts.

Pages with a known outcome (1 good, 0 bad) give evidence on their host.  Hosts have
little of it each, so their share of good pages is shrunk: to the share of their
registered domain, that to the share of the suffix (``com``), and that to all pages.
How strongly is estimated from the pages themselves: ``concentration`` compares how
far shares differ between siblings with what chance alone would give.  A host's share
then has a beta distribution, and the host is blocked when even the upper bound of the
share is below ``least_good``.  Hosts without evidence have the share of their domain.

Rules come first: a rule (host, path) fits its host and all its subdomains where the
path starts with the rule's path, and the longest fitting rule decides.

A null address, or one without ``://``, has an empty host and path, and the
reputation of all such pages.  Without any outcome every host is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ascii_lower, if_small, stored

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = (
    "ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar",
    "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk",
)
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (text) and ``allow``, or null."""
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def concentration(nodes: DataFrame) -> float:
    """How many pages' worth of evidence the parent's share (``prior``) is, from nodes
    with ``n`` outcomes of which ``good`` are 1.

    By the method of moments: squared distances from the expected count, beyond those
    of equal shares, against the most that differing shares could add."""
    chance = F.col("prior") * (1 - F.col("prior"))
    found = nodes.agg(
        F.sum((F.col("good") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * chance).alias("beyond"),
        F.sum(F.col("n") * (F.col("n") - 1.0) * chance).alias("most"),
    ).first()
    if not found["most"]:
        return 1.0
    alike = min(max(found["beyond"] / found["most"], 1e-6), 0.999)
    return 1 / alike - 1


def _shrunk(nodes: DataFrame) -> DataFrame:
    """Adds the beta distribution (``a``, ``b``) of each node's share, and its mean."""
    weight = concentration(nodes)
    a, b = F.col("good") + weight * F.col("prior"), F.col("n") - F.col("good") + weight * (1 - F.col("prior"))
    return nodes.withColumns({"a": a, "b": b}).withColumn("share", F.col("a") / (F.col("a") + F.col("b")))


def reputations(pages: DataFrame, good: Column, host: Column, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Every ``host`` of ``pages`` with its outcomes ``n`` and ``good`` and the beta
    distribution (``a``, ``b``) and mean (``share``) of its share of good pages."""
    outcome = F.when(good.isin(0, 1), good.cast("long"))
    hosts = pages.groupBy(host.alias("host")).agg(F.count(outcome).alias("n"), F.coalesce(F.sum(outcome), F.lit(0)).alias("good"))
    last_two = F.substring_index("host", ".", -2)
    long_suffix = last_two.isin(*two_label_suffixes) if two_label_suffixes else F.lit(False)
    suffix = F.when(long_suffix, last_two).otherwise(F.substring_index("host", ".", -1))
    domain = F.when(long_suffix, F.substring_index("host", ".", -3)).otherwise(last_two)
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "url_filter")
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    all_pages = hosts.agg(*counts).first()
    overall = ((all_pages["good"] or 0) + 1) / ((all_pages["n"] or 0) + 2)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*counts).withColumn("prior", F.lit(overall)))
    domains = hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix")
    domains = stored(_shrunk(domains), "url_filter").select("domain", "suffix", F.col("share").alias("prior"))
    return _shrunk(hosts.join(if_small(domains), ["domain", "suffix"])).select("host", "domain", "suffix", "n", "good", "a", "b", "share")


def judge(
    pages: DataFrame,
    good: Column,
    rules: Sequence[Rule] = (),
    least_good: float = 0.5,
    deviations: float = 1.645,
    url_col: str = "url",
    out_col: str = "judged",
) -> DataFrame:
    """Adds ``out_col``, a struct of ``host``, ``path``, ``rule`` (null if none fits),
    ``good_bound`` (what the host's share of good pages is likely below: ``deviations``
    standard deviations over the mean) and ``allow``.  ``good`` is 1 or 0 where a page's
    outcome is known.  A column named ``out_col`` is replaced."""
    url = F.col(url_col).cast("string")
    known = stored(reputations(pages, good, host_of(url)), "url_filter")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("a") + F.col("b") + 1))
    bounds = known.select("host", F.least(F.col("share") + deviations * spread, F.lit(1.0)).alias("good_bound"))
    # The page's own columns stay in a struct, so that none can clash.
    rows = pages.drop(out_col).select(F.struct("*").alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    return rows.join(if_small(bounds), "host", "left").select(
        "page.*",
        F.struct(
            "host", "path", "fits.rule", "good_bound", F.coalesce("fits.allow", F.col("good_bound") >= least_good).alias("allow")
        ).alias(out_col),
    )
