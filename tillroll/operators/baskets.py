"""Products bought together, as rules for cross-selling and bundles.

A basket holds the distinct products of an invoice, so a basket is as small as the
range of products, whatever the number of lines.  Frequent sets grow by a product at a
time: a set can only be frequent if it is so without either of its last two products, so
baskets are searched for such sets alone.  Each product of a frequent set then gives one
rule; sets within a frequent set are frequent too, so joins of the sets with themselves
find every count that a rule needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import if_small, stored


def product_baskets(lines: DataFrame) -> DataFrame:
    """``(invoice, items)``: distinct products sold on each invoice.  Products are stock
    codes that begin with a digit; others stand for services."""
    sold = lines.where((F.col("quantity") > 0) & F.col("stock_code").rlike("^[0-9]"))
    return sold.groupBy("invoice").agg(F.collect_set("stock_code").alias("items"))


def frequent_sets(baskets: DataFrame, needed: int) -> DataFrame:
    """``(items, freq)``: every set of products that at least ``needed`` baskets hold, and
    how many do.

    Within a basket, frequent sets that differ in their last product only lie together.
    Any two of them make a set of one more product, which is counted before the shuffle.
    """
    item, freq = F.explode("items").alias("item"), F.count("*").alias("freq")
    counts = baskets.select(item).groupBy("item").agg(freq).where(F.col("freq") >= needed)
    number = F.monotonically_increasing_id()
    sets = [stored(counts.select(number.alias("own"), F.array("item").alias("items"), "freq"), "product_sets")]
    products = sets[0].select(F.col("items")[0].alias("item"), F.col("own").alias("product"))
    held = baskets.withColumn("basket", number).select("basket", item).join(if_small(products, 2_000_000), "item")
    held = held.select("basket", F.lit(0).alias("head"), "product", F.col("product").alias("own"))
    while True:
        members = F.sort_array(F.collect_list(F.struct("product", "own"))).alias("members")
        groups = stored(held.groupBy("basket", "head").agg(members).where(F.size("members") > 1), "product_sets")
        after = F.slice("members", F.col("place") + 2, F.size("members"))
        longer = (
            groups.select("basket", "members", F.posexplode("members").alias("place", "first"))
            .select("basket", F.col("first.own").alias("head"), F.explode(after["product"]).alias("product"))
        )
        counts = longer.groupBy("head", "product").agg(freq).where(F.col("freq") >= needed)
        named = counts.join(sets[-1].select(F.col("own").alias("head"), "items"), "head").join(products, "product")
        found = stored(named.select("head", "product", number.alias("own"), F.array_append("items", F.col("item")).alias("items"), "freq"), "product_sets")
        if found.isEmpty():
            return reduce(DataFrame.unionByName, [s.select("items", "freq") for s in sets])
        sets.append(found)
        held = longer.join(if_small(found.select("head", "product", "own"), 2_000_000), ["head", "product"])


def basket_rules(lines: DataFrame, least_baskets: int = 10, one_in: int = 500) -> DataFrame:
    """Every rule "who buys ``antecedent`` also buys ``consequent``" from product sets of
    any size that at least ``least_baskets`` and one in ``one_in`` of all baskets hold.

    ``baskets`` is how many hold the whole set, ``support`` their share of all baskets,
    ``confidence`` their share of those with the antecedent, and ``lift`` that share
    against the consequent's share of all baskets.
    """
    baskets = stored(product_baskets(lines), "baskets")
    total = baskets.count()
    needed = max(least_baskets, -(-total // one_in))
    sets = stored(frequent_sets(baskets, needed).select(F.sort_array("items").alias("items"), "freq"), "product_sets")
    whole = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent"))
    rules = whole.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent",
        "consequent",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"),
    )
