"""Product categories from the words of descriptions.

Products with the same words are one item, so they share a category.  An item's vector
weighs rare words more.  MLlib's k-means groups the vectors by their cosines from several
seeded starts.  The best start is then settled: items go to the nearest centre until none
moves, ties and categories left empty included.  Vectors and centres are tables of words
there, so a step is a join on the word.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import line_revenue, month_text
from tillroll.operators.ranking import range_count
from tillroll.session import stored


def product_words(lines: DataFrame) -> DataFrame:
    """``(stock_code, word)``: words in lower case, the runs of letters in a product's
    descriptions.  Lines with price 0 hold notes, and codes without a leading digit are
    services; both are left out."""
    sold = lines.where(F.col("stock_code").rlike("^[0-9]") & (F.col("price") != 0)).select("stock_code", "description").distinct()
    found = F.explode(F.regexp_extract_all("description", F.lit(r"(\p{L}+)")))
    return sold.select("stock_code", found.alias("word")).select("stock_code", F.lower("word").alias("word")).distinct()


def word_vectors(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(stock_code, item)``, where an item is named for its first product, and the
    items' vectors of length 1, ``(item, n, word, rarity, weight)``, with ``n`` products
    each."""
    sets = stored(words.groupBy("stock_code").agg(F.array_sort(F.collect_set("word")).alias("words")), "product_words")
    items = stored(sets.groupBy("words").agg(F.min("stock_code").alias("item"), F.count("*").alias("n")), "product_items")
    total = F.lit(sets.count())
    known = items.select("item", "n", F.explode("words").alias("word"))
    rarity = known.groupBy("word").agg(F.log1p(total / F.sum("n")).alias("rarity"))
    length = F.sqrt(F.sum(F.col("rarity") ** 2).over(Window.partitionBy("item")))
    vectors = known.join(rarity, "word").select("item", "n", "word", "rarity", (F.col("rarity") / length).alias("weight"))
    return sets.join(items, "words").select("stock_code", "item"), stored(vectors, "product_vectors")


def _first_categories(vectors: DataFrame, k: int, starts: int, seed: int) -> DataFrame:
    """``(item, n, category)`` from the start whose items lie nearest to their centres."""
    rarity = {r["word"]: r["rarity"] for r in vectors.select("word", "rarity").distinct().collect()}
    sets = vectors.groupBy("item", "n").agg(F.array_sort(F.collect_set("word")).alias("words"))
    # Hundreds of passes follow, so a part must be worth starting a task for.
    parts = min(range_count(vectors.sparkSession), 1 + sets.count() // 2000)
    sets = sets.repartition(parts, "item").sortWithinPartitions("item")
    counted = CountVectorizer(inputCol="words", outputCol="held", binary=True, vocabSize=len(rarity)).fit(sets)
    weights = Vectors.dense([rarity[w] for w in counted.vocabulary])
    rows = ElementwiseProduct(scalingVec=weights, inputCol="held", outputCol="features").transform(counted.transform(sets))
    rows = rows.select("item", "n", "features").persist()
    fits = [
        KMeans(k=k, seed=seed + i, initMode="random", distanceMeasure="cosine", weightCol="n", maxIter=200, tol=1e-9, predictionCol="category").fit(rows)
        for i in range(starts)
    ]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    placed = stored(best.transform(rows).select("item", "n", "category"), "categories")
    rows.unpersist()
    return placed


def category_centres(vectors: DataFrame, placed: DataFrame) -> DataFrame:
    """Mean vector of each category's products, ``(category, word, centre)``."""
    whole = placed.groupBy("category").agg(F.sum("n").alias("products"))
    sums = vectors.join(placed.select("item", "category"), "item").groupBy("category", "word").agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))
    return sums.join(whole, "category").select("category", "word", (F.col("sum") / F.col("products")).alias("centre"))


def _placed_anew(vectors: DataFrame, placed: DataFrame) -> DataFrame:
    """Every item in the category with the nearest centre, and that cosine.  On ties it
    stays where it ``was``, or takes the lowest number."""
    length = F.sqrt(F.sum(F.col("centre") ** 2).over(Window.partitionBy("category")))
    units = category_centres(vectors, placed).select("category", "word", (F.col("centre") / length).alias("unit"))
    cosine = F.round(F.sum(F.col("weight") * F.col("unit")), 9).alias("cosine")
    near = vectors.join(units, "word").groupBy("item", "category").agg(cosine)
    order = F.struct("cosine", F.col("category") == F.col("was"), -F.col("category"))
    # An item shares its words with its own centre, so every item is among them.
    best = near.join(placed.select("item", "n", F.col("category").alias("was")), "item").groupBy("item", "n", "was")
    return best.agg(F.max_by(F.struct("category", "cosine"), order).alias("b")).select("item", "n", "was", "b.*")


def categorise(vectors: DataFrame, k: int = 20, starts: int = 10, seed: int = 42) -> DataFrame:
    """``(item, category)``, with categories from 0 to ``k - 1``.  One that has no items
    gets the item that fits worst elsewhere; with ``k`` items or fewer, each has its own."""
    items = vectors.select("item", "n").distinct()
    count = items.count()
    if count <= k:
        return items.select("item", (F.row_number().over(Window.orderBy("item")) - 1).alias("category"))
    placed = _first_categories(vectors, k, starts, seed)
    while True:
        now = stored(_placed_anew(vectors, placed), "categories")
        moved = now.agg(F.count_if(F.col("category") != F.col("was")), F.collect_set("category")).first()
        empty = sorted(set(range(k)) - set(moved[1]))
        if not empty and not moved[0]:
            return now.select("item", "category")
        worst = now.orderBy("cosine", "item").limit(len(empty)).collect() if empty else []
        category = F.col("category")
        for free, row in zip(empty, worst):
            category = F.when(F.col("item") == row["item"], free).otherwise(category)
        placed = now.select("item", "n", category.alias("category"))


def product_categories(lines: DataFrame, k: int = 20, starts: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(stock_code, category, label)``, with the heaviest word of the category's centre as
    its label, and the centres, ``(category, word, centre)``, for sorting in new products."""
    members, vectors = word_vectors(product_words(lines))
    placed = categorise(vectors, k, starts, seed)
    centres = stored(category_centres(vectors, placed.join(vectors.select("item", "n").distinct(), "item")), "category_centres")
    labels = centres.groupBy("category").agg(F.min_by("word", F.struct(-F.round("centre", 9), "word")).alias("label"))
    return members.join(placed, "item").join(labels, "category").select("stock_code", "category", "label"), centres


def category_revenue(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per month, category and country.  Lines of uncategorised codes have a null
    category, so that sums equal total revenue."""
    sums = lines.groupBy("stock_code", month_text("invoice_ts").alias("month"), "country").agg(F.sum(line_revenue(lines)).alias("revenue"))
    return sums.join(categories, "stock_code", "left").groupBy("month", "category", "label", "country").agg(
        F.sum("revenue").cast("decimal(38,3)").alias("revenue")
    )
