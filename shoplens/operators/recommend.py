"""Product recommendations learned from buyers with similar purchases."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def numbered(keys: DataFrame, col: str, number: str) -> DataFrame:
    """The distinct values of ``col`` numbered from 0 without gaps, the same in every run.

    Values are numbered inside buckets by hash; the sizes of the buckets before give each its offset.
    """
    held = keys.select(col).distinct().withColumn("_bucket", F.pmod(F.xxhash64(col), F.lit(BUCKETS)))
    offsets = held.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(col)) - 1
    return held.withColumn("_place", place).join(offsets, "_bucket").select(col, (F.col("_offset") + F.col("_place")).cast("int").alias(number))


def recommend_products(purchases: DataFrame, n: int = 10, rank: int = 2, penalty: float = 0.3, rounds: int = 10, popularity: float = 0.5) -> DataFrame:
    """The ``n`` best products for each buyer among those the buyer has not bought: user_id, rank, sku_id.

    ``purchases`` has user_id and sku_id, a row per purchase. Buyers and products get factors by alternating
    least squares on what was bought how often. Most buyers have few purchases, so few factors predict best, and a product's own
    sales, to the power ``popularity``, weigh in. A buyer of b products is asked for the best n + b, of which at least
    n are new; buyers are asked in groups by the power of two that covers this number. With fewer products left, fewer rows come back.
    """
    bought = purchases.where("user_id is not null and sku_id is not null").groupBy("user_id", "sku_id").agg(F.count(F.lit(1)).cast("float").alias("times"))
    users, items = numbered(bought, "user_id", "user"), numbered(bought, "sku_id", "item")
    pairs = bought.join(users, "user_id").join(items, "sku_id").select("user_id", "sku_id", "user", "item", "times").checkpoint()
    if pairs.isEmpty():
        return purchases.select(F.col("user_id").cast("string"), F.lit(1).alias("rank"), F.col("sku_id").cast("string")).where("false")
    model = ALS(rank=rank, maxIter=rounds, regParam=penalty, implicitPrefs=True, userCol="user", itemCol="item", ratingCol="times", seed=1).fit(pairs)
    asked = pairs.groupBy("user").agg(F.ceil(F.log2(F.count(F.lit(1)) + n)).cast("int").alias("size"))
    sizes = [r["size"] for r in asked.select("size").distinct().orderBy("size").collect()]
    best = reduce(DataFrame.unionByName, [model.recommendForUserSubset(asked.where(F.col("size") == s), int(math.pow(2, s))) for s in sizes])
    new = best.select("user", F.inline("recommendations")).join(pairs.select("user", "item"), ["user", "item"], "left_anti")
    sold = pairs.groupBy("item").agg(F.sum("times").alias("sold"))
    score = F.greatest("rating", F.lit(0.0)) * F.pow("sold", F.lit(popularity))
    placed = new.join(sold, "item").withColumn("rank", F.row_number().over(Window.partitionBy("user").orderBy(score.desc(), "item"))).where(F.col("rank") <= n)
    names = pairs.select("user", "user_id").distinct()
    return placed.join(names, "user").join(pairs.select("item", "sku_id").distinct(), "item").select("user_id", "rank", "sku_id")


def popular_products(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The simple list: each buyer's ``n`` products with the most purchases that the buyer has not bought, ties by sku_id."""
    known = purchases.where("user_id is not null and sku_id is not null")
    bought = known.select("user_id", "sku_id").distinct()
    order = Window.orderBy(F.desc("sold"), "sku_id")
    top = known.groupBy("sku_id").agg(F.count(F.lit(1)).alias("sold")).withColumn("place", F.row_number().over(order))
    wanted = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("own")).select("user_id", F.explode(F.sequence(F.lit(1), (F.col("own") + n).cast("int"))).alias("place"))
    new = wanted.join(top, "place").join(bought, ["user_id", "sku_id"], "left_anti")
    ranked = new.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("place")))
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "sku_id")


def count_hits(recommended: DataFrame, later: DataFrame) -> int:
    """Recommended rows whose buyer does buy the product in ``later``."""
    return recommended.join(later.select("user_id", "sku_id").distinct(), ["user_id", "sku_id"], "left_semi").count()
