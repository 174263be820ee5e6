"""Keyed-table primitives: newest row per key, overall and as of a time.

The newest row is picked by ``max_by`` over the ordering columns, so any
payload type (maps included) can ride along. As an aggregate it is reduced map-side before the shuffle,
so a key with a large share of the rows never sends them all to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str], earliest: bool = False) -> DataFrame:
    """One row per ``keys``: the greatest (or, with ``earliest``, smallest) in ``order_by``; rows tied on it are copies."""
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    pick = F.min_by if earliest else F.max_by
    best = df.groupBy(*keys).agg(pick(F.struct(*order_by, *rest), F.struct(*order_by)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest]) \
        .select(*df.columns)


def latest_as_of(rows: DataFrame, key: str, time: str, versions: DataFrame, order_by: list[str]) -> DataFrame:
    """Add to each row the version of its key that was in force at its time, as struct ``version``.

    ``versions`` has ``key``, ``at``, the ``order_by`` columns and any others. Of the versions of the key
    with ``at`` not after the row's time, the greatest in ``order_by`` counts, however their
    times run. Rows without a key or an earlier version get null. Every row comes back once.

    Rows and versions of a key meet in slices of an hour: a running maximum
    inside the slice, and the maximum of all earlier slices from a summary
    with one row per key and slice. A key with a large share of the rows is
    so cut by time.
    """
    rest = [c for c in versions.columns if c not in (key, "at", *order_by)]
    version = F.struct(*order_by, F.struct(*rest).alias("of"))
    asked = rows.select(F.col(key).alias("key"), F.col(time).alias("at"), F.struct(*rows.columns).alias("row"))
    found = versions.select(F.col(key).alias("key"), "at", version.alias("version"))
    both = asked.where("key is not null and at is not null").unionByName(found, allowMissingColumns=True).withColumn(
        "slice", F.date_trunc("hour", "at"))
    # Versions of the same moment come before the rows they apply to.
    running = Window.partitionBy("key", "slice").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("key", "slice").agg(F.max("version").alias("top")).select(
        "key", "slice", F.max("top").over(earlier).alias("carried"))
    dated = both.withColumn("version", F.max("version").over(running)).where(F.col("row").isNotNull()).join(
        carried, ["key", "slice"]).select("row", F.greatest("version", "carried").alias("version"))
    apart = asked.where("key is null or at is null").select("row", F.lit(None).cast(dated.schema["version"].dataType).alias("version"))
    return dated.unionByName(apart).select("row.*", F.col("version.of").alias("version"))
