"""Mixing sources to target weights by pivotal dependent rounding.

A source that shall give 1.3 times its words gives every document once and a
second copy of some. The fractional second copies are paired and exchange
words at random until one partner is a whole copy or none (Deville and
Tillé, "Unequal probability sampling without replacement through a splitting
method", 1998). Each exchange keeps the sum of words and every document's
expected words, so a group keeps its words and leaves one document open.
Those documents meet in the next groups, up a tree, until one is open per source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import store

GROUP = 4096
# A document this many words from none or a whole copy is settled; only rounding leaves so few.
CLOSE = 1e-6
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Weights repeat along the sources, in code point order with null last. The
    targets are ``share`` of all words divided by weight, but no source exceeds
    ``most`` times its words: sorted by room per weight, the full ones come first,
    and what they leave raises the level of the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))
    room = most * F.col("source_size")
    by_room, everywhere = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last()), Window.partitionBy()
    used = F.coalesce(F.sum(room).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (share * F.sum("source_size").over(everywhere) - used) / open_weight)
    return levels.withColumn("target", F.least(room, F.max("level").over(everywhere) * F.col("weight"))).drop("weight", "level")


def exchange(size: np.ndarray, held: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Make all ``held`` words but one document's 0 or the whole ``size``; their sum stays.

    Each document, the longest first, is paired with all shorter ones, which
    share what it gives or takes. So the one left open at the end is a short one.
    """
    order = np.lexsort((draw, -size))
    order, out = order[size[order] > 0], np.zeros(len(size))
    rest_size, rest_held = float(size.sum()), float(held.sum())
    # What a shorter document holds by now is keep * held + add * size.
    keep, add = 1.0, 0.0
    for i in order:
        whole, words = float(size[i]), min(max(keep * held[i] + add * size[i], 0.0), float(size[i]))
        rest_size, rest_held = max(rest_size - whole, 0.0), min(max(rest_held - words, 0.0), max(rest_size - whole, 0.0))
        take, give = min(whole - words, rest_held), min(words, rest_size - rest_held)
        if take + give > CLOSE:
            if draw[i] * (take + give) < give:
                left = 1 - take / rest_held if rest_held else 1.0
                words, rest_held, keep, add = words + take, rest_held - take, keep * left, add * left
            else:
                left = 1 - give / (rest_size - rest_held) if rest_size > rest_held else 1.0
                words, rest_held, keep, add = words - give, rest_held + give, keep * left, add * left + 1 - left
        out[i] = 0 if words < CLOSE else whole if whole - words < CLOSE else words
    return out


def _exchange_group(rows: pa.Table) -> pa.Table:
    size, held, draw = (rows[c].to_numpy() for c in ("size", "held", "draw"))
    return rows.set_column(rows.schema.get_field_index("held"), "held", pa.array(exchange(size, held, draw)))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of each document a mix takes: doc_id, source, size, source_size, target and taken.

    ``docs`` has doc_id, text and source. A document's size is its number of
    words, 0 for a null text; it is taken whole, as often as the mix repeats
    it and at most ``most`` times (rounded up). A source's taken words miss its target by half of
    one short document, or of a long one that outweighs all others of its source. A null source is a source of its own. Rows that
    repeat a doc_id are rounded one by one. The draws come from ids and texts, so the same
    table always gives the same mix. Other columns are ignored.
    """
    sized = store(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("mark")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / GROUP).alias("groups"))
    targets = store(source_targets(totals, weights, share, most))
    groups = targets.agg(F.max("groups")).first()[0] or 1
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = sized.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", F.pmod("mark", "groups").alias("group"),
        F.floor(copies).alias("copies"), ((copies - F.floor(copies)) * F.col("size")).alias("held"),
        _uniform("mark").alias("draw"))
    is_open, settled = (F.col("held") > 0) & (F.col("held") < F.col("size")), []
    while True:
        level = store(level.groupBy("source", "group").applyInArrow(_exchange_group, level.schema))
        if groups == 1:
            break
        settled.append(level.where(~is_open))
        level, groups = level.where(is_open).withColumn("group", F.floor(F.col("group") / GROUP)), -(-groups // GROUP)
    for part in settled:
        level = level.unionByName(part)
    # The document left open in each source goes to the nearer side.
    extra = (2 * F.col("held") > F.col("size")).cast("long")
    return level.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * (F.col("copies") + extra)).alias("taken"))


def _uniform(mark: str):
    """A number in [0, 1) that depends on the row alone."""
    return F.shiftrightunsigned(F.xxhash64(mark), 11) / float(1 << 53)
