"""Checks and conversions shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with a direction: not null, empty or zero, and without null or non-finite components."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def rows_of_lists(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all lists of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(1))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(1) / (lengths(a) * lengths(b))


def block_numbers(keys: list[str], id_column: str, size: int, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``source`` with a block number per key so that a block holds about ``size`` rows, and the blocks of each key."""
    counts = source.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("blocks"))
    return source.join(counts, keys).withColumn("block", F.pmod(F.xxhash64(id_column), "blocks")).drop("blocks"), counts


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Whole numbers floor(scale * x) + offset; null for a vector that is null or holds null or non-finite components.

    Components that a dot product of such vectors could not hold in 64 bits count as the largest that it can.
    """
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    top = F.floor(F.sqrt(F.lit(2.0 ** 62) / F.greatest(F.size(vector), F.lit(1))))
    return F.when(~broken, F.transform(vector, lambda x: F.greatest(-top, F.least(top, F.floor(x.cast("double") * scale))) + offset))
