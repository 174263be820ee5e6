"""Helpers the preparation steps share: writing working tables, naming columns and running Python on batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.session import checkpoint_root

PART_BYTES = 4 << 20
Batches = Iterator[pa.RecordBatch]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write a working table to the cluster's checkpoint folder and read it from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``settle`` for wide rows: a compressed Parquet table in the checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, run: Callable[[Batches], Batches], schema: StructType | str) -> DataFrame:
    """``mapInArrow`` for wide rows, with little memory in the worker processes.

    ``run`` gets batches of about ``PART_BYTES``, so what it makes of a batch
    stays small too. Workers outlive their tasks; after each, the memory that
    Arrow holds in reserve is given back.
    """
    def parts(batches: Batches) -> Batches:
        for batch in batches:
            rows = max(1, batch.num_rows * PART_BYTES // max(batch.nbytes, PART_BYTES))
            for first in range(0, batch.num_rows, rows):
                yield batch.slice(first, rows)

    def lean(batches: Batches) -> Batches:
        yield from run(parts(batches))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(lean, schema)


def crc_bucket(doc_id, buckets: int = 5):
    """The fold of a document: CRC-32 of its id as text, modulo ``buckets``; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets)), F.lit(0))
