"""Serving-table sinks and readers for streaming jobs, on plain Parquet.

A keyed table is a folder of micro-batch outputs, each appended under
``batch_id=<n>`` (and optionally a date partition). Readers keep the newest
row per key: greatest in the given ordering columns, then in batch id, so
later batches correct earlier ones. A replayed batch appends an identical
copy with the same batch id, which the reader collapses, so replays and
restarts leave the table as read unchanged.

Every so many batches ``upsert`` also writes a snapshot of the newest rows
beside the table. A read takes the latest finished snapshot and the batches after it, so
its cost does not grow with the number of batches. Nothing is ever deleted or
overwritten; batches covered by a snapshot may be removed by the table's
owner. This assumes one writer per table; a table format with MERGE
support is the place for many concurrent writers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.keyed import latest_per_key

BATCH = "batch_id"
SNAPSHOT_EVERY = 50


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any file system Spark can read; none if it is absent."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def _batches(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in _subfolders(spark, path) if name.startswith(f"{BATCH}="))


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last batch that a finished snapshot covers, and its folder; -1 and None without one."""
    folder, best = snapshots_path(path), (-1, None)
    for name in sorted(_subfolders(spark, folder), key=lambda n: int(n.split("-")[0]), reverse=True):
        if "_SUCCESS" in _subfolders(spark, f"{folder}/{name}"):
            best = int(name.split("-")[0]), f"{folder}/{name}"
            break
    return best


def snapshots_path(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of a table with their batch id: the latest snapshot and every batch after it."""
    path = path.rstrip("/")
    upto, snapshot = _latest_snapshot(spark, path)
    newer = [f"{path}/{BATCH}={n}" for n in _batches(spark, path) if n > upto]
    parts = [spark.read.parquet(snapshot)] if snapshot else []
    if newer:
        parts.append(spark.read.option("basePath", path).parquet(*newer))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def append_batch(df: DataFrame, path: str, batch_id: int,
                 partition_col: str | None = None) -> None:
    """Append one micro-batch to a table (a replay appends an identical copy)."""
    out = df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    cols = [BATCH] + ([partition_col] if partition_col else [])
    out.write.mode("append").partitionBy(*cols).parquet(path)


def upsert(df: DataFrame, path: str, batch_id: int, keys: list[str], order_by: list[str] | None = None,
           partition_col: str | None = None, earliest: bool = False, every: int | None = None) -> None:
    """Append one micro-batch to a keyed table, and a snapshot of the whole table every ``every`` batches."""
    append_batch(df, path, batch_id, partition_col)
    if (batch_id + 1) % (every or SNAPSHOT_EVERY) == 0:
        rows = stored_rows(df.sparkSession, path)
        if rows is not None:
            writer = _pick(rows, keys, order_by, earliest).write
            writer = writer.partitionBy(partition_col) if partition_col else writer
            writer.parquet(f"{snapshots_path(path)}/{batch_id}-{uuid.uuid4().hex}")


def _pick(rows: DataFrame, keys: list[str], order_by: list[str] | None, earliest: bool) -> DataFrame:
    return latest_per_key(rows, keys, (order_by or []) + [BATCH], earliest)


def read_keyed(spark: SparkSession, path: str, keys: list[str],
               order_by: list[str] | None = None, where=None, earliest: bool = False) -> DataFrame | None:
    """Newest (or ``earliest``) row per key of a keyed table; ``where`` filters first (e.g. on a date)."""
    df = stored_rows(spark, path)
    if df is None:
        return None
    return _pick(df if where is None else df.where(where), keys, order_by, earliest).drop(BATCH)


def read_raw(spark: SparkSession, path: str) -> DataFrame | None:
    """Every stored row of a table folder, replays included, without the batch id."""
    df = stored_rows(spark, path)
    return None if df is None else df.drop(BATCH)


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of an append-only table, a replayed batch counted once."""
    df = stored_rows(spark, path)
    return None if df is None else df.dropDuplicates()


def next_batch_id(spark: SparkSession, path: str) -> int:
    """One more than the largest batch id in a table folder, 0 for a new table."""
    return max(_batches(spark, path), default=-1) + 1


def append_slots(df: DataFrame, path: str, batch_id: int, slot: str) -> None:
    """Append one micro-batch by ``slot`` first, so that a few slots can be read without listing every batch."""
    df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(slot, BATCH).parquet(path)


def read_slots(spark: SparkSession, path: str, slot: str, values: list) -> DataFrame | None:
    """Every stored row of the given slots, replays included."""
    found = {f"{slot}={v}" for v in values} & set(_subfolders(spark, path))
    return spark.read.option("basePath", path).parquet(*[f"{path.rstrip('/')}/{name}" for name in sorted(found)]).drop(BATCH) if found else None


def write_documents(docs: DataFrame, path: str, batch_id: int, id_col: str = "doc_id",
                    date_col: str | None = None, order_by: list[str] | None = None) -> None:
    """Bulk-write documents to an index folder; same id replaces, rows must carry an id.

    A document without an id is a rejected write and fails the batch instead
    of being silently dropped.
    """
    missing = docs.where(F.col(id_col).isNull()).limit(1).count()
    if missing:
        raise ValueError(f"document without {id_col} rejected by the index")
    upsert(docs, path, batch_id, [id_col], order_by, date_col)


def publish_topics(messages: DataFrame, path: str, batch_id: int, options: dict | None = None) -> None:
    """Publish messages (topic, value, ...) to per-topic folders, or to Kafka when ``path`` is a broker list.

    ``kafka://host:port,...`` sends each row's value to its topic through the
    Kafka sink (needs the Kafka connector on the classpath); any other path is
    a folder with one partition per topic.
    """
    if path.startswith("kafka://"):
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", path.removeprefix("kafka://"))
         .options(**(options or {})).save())
        return
    append_batch(messages, path, batch_id, "topic")


def preview(df: DataFrame, n: int = 10, name: str | None = None):
    """Show the head of a batch DataFrame, or start a console sink printing each micro-batch."""
    if df.isStreaming:
        writer = df.writeStream.format("console").option("numRows", str(n)).option(
            "truncate", "false")
        return (writer.queryName(name) if name else writer).start()
    return df.limit(n)

