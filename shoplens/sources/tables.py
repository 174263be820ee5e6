"""Raw input tables: app logs, the database change feed, provinces, member docs.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``).
Batch readers select the declared columns so scans read only what a job uses;
stream readers declare the schema, since streaming file sources never infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_LOGS = "app_logs"
ROW_CHANGES = "row_changes"
PROVINCES = "provinces"
PROFILE_DOCS = "profile_docs"

APP_LOGS_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

_IMAGE = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
ROW_CHANGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("change_time", T.TimestampType()),
    T.StructField("rows_after", _IMAGE),
    T.StructField("rows_before", _IMAGE),
])

PROVINCES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("iso_code", T.StringType()),
])

PROFILE_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("stu_id", T.IntegerType()),
    T.StructField("birth", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("favor1", T.StringType()),
    T.StructField("favor2", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
])

SCHEMAS = {
    APP_LOGS: APP_LOGS_SCHEMA,
    ROW_CHANGES: ROW_CHANGES_SCHEMA,
    PROVINCES: PROVINCES_SCHEMA,
    PROFILE_DOCS: PROFILE_DOCS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table, projected to its declared columns."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_app_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, APP_LOGS)


def read_row_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROW_CHANGES)


def read_provinces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROVINCES)


def read_profile_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PROFILE_DOCS)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one table below ``root``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet`` in ``root`` are
    picked up as they appear, so a landing folder can receive new files.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root.rstrip("/"))
