"""Topic sources: messages published by the collector and the change capture.

A topic is either a folder written by ``sinks.publish_topics`` (one
``topic=<name>`` partition per topic) or a Kafka topic. Either way the
reader returns ``value`` (the message text) and ``arrival_time``; messages of a
folder also carry their key (``log_id``, or ``seq`` and ``pos``) and ``event_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS = ["log_id", "seq", "pos"]

# The message with its keys and event time, and the partition columns of a topic folder.
FOLDER_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("log_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
])


def read_topic(spark: SparkSession, source: str, topic: str, streaming: bool = False,
               options: dict | None = None) -> DataFrame:
    """Messages of one topic as (value, arrival_time), from a folder with their keys.

    ``source`` is a topic folder, or ``kafka://host:port,...`` for a broker
    list; Kafka starts from the latest offset unless ``options`` say
    otherwise and needs the Kafka connector on the classpath. For folders the
    arrival time is the time the message was read, and a batch read returns a
    message once however often its delivery was repeated; a stream returns every copy.
    """
    if source.startswith("kafka://"):
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", source.removeprefix("kafka://"))
              .option("subscribe", topic).options(**(options or {})).load())
        return df.select(F.col("value").cast("string").alias("value"),
                         F.col("timestamp").alias("arrival_time"))
    if streaming:
        # A consumer may start before anything has been published.
        folder = spark._jvm.org.apache.hadoop.fs.Path(source)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(FOLDER_SCHEMA).parquet(source.rstrip("/"))
    messages = df.where(F.col("topic") == topic).select(
        "value", F.current_timestamp().alias("arrival_time"), *KEYS, "event_time")
    return messages if streaming else messages.dropDuplicates(KEYS)


def topic_logs(spark: SparkSession, topics: str, topic: str) -> DataFrame:
    """A topic of app logs as a stream shaped like the raw logs: log_id, received_at and body."""
    return read_topic(spark, topics, topic, streaming=True).select(
        "log_id", F.col("event_time").alias("received_at"), F.col("value").alias("body"))


def topic_images(spark: SparkSession, topics: str, table: str) -> DataFrame:
    """A topic of changed rows as a stream of images: seq, pos, change_time and image."""
    return read_topic(spark, topics, table, streaming=True).select(
        "seq", "pos", F.col("event_time").alias("change_time"), F.from_json("value", "map<string,string>").alias("image"))
