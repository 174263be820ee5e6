"""App-log operators: deduplicated deliveries, typed log tables, collection and quality.

A message can be delivered twice with the same log_id and identical values,
so counts are taken over distinct log_ids. Deduplication happens after the
body is parsed and narrowed to the columns a job needs, which keeps the
shuffle on log_id small. Event time is always received_at; the client's
``ts`` is unreliable and never used as time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.logbody import (
    STARTUP_TYPE, epoch_ms, parsed_logs, utc_hour, with_parsed_body)

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "evid", "pgid", "npgid", "itemid"]


def distinct_by_log_id(df: DataFrame) -> DataFrame:
    """Collapse redelivered copies; copies share log_id and all values."""
    return df.dropDuplicates(["log_id"])


def startups(logs: DataFrame, fields: list[str] | None = None, text_mid: bool = False) -> DataFrame:
    """Startup logs (type exactly 'startup'), with copies of a delivery still present.

    The active-device jobs ask for ``text_mid``: they count only device ids sent as strings.
    Only bodies that hold the word, or an escaped character that could be part of it, are parsed.
    """
    possible = F.col("body").contains(STARTUP_TYPE) | F.col("body").contains("\\u")
    return (parsed_logs(logs.where(possible), fields or STARTUP_FIELDS, text_mid).where("is_startup")
            .drop("is_startup"))


def events(logs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Behaviour-event logs: readable bodies whose type is not exactly 'startup'."""
    return (parsed_logs(logs, fields or EVENT_FIELDS).where(~F.col("is_startup"))
            .drop("is_startup"))


def _dated(df: DataFrame) -> DataFrame:
    return (df.withColumn("ts", F.col("received_at"))
            .withColumn("log_date", F.to_date("received_at"))
            .withColumn("log_hour", utc_hour("received_at"))
            .drop("received_at"))


def startup_log_table(logs: DataFrame) -> DataFrame:
    """Typed startup table, one row per distinct log_id, dated by receive time."""
    rows = distinct_by_log_id(startups(logs))
    return _dated(rows).select("log_id", *STARTUP_FIELDS, "ts", "log_date", "log_hour")


def event_log_table(logs: DataFrame) -> DataFrame:
    """Typed behaviour-event table, one row per distinct log_id, dated by receive time."""
    rows = distinct_by_log_id(events(logs))
    return _dated(rows).select("log_id", *EVENT_FIELDS, "ts", "log_date", "log_hour")


def unreadable_logs(logs: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct log_id whose body is not a JSON object."""
    bad = with_parsed_body(logs, ["type"]).where(~F.col("is_object"))
    return distinct_by_log_id(bad.select("log_id", "received_at", "body"))


_TS_KEY = r'"ts"\s*:'
_TS_VALUE = _TS_KEY + r'\s*(?:"(?:[^"\\]|\\.)*"|[-+.0-9eE]+|true|false|null)'


def stamp_body(body: str = "body", received_at: str = "received_at"):
    """The body with ``ts`` set to the receive time in epoch ms, everything else left as sent.

    Only the text of the top-level ``ts`` changes, so long numbers, nested
    objects and repeated keys stay as they are. Where that text can't be told
    apart (a nested object has a ``ts`` too, or the value is no scalar) the
    body is written anew without its top-level ``ts``.
    """
    keys = F.json_object_keys(body)
    single = (F.regexp_count(F.col(body), F.lit(_TS_KEY)) == 1) & F.col(body).rlike(_TS_VALUE)
    stamp = F.concat(F.lit('"ts":'), epoch_ms(received_at).cast("string"))
    without = F.to_json(F.map_filter(F.from_json(body, "map<string,variant>"), lambda k, v: k != "ts"))

    def added(text):
        text = F.trim(F.translate(text, "\n\r\t", "   "))
        return F.concat(F.substring(text, F.lit(1), F.length(text) - 1),
                        F.when(F.rtrim(F.substring(text, F.lit(1), F.length(text) - 1)) != "{", ",").otherwise(""), stamp, F.lit("}"))

    return (F.when(~F.array_contains(keys, "ts"), added(F.col(body)))
            .when(single, F.regexp_replace(F.col(body), F.lit(_TS_VALUE), stamp))
            .otherwise(added(without)))


def route_topic(type_col: str = "b.type"):
    """'startup' for type exactly 'startup', otherwise 'event', a missing type included."""
    return F.when(F.col(type_col) == STARTUP_TYPE, F.lit("startup")).otherwise(F.lit("event"))


def collect_app_logs(logs: DataFrame) -> DataFrame:
    """Stamped, routed messages: log_id, topic, value; bodies that are not objects are left out."""
    parsed = with_parsed_body(logs, ["type"]).where("is_object")
    out = parsed.select("log_id", route_topic().alias("topic"),
                        stamp_body().alias("value"), F.col("received_at"))
    return distinct_by_log_id(out.where(F.col("value").isNotNull()))


def log_validation_report(logs: DataFrame) -> DataFrame:
    """Per UTC day: deliveries, distinct messages and counts of each quality problem."""
    parsed = with_parsed_body(logs, ["type", "mid", "ts"], typed=("ts",))
    ts_type = F.schema_of_variant(F.col("b.ts"))
    ts_ms = F.try_variant_get(F.col("b.ts"), "$", "double")
    numeric_ts = ts_type.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") \
        | ts_type.startswith("DECIMAL")
    flags = parsed.select(
        "log_id", F.to_date("received_at").alias("dt"),
        F.col("is_object"),
        (F.col("is_object") & F.coalesce(F.col("b.type") == STARTUP_TYPE, F.lit(False))).alias("startup"),
        (F.col("is_object") & F.col("b.type").isNull()).alias("missing_type"),
        (F.col("is_object") & F.col("b.mid").isNull()).alias("missing_mid"),
        (F.col("is_object") & F.coalesce(
            numeric_ts & (F.abs(ts_ms - epoch_ms("received_at").cast("double")) > 3_600_000),
            F.lit(False))).alias("skewed_ts"),
    )
    per_message = flags.groupBy("log_id", "dt").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.bool_or(c).alias(c) for c in
          ["is_object", "startup", "missing_type", "missing_mid", "skewed_ts"]])

    def n(cond):
        return F.count_if(cond)

    return per_message.groupBy("dt").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("messages"),
        n(~F.col("is_object")).alias("malformed"),
        n(F.col("startup")).alias("startups"),
        n(F.col("is_object") & ~F.col("startup")).alias("events"),
        n(F.col("missing_type")).alias("missing_type"),
        n(F.col("missing_mid")).alias("missing_mid"),
        n(F.col("skewed_ts")).alias("skewed_ts"),
    )


def log_key_profile(logs: DataFrame) -> DataFrame:
    """Each key of the log bodies by topic and JSON type: in how many logs it stands, and when it was first and last seen.

    The keys are those found in the data, nested ones left out. A key that a body repeats counts once per type.
    """
    parsed = with_parsed_body(logs, None).where("is_object")
    entries = F.map_entries("b")
    sent_type = F.try_variant_get(F.element_at(F.filter(entries, lambda e: e["key"] == "type"), -1)["value"], "$", "string")
    is_startup = F.exists(entries, lambda e: e["key"] == "type") & F.coalesce(sent_type == STARTUP_TYPE, F.lit(False))

    def json_type(value):
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        return (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
                .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))

    found = F.array_distinct(F.transform(entries, lambda e: F.struct(e["key"].alias("key"), json_type(e["value"]).alias("value_type"))))
    narrow = parsed.select("log_id", "received_at", F.when(is_startup, "startup").otherwise("event").alias("topic"), found.alias("found"))
    return distinct_by_log_id(narrow).select("topic", "received_at", F.inline("found")).groupBy("topic", "key", "value_type").agg(
        F.count(F.lit(1)).alias("logs"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"))


def late_arrival_profile(logs: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Per UTC day: how many logs arrive more than 10 s, 2 min and 1 h behind earlier deliveries.

    A log's lateness is the largest received_at of all logs delivered before
    it (smaller log_id) minus its own received_at. That running maximum over
    the whole delivery order is computed in blocks of ``block_size`` log_ids:
    a window inside each block, plus the maximum of all earlier blocks taken
    from the small per-block summary, so no task ever holds more than a
    block and the summary has one row per block.
    """
    deliveries = distinct_by_log_id(logs.select("log_id", "received_at"))
    blocked = deliveries.withColumn("block", F.floor(F.col("log_id") / block_size))
    block_max = blocked.groupBy("block").agg(F.max("received_at").alias("block_max"))
    earlier = block_max.withColumn(
        "before_block",
        F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("block", "before_block")
    in_block = Window.partitionBy("block").orderBy("log_id").rowsBetween(Window.unboundedPreceding, -1)
    lat = (blocked.withColumn("prev_in_block", F.max("received_at").over(in_block))
           .join(earlier, "block", "left"))
    prev = F.greatest(F.col("prev_in_block"), F.col("before_block"))
    lateness_s = F.greatest(
        F.coalesce((F.unix_micros(prev) - F.unix_micros("received_at")) / 1e6, F.lit(0.0)),
        F.lit(0.0))
    scored = lat.select(F.to_date("received_at").alias("dt"), lateness_s.alias("late_s"))
    return scored.groupBy("dt").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("late_s") > 10).alias("late_10s"),
        F.count_if(F.col("late_s") > 120).alias("late_2m"),
        F.count_if(F.col("late_s") > 3600).alias("late_1h"),
        F.max("late_s").cast("double").alias("max_lateness_s"),
    )

