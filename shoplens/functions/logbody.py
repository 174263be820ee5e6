"""Parsing of app-log bodies.

A body is the JSON text an app sent. It is parsed once against a declared
schema; fields are read as text, so the JSON number 12 and the string "12"
both become '12'. A body that is not a JSON object (cut short, an array, a
scalar, empty, single-quoted, with NaN, or followed by other text) is treated
as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Keys of a log body that the jobs read; every other key is ignored by the
# typed tables and kept untouched by the collector.
BODY_FIELDS = ["type", "mid", "uid", "appid", "area", "os", "ch", "vs",
               "evid", "pgid", "npgid", "itemid"]

STARTUP_TYPE = "startup"


def parse_body(col: Column | str, fields: list[str] | None, typed: tuple[str, ...] = ()) -> Column:
    """The wanted body fields, parsed inside an envelope that shows where the body ends.

    The body stands alone in an array with a field after it. Text after the body's
    closing brace breaks the array or hides that field, which a parser of the
    bare body, done at its first closing brace, would never notice. ``typed`` fields stay VARIANT to
    keep their JSON type. Without ``fields`` the body becomes a map from each of its keys to a VARIANT.
    """
    body = T.MapType(T.StringType(), T.VariantType()) if fields is None else T.StructType([T.StructField(name, T.VariantType() if name in typed else T.StringType()) for name in fields])
    envelope = T.StructType([T.StructField("body", T.ArrayType(body)), T.StructField("end", T.StringType()),
                             T.StructField(CORRUPT, T.StringType())])
    return F.from_json(F.concat(F.lit('{"body":['), col, F.lit('],"end":"1"}')), envelope, {
        "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def with_parsed_body(logs: DataFrame, fields: list[str] | None, typed: tuple[str, ...] = ()) -> DataFrame:
    """Add the parsed body ``b`` (null when unreadable) and the flag ``is_object``.

    It comes out of a generator, which filters and projections do
    not cross, so each body is parsed once however often its fields are used.
    """
    parsed = logs.select("*", F.explode(F.array(parse_body("body", fields, typed))).alias("_p"))
    whole = F.col(f"_p.{CORRUPT}").isNull() & (F.col("_p.end") == "1") & (F.size("_p.body") == 1)
    body = F.when(F.coalesce(whole, F.lit(False)), F.get("_p.body", F.lit(0)))
    return parsed.withColumn("b", body).withColumn("is_object", F.col("b").isNotNull()).drop("_p")


def parsed_logs(logs: DataFrame, fields: list[str] | None = None, text_mid: bool = False) -> DataFrame:
    """One row per delivered log with a readable body, flattened.

    Columns: log_id, received_at, is_startup and the requested body fields.
    ``is_startup`` is true only for type exactly 'startup'; anything else,
    including a missing type or another spelling, is a behaviour event. With
    ``text_mid`` a device id counts only if it was sent as a string.
    """
    wanted = fields or BODY_FIELDS
    typed = ("mid",) if text_mid and "mid" in wanted else ()
    parsed = with_parsed_body(logs, list(dict.fromkeys(["type", *wanted])), typed).where("is_object")

    def field(name: str) -> Column:
        if name in typed:
            return F.when(F.schema_of_variant(f"b.{name}") == "STRING", F.try_variant_get(F.col(f"b.{name}"), "$", "string"))
        return F.col(f"b.{name}")

    return parsed.select(
        "log_id", "received_at",
        F.coalesce(F.col("b.type") == STARTUP_TYPE, F.lit(False)).alias("is_startup"),
        *[field(name).alias(name) for name in wanted],
    )


def epoch_ms(col: Column | str) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def utc_hour(col: Column | str) -> Column:
    """Two-digit hour of a timestamp in the session zone (UTC)."""
    return F.date_format(col, "HH")
