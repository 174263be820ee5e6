"""Change-feed helpers: selecting entries and flattening their row images.

Every image value is a string; a database NULL arrives as an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOP_DB = "shopdb"
ROWDATA = "ROWDATA"


def shop_rowdata(changes: DataFrame, table: str, ops: list[str] | None = None,
                 database: str = SHOP_DB) -> DataFrame:
    """Row-data entries of one table of the shop database, optionally by operation."""
    cond = ((F.col("schema_name") == database) & (F.col("entry_type") == ROWDATA)
            & (F.col("table_name") == table))
    if ops is not None:
        cond = cond & F.col("event_type").isin(*ops)
    return changes.where(cond)


def explode_images(entries: DataFrame, image_col: str = "rows_after",
                   keep: list[str] | None = None) -> DataFrame:
    """One row per element of an image array: seq, pos (zero-based), image and kept columns."""
    keep = keep or ["change_time", "event_type"]
    return entries.select("seq", *keep, F.posexplode(image_col).alias("pos", "image"))


def explode_changes(entries: DataFrame) -> DataFrame:
    """One row per image of inserts and updates and per row deleted: seq, pos, image, change_time and is_delete."""
    gone = F.col("event_type") == "DELETE"
    images = entries.where(F.col("event_type").isin("INSERT", "UPDATE", "DELETE")).withColumns(
        {"is_delete": gone, "images": F.when(gone, F.col("rows_before")).otherwise(F.col("rows_after"))})
    return explode_images(images, "images", keep=["change_time", "is_delete"])


def text(image_key: str, image: str = "image") -> Column:
    """An image value as text, with the empty string read as null."""
    return F.nullif(F.col(image)[image_key], F.lit(""))


def parse_datetime(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC to a timestamp; anything else gives null."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))


def parse_date(col: Column) -> Column:
    """'yyyy-MM-dd' to a date; slashes, zero dates or junk give null."""
    strict = col.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(strict, F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).cast("date"))


def amount(col: Column) -> Column:
    """Decimal money amount of a text value, DECIMAL(18,2); null when it does not parse."""
    return col.try_cast("decimal(18,2)")


def whole_number(col: Column) -> Column:
    """An integer of a text value, null when it is not a plain whole number."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("int"))


def mask_phone(col: Column, keep: int = 4) -> Column:
    """First ``keep`` characters and exactly five '*', whatever the length; null stays null."""
    return F.concat(F.substring(col, 1, keep), F.lit("*****"))
