"""Member-document index and search, and keyword search over sale-detail rows.

Matching is by tokens (see ``shoplens.functions.text``); there is no
relevance score, so hits are unordered unless a page asks for an order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.text import match_all, match_any, tokens
from shoplens.operators.reports import of_day
from shoplens.operators.sales import AGE_BANDS, UNKNOWN, age_band

DOC_FIELDS = ["username", "stu_id", "birth", "gender", "favor1", "favor2"]
GENERATED_PREFIX = "auto-"


def index_documents(docs: DataFrame) -> DataFrame:
    """The final index after a bulk write: one row per document.

    A repeated doc_id keeps the latest document by indexed_at, then the
    greatest content (nulls lowest). A null doc_id asks for a generated id:
    a hash of the document plus its number among identical ones, which are
    counted and not gathered, so the same documents always yield the same ids,
    however the input is split.
    """
    named = docs.where(F.col("doc_id").isNotNull())
    order = F.struct("indexed_at", *DOC_FIELDS)
    latest = named.groupBy("doc_id").agg(
        F.max_by(F.struct(*DOC_FIELDS, "indexed_at"), order).alias("d"))
    kept = latest.select("doc_id", *[F.col(f"d.{c}").alias(c) for c in DOC_FIELDS + ["indexed_at"]])
    content = F.sha2(F.to_json(F.struct(*DOC_FIELDS, "indexed_at")), 256)
    fields = [*DOC_FIELDS, "indexed_at"]
    unnamed = docs.where(F.col("doc_id").isNull()).groupBy(*fields).agg(F.count(F.lit(1)).alias("copies"))
    generated = unnamed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).withColumn(
        "doc_id", F.concat(F.lit(GENERATED_PREFIX), F.substring(content, 1, 32), F.lit("-"),
                           F.col("copy").cast("string")))
    return kept.unionByName(generated.select("doc_id", *DOC_FIELDS, "indexed_at"))


def search_documents(index: DataFrame, term_field: str, value: str | None,
                     match_field: str, text: str) -> DataFrame:
    """Documents whose ``term_field`` equals ``value`` exactly and ``match_field`` shares a token with ``text``."""
    query = tokens(F.lit(text))
    term = F.col(term_field) == F.lit(value) if value is not None else F.lit(False)
    hit = term & match_any(tokens(F.col(match_field)), query) & (F.size(query) > 0)
    return index.where(F.coalesce(hit, F.lit(False)))


def top_terms(hits: DataFrame, field: str, size: int = 10) -> DataFrame:
    """The ``size`` most frequent non-null values of ``field``, ties by value (binary order)."""
    counts = hits.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("value")).agg(
        F.count(F.lit(1)).alias("doc_count"))
    order = Window.orderBy(F.col("doc_count").desc(), F.col("value"))
    return (counts.orderBy(F.col("doc_count").desc(), F.col("value")).limit(size)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select("rank", "value", "doc_count"))


def faceted_search(index: DataFrame, term_field: str, value: str | None, match_field: str,
                   text: str, facet: str, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """The boolean query (term filter AND token match) and its top-``size`` facet over all hits."""
    hits = search_documents(index, term_field, value, match_field, text)
    return hits, top_terms(hits, facet, size)


def keyword_hits(sales: DataFrame, keyword: str | None) -> DataFrame:
    """Sale rows whose product name holds every token of ``keyword``; blank matches all."""
    query = tokens(F.lit(keyword or ""))
    return sales.where((F.size(query) == 0) | match_all(tokens(F.col("sku_name")), query))


PAGE_COLUMNS = ["order_detail_id", "order_id", "sku_id", "sku_name", "sku_price", "user_id",
                "user_gender", "user_age", "dt"]


def search_page(hits: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """One page of hits ordered by order_detail_id, with the total hit count on every row."""
    total = hits.agg(F.count(F.lit(1))).scalar()
    page = hits.orderBy("order_detail_id").offset(offset).limit(size)
    return page.select(*PAGE_COLUMNS, total.alias("total_hits"))


def _with_share(counts: DataFrame) -> DataFrame:
    """Add each row's share of all hits, 0 without hits; the counts are a handful of rows."""
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("share", F.when(total > 0, F.col("row_count") / total).otherwise(0.0).cast("double"))


def age_breakdown(spark: SparkSession, hits: DataFrame, day: str | None = None, date=None) -> DataFrame:
    """Hit rows per buyer age band: always the four bands, with their share of all hits.

    With ``day``, a date column of ``hits``, only the hits of ``date`` (default: the latest day) count.
    """
    counts = _counted(hits, age_band(F.col("user_age")).alias("age_band"), day, date)
    bands = spark.createDataFrame([(b,) for b in AGE_BANDS], "age_band string")
    return _with_share(bands.join(F.broadcast(counts), "age_band", "left").select(
        "age_band", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def gender_breakdown(hits: DataFrame, day: str | None = None, date=None) -> DataFrame:
    """Hit rows per buyer gender as stored (null as 'unknown'), with their share of all hits."""
    return _with_share(_counted(hits, F.coalesce("user_gender", F.lit(UNKNOWN)).alias("gender"), day, date))


def _counted(hits: DataFrame, group: Column, day: str | None, date) -> DataFrame:
    counts = hits.groupBy(*([day] if day else []), group).agg(F.count(F.lit(1)).alias("row_count"))
    return of_day(counts, day, date).drop(day) if day else counts
