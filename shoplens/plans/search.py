"""Member-index and sale-search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import search as se
from shoplens.plans.common import on_latest
from shoplens.plans.sales import SALE_SQL, sale_detail_stream
from shoplens.sources.tables import read_profile_docs

# The member search the index serves: exact name filter, token match on the
# birth date and a ten-value facet on the second favourite activity.
DEFAULT_TERM_FIELD = "username"
DEFAULT_TERM_VALUE = "男孩子"
DEFAULT_MATCH_FIELD = "birth"
DEFAULT_MATCH_TEXT = "1997"
DEFAULT_FACET = "favor2"


def index_member_docs(spark: SparkSession, root: str) -> DataFrame:
    """The member index after bulk-writing every profile document."""
    return se.index_documents(read_profile_docs(spark, root))


INDEX_SQL = """
WITH named AS (
  SELECT * FROM profile_docs WHERE doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY indexed_at DESC, username DESC NULLS LAST,
          stu_id DESC NULLS LAST, birth DESC NULLS LAST, gender DESC NULLS LAST,
          favor1 DESC NULLS LAST, favor2 DESC NULLS LAST) = 1
),
idx AS (
  SELECT doc_id, username, stu_id, birth, gender, favor1, favor2,
         timezone('UTC', indexed_at) AS indexed_at FROM named
  UNION ALL
  SELECT NULL, username, stu_id, birth, gender, favor1, favor2, timezone('UTC', indexed_at)
  FROM profile_docs WHERE doc_id IS NULL
)
"""

INDEX_MEMBER_DOCS_CONTENT_SQL = INDEX_SQL + "SELECT * EXCLUDE (doc_id) FROM idx"


def write_member_index(spark: SparkSession, root: str, index: str) -> DataFrame:
    """Bulk-write every profile document into an index folder and return the index as read.

    Documents without an id get their generated id first; a document the
    index rejects fails the write. Writing the same input twice leaves the
    index as read unchanged.
    """
    from shoplens.sources import sinks
    docs = se.index_documents(read_profile_docs(spark, root))
    sinks.write_documents(docs, index, sinks.next_batch_id(spark, index), order_by=["indexed_at", *se.DOC_FIELDS])
    return read_member_index(spark, index)


def read_member_index(spark: SparkSession, index: str) -> DataFrame:
    """The member index: per doc_id the latest document by indexed_at, then content."""
    from shoplens.sources import sinks
    return sinks.read_keyed(spark, index, ["doc_id"], ["indexed_at", *se.DOC_FIELDS])


def member_doc_search(spark: SparkSession, root: str, term_field: str = DEFAULT_TERM_FIELD,
                      value: str | None = DEFAULT_TERM_VALUE,
                      match_field: str = DEFAULT_MATCH_FIELD,
                      text: str = DEFAULT_MATCH_TEXT) -> DataFrame:
    """Documents passing the exact term filter and the token match."""
    hits = se.search_documents(index_member_docs(spark, root), term_field, value, match_field, text)
    return hits.select("doc_id", *se.DOC_FIELDS)


def member_favor_facet(spark: SparkSession, root: str, facet: str = DEFAULT_FACET,
                       size: int = 10, term_field: str = DEFAULT_TERM_FIELD,
                       value: str | None = DEFAULT_TERM_VALUE,
                       match_field: str = DEFAULT_MATCH_FIELD,
                       text: str = DEFAULT_MATCH_TEXT) -> DataFrame:
    """The ten most frequent values of a facet field among the search hits."""
    hits = member_doc_search(spark, root, term_field, value, match_field, text)
    return se.top_terms(hits, facet, size)


def sale_hits(spark: SparkSession, root: str, date=None, keyword: str = "") -> DataFrame:
    sales = on_latest(sale_detail_stream(spark, root), "dt", date)
    return se.keyword_hits(sales, keyword)


def sale_search_page(spark: SparkSession, root: str, date=None, keyword: str = "",
                     offset: int = 0, size: int = 10) -> DataFrame:
    """One page of a day's sale rows matching a keyword (default: latest day, every row)."""
    return se.search_page(sale_hits(spark, root, date, keyword), offset, size)


SALE_SEARCH_PAGE_SQL = SALE_SQL + """,
hits AS (SELECT * FROM sale WHERE dt = (SELECT max(dt) FROM sale))
SELECT order_detail_id, order_id, sku_id, sku_name, sku_price, user_id, user_gender, user_age, dt,
       (SELECT count(*) FROM hits) AS total_hits
FROM hits ORDER BY order_detail_id LIMIT 10
"""


def _day_hits(spark: SparkSession, root: str, date, keyword: str) -> tuple:
    """Hits and how to choose their day: after counting where possible, so that the sales are joined once.

    The latest day is that of all sales, so with a keyword it has to be found first.
    """
    if keyword and date is None:
        return (sale_hits(spark, root, date, keyword),)
    return se.keyword_hits(sale_detail_stream(spark, root), keyword), "dt", date


def sale_age_breakdown(spark: SparkSession, root: str, date=None, keyword: str = "") -> DataFrame:
    """Count and share of a day's keyword hits per buyer age band."""
    return se.age_breakdown(spark, *_day_hits(spark, root, date, keyword))


SALE_AGE_BREAKDOWN_SQL = SALE_SQL + """,
hits AS (SELECT * FROM sale WHERE dt = (SELECT max(dt) FROM sale)),
bands AS (SELECT * FROM (VALUES ('20岁以下'), ('20-30岁'), ('30岁以上'), ('unknown')) b(age_band)),
counted AS (
  SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '20岁以下'
              WHEN user_age < 30 THEN '20-30岁' ELSE '30岁以上' END AS age_band, count(*) AS n
  FROM hits GROUP BY 1
)
SELECT b.age_band, coalesce(c.n, 0) AS row_count,
       CASE WHEN (SELECT count(*) FROM hits) > 0
            THEN coalesce(c.n, 0) / (SELECT count(*) FROM hits) ELSE 0.0 END AS share
FROM bands b LEFT JOIN counted c USING (age_band)
"""


def sale_gender_breakdown(spark: SparkSession, root: str, date=None, keyword: str = "") -> DataFrame:
    """Count and share of a day's keyword hits per buyer gender."""
    return se.gender_breakdown(*_day_hits(spark, root, date, keyword))


SALE_GENDER_BREAKDOWN_SQL = SALE_SQL + """,
hits AS (SELECT * FROM sale WHERE dt = (SELECT max(dt) FROM sale))
SELECT coalesce(user_gender, 'unknown') AS gender, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM hits) AS share
FROM hits GROUP BY 1
"""
