"""Prepare a training corpus from raw documents in five stages.

Low-quality documents go, one document of each near-duplicate group stays,
passages that earlier documents hold are cut, personal data is masked, and
what is left is packed into token sequences. Every stage reads what the stage
before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.jobs import ACCEPT_SCORE, quality_labels, tokenizer_file
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack_documents
from shoplens.llm.personal_data import mask_personal_data
from shoplens.llm.quality import fit_quality, keep_quality
from shoplens.llm.repeated_passages import remove_repeated_passages
from shoplens.llm.tables import read
from shoplens.session import checkpoint_root

# How many words a packing task remembers, about 200 bytes each. Worker processes outlive a stage, so nothing is kept for later tasks.
CACHED_WORDS = 250_000


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality score is at least 0.3."""
    return keep_quality(docs, fit_quality(docs, quality_labels(spark, sf_dir)), ACCEPT_SCORE)


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """One row of each doc_id: the one with the longest text, ties by text and then the other columns."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    # Written as JSON, columns of any type can be compared.
    order = F.struct(F.length("text"), "text", F.to_json(F.struct(*rest)) if rest else F.lit(0))
    best = docs.groupBy("doc_id").agg(F.max_by(F.struct("text", *rest), order).alias("best"))
    return best.select("doc_id", "best.*").select(*(f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 percent of its shingles.

    Rows that repeat a doc_id are one document, of which the row with the
    longest text stays. Rows without a doc_id all stay.
    """
    kept = near_duplicates(docs, percent=80).where("kept and doc_id is not null").select("doc_id").distinct()
    named = one_row_per_document(docs.join(kept, "doc_id", "left_semi").select(*(f"`{c}`" for c in docs.columns)))
    return named.unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the words of passages that earlier documents hold; other texts stay as they are."""
    return remove_repeated_passages(docs)


def mask_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4096 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file(), cached_words=CACHED_WORDS, keep_words=False)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("personal data masking", mask_private_values),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each result for the next."""
    docs = read(spark, sf_dir, "documents")
    base = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
