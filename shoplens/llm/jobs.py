"""Preparation jobs over the tables of a data folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language_model import fit_language_model, score_texts
from shoplens.llm.main_text import extract_main_text
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.near_vectors import near_duplicate_vectors
from shoplens.llm.packing import pack_documents
from shoplens.llm.personal_data import find_personal_data
from shoplens.llm.pieces import encode_pieces
from shoplens.llm.quality import fit_quality, score_quality
from shoplens.llm.repeated_passages import passage_removal_digest
from shoplens.llm.source_mixing import mix_sources
from shoplens.llm.tables import crc_bucket, read
from shoplens.llm.vector_search import nearest_vectors

ACCEPT_SCORE = 0.3


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """The quality labels to learn from: all but the held-out fifth."""
    return read(spark, root, "labels").where(crc_bucket(F.col("doc_id")) != 0).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; the model never sees the held-out fifth of the labels."""
    docs = read(spark, root, "documents")
    return score_quality(docs, fit_quality(docs, quality_labels(spark, root))).select(
        "doc_id", (crc_bucket(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 85 percent or more."""
    return near_duplicates(read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Count and remove the words of 50-word windows that earlier documents hold."""
    return passage_removal_digest(read(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find e-mail and IP addresses, cards, phones and learned kinds in every document."""
    return find_personal_data(read(spark, root, "documents"))


def tokenizer_file() -> str:
    """The packing tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens, with a checksum per piece."""
    return pack_documents(read(spark, root, "documents"), tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "embeddings").withColumnRenamed("embedding", "vector")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of one label whose cosine is 0.98 or more."""
    return near_duplicate_vectors(_embeddings(spark, root))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _embeddings(spark, root)
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read(spark, root, "pages"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a trigram model that has not seen the held-out fifth."""
    docs = read(spark, root, "documents")
    model = fit_language_model(docs.where(crc_bucket(F.col("doc_id")) != 1))
    return score_texts(docs, model).withColumn("held_out", crc_bucket(F.col("doc_id")) == 1)


def piece_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """The three best segmentations of every document into vocabulary pieces."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return encode_pieces(read(spark, root, "documents"), f.read())


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Take half as many words again as there are, sources weighted 5, 2, 1 in turn and none beyond twice its size."""
    return mix_sources(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
