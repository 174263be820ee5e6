"""Memory of the Python steps: small batches, and nothing kept after a task."""

import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.llm.jobs import tokenizer_file
from shoplens.llm.packing import pack_documents
from shoplens.llm.tables import PART_BYTES, map_batches


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes], "first": [batch.column("id")[0].as_py()]})


def test_wide_rows_come_in_small_batches(spark):
    rows = spark.range(0, 3000, numPartitions=1).withColumn("text", F.repeat(F.lit("x"), 5000))
    got = map_batches(rows, _sizes, "n long, size long, first long").collect()
    assert sum(r.n for r in got) == 3000 and max(r.size for r in got) <= PART_BYTES
    assert [r.first for r in got] == [sum(r.n for r in got[:i]) for i in range(len(got))]


def test_a_row_larger_than_a_batch_stays_whole(spark):
    rows = spark.range(0, 3, numPartitions=1).withColumn("text", F.repeat(F.lit("x"), PART_BYTES + 1))
    assert [r.n for r in map_batches(rows, _sizes, "n long, size long, first long").collect()] == [1, 1, 1]


def test_packing_is_the_same_when_no_words_are_kept(spark):
    docs = spark.range(0, 200, numPartitions=2).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word "), "id", F.lit(" ")), 90).alias("text"))
    kept, fresh = (pack_documents(docs, tokenizer_file(), keep_words=k).orderBy("doc_id", "start").collect() for k in (True, False))
    assert kept == fresh and len(kept) >= 200
