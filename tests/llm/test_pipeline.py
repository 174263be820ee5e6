"""The corpus pipeline on documents made up for the test, with odd columns and without rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _length int, tags map<string,int>"


def folder(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] % 3 > 0), 0) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_run_with_odd_columns(spark, scratch, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    rows = [(i, " ".join(rng.choices(words, k=120)), "en", "s", 0, i, {"a": i}) for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s", 0, None, None) for i in range(10)]  # copies
    rows += [(5, "short", None, None, None, 1, {}), rows[7], (200, None, None, None, None, None, None), (None, "x y", "en", "s", 0, 1, {"b": 2})]
    monkeypatch.setattr(corpus_pipeline, "ACCEPT_SCORE", 0.0)  # keep all, so that the later stages have work
    got = corpus_pipeline.run(spark, folder(spark, f"{scratch}/in", rows)).toPandas()
    assert not set(range(100, 110)) & set(got.doc_id) and set(range(60)) <= set(got.doc_id)
    assert (got.groupby("sequence_id").length.sum() <= 4096).all()


def test_run_without_documents(spark, scratch):
    assert corpus_pipeline.run(spark, folder(spark, f"{scratch}/in", [])).count() == 0
