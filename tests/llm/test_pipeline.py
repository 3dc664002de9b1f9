"""The corpus pipeline on made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up rows: exact copies, a repeated row, rows without a text, an id or a letter.
DOCS = [
    (1, "one two three four five six seven eight nine ten", "en", "s", 1),
    (2, "one two three four five six seven eight nine ten", "en", "s", 1),
    (3, "an altogether other text about rivers and hills and small towns", "en", "s", 1),
    (3, "an altogether other text about rivers and hills and small towns", "en", "s", 1),
    (4, None, None, None, None),
    (5, "1234 !!", "en", "s", 1),
    (None, "some text without an id but with enough words to read", "en", "s", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    # Both texts without words or with one shingle only stand for themselves.
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "None"]


def test_texts_without_letters_go(spark, docs):
    kept = corpus_pipeline.drop_unreadable(spark, docs, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "3", "None"]


def test_all_stages(spark, sf001, docs):
    packed = corpus_pipeline.run(spark, sf001)
    ids = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id")
    assert packed.count() > 0 and packed.join(ids, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    rows = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, sf001)
    assert rows.count() == 0
