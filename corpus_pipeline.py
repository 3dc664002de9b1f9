"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept, and its result is
written as a Parquet table, so that a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import contamination, language, packing, simhash, toxicity
from nightjar.llm.queries import TOXIC_FROM, byte_vocabulary
from nightjar.llm.storage import stored
from nightjar.sources.tables import read_table

# The winner among n languages always has 1/n at least, so this counts from five languages on.
LEAST_LANGUAGE_SCORE = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold, learned from ``labels``."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text that can be read: those that are null or have no letter go.

    With more than four learned languages, texts that fit none of them go too.
    """
    found = language.language(F.col("text"), language.train(docs))
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Of rows with equal ids one stays. Rows without an id can't be told apart and all stay.
    """
    groups = stored(simhash.near_duplicate_groups(docs, shingle_words=3, distance=3), "groups")
    # Far fewer documents go than stay, so the join is on those that go.
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    repeated = stored(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1"), "repeated")
    kept = docs.join(copies, "doc_id", "left_anti")
    if not repeated.isEmpty():
        single = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(single)
    return kept.select(docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of ``benchmark``."""
    leaks = stored(contamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id"), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 1024 tokens."""
    return packing.pack(docs, byte_vocabulary(), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaked_tests),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
