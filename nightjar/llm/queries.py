"""The jobs on text corpora, each over the whole tables of a folder.

Every function takes the session and the folder that holds the tables, and
returns the job's result. Jobs that need a tokenizer's vocabulary find its file
in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import (
    contamination,
    fingerprints,
    language,
    language_model,
    licences,
    packing,
    personal_data,
    simhash,
    toxicity,
    warc,
    wordpieces,
)
from nightjar.llm.sampling import in_fold
from nightjar.llm.tokens import ByteBpe
from nightjar.sources.tables import read_table

TOXIC_FROM = 0.3
FIRST_CRAWL = 1_704_067_200  # 2024-01-01 00:00 UTC


def _vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_vocabulary() -> ByteBpe:
    """The vocabulary whose ids are packed."""
    return ByteBpe(_vocabulary_file("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a test item of ``benchmark``, whole or edited."""
    return contamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, for training."""
    return packing.pack(read_table(spark, tables, "documents"), byte_vocabulary(), capacity=1024, end_id=2)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, tables, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    network = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def word_piece_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of every document, to plan token budgets."""
    pieces = wordpieces.byte_pieces(_vocabulary_file("word_bpe_49k.json"))
    return wordpieces.token_counts(read_table(spark, tables, "documents"), wordpieces.PieceCounter(pieces, pieces))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen a quarter of the labels."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """The log-probability of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, tables, "documents")
    scored = language_model.score_texts(docs, docs.where(~in_fold(F.col("doc_id"), 5, 1)))
    others = [c for c in scored.columns if c != "doc_id"]
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 1).alias("held_out"), *others)


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that each document is or states."""
    return licences.licence_scan(read_table(spark, tables, "documents"), licences.known_licences(spark))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages through WARC archives and back, in the order of their capture history.

    The table has no capture times; pages count as fetched one a second, by id.
    """
    fetched = F.timestamp_seconds(F.lit(FIRST_CRAWL) + F.coalesce("page_id", F.lit(0)))
    return warc.archived(read_table(spark, tables, "pages").withColumn("captured_at", fetched), revisit_bytes=1000)


def weighted_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """A fingerprint of every document, compared with an edited form and with the next document."""
    return fingerprints.fingerprints(read_table(spark, tables, "documents"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in 3 bits at most."""
    grouped = simhash.near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=3, distance=3)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return grouped.select("doc_id", digits.alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, as ``kind:start:end``, with counts of what the patterns find."""
    found = personal_data.personal_data(F.col("text"), personal_data.train())
    spans = read_table(spark, tables, "documents").select("doc_id", found.alias("found"))
    order = F.array(*map(F.lit, personal_data.KINDS))
    written = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    placed = F.transform(
        F.concat("found.patterns", "found.learned"),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    count = lambda kind: F.size(F.filter("found.patterns", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(written(F.col("found.patterns")), 256).alias("base_sha256"),
        written(F.array_sort(placed)).alias("spans"),
    )
