"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id, written as text, leaves ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def sampled_texts(docs: DataFrame, labels: DataFrame, per_label: int, text: Column | None = None) -> DataFrame:
    """``doc_id, label, text`` of at most ``per_label`` documents of each label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``; there must be few different labels. Texts are whole unless
    ``text`` says what to take of them. Which documents are taken depends on
    their ids alone. Nulls are left out, and of repeated ids one row counts.
    """
    keyed = labels.select("doc_id", "label").dropna().dropDuplicates(["doc_id"]).withColumn("key", F.xxhash64("doc_id"))
    # Every slice ranks its own rows, so that only its best ones meet in one task.
    sliced = Window.partitionBy("label", F.pmod("key", F.lit(SLICES))).orderBy("key", "doc_id")
    leaders = keyed.withColumn("n", F.row_number().over(sliced)).where(F.col("n") <= -(-per_label // SLICES))
    overall = Window.partitionBy("label").orderBy("n", "key", "doc_id")
    chosen = leaders.withColumn("place", F.row_number().over(overall)).where(F.col("place") <= per_label)
    texts = docs.select("doc_id", (F.col("text") if text is None else text).alias("text")).dropna()
    # The chosen ids are at most per_label for each label, whatever the size of the tables.
    return texts.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").dropDuplicates(["doc_id"])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, characters: int) -> pd.DataFrame:
    """The ``label`` and ``text`` of :func:`sampled_texts` on the driver, of a very
    long text its first ``characters`` characters."""
    found = sampled_texts(docs, labels, per_label, F.substring("text", 1, characters))
    return found.toPandas().sort_values("doc_id", ignore_index=True)[["label", "text"]]
