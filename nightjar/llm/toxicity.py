"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram found in a text counts once. Its feature value is the naive Bayes
log-count ratio of the n-gram, the log of how much likelier it is in toxic than
in other training texts, and a logistic regression weighs these features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from nightjar.llm.sampling import sampled_texts
from nightjar.llm.storage import stored

SIZES = (3, 4, 5, 6)
TABLE_BITS = 22
CHUNK_CHARACTERS = 1 << 20
TRAINING_TASKS = 8


def ngram_slots(text: str) -> Iterator[np.ndarray]:
    """For each n-gram size, the hash slots of a text's n-grams in order.

    Letters are lower-cased and the text stands between blanks.
    """
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = np.where((letters >= 9) & (letters <= 13), np.uint32(32), letters)
    rolling = letters
    for size in range(2, max(SIZES) + 1):
        if len(letters) < size:
            return
        rolling = rolling[:-1] * np.uint32(0x9E3779B1) + letters[size - 1 :]
        if size in SIZES:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA77 + 2 * size)
            yield mixed >> np.uint32(32 - TABLE_BITS)


def present_slots(text: str, known: np.ndarray | None = None) -> np.ndarray:
    """The different slots of a whole text's n-grams, sorted; only those marked in ``known``, if given."""
    found = [np.empty(0, np.uint32)]
    for at in range(0, max(len(text), 1), CHUNK_CHARACTERS):  # overlapping, so that no n-gram is cut
        for slots in ngram_slots(text[max(at - max(SIZES), 0) : at + CHUNK_CHARACTERS]):
            found.append(np.unique(slots if known is None else slots[known[slots]]))
    return np.unique(np.concatenate(found))


class ToxicityModel:
    """``slots``: the chosen features' hash slots, sorted; ``weights``: the
    regression's weight times the log-count ratio of each; ``bias``."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray, bias: float):
        self.slots, self.weights, self.bias = slots, weights, bias
        self._known: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": None}

    def score(self, text: str | None) -> float:
        """The probability, 0 to 1, that a text is toxic."""
        if self._known is None:
            self._known = np.zeros(1 << TABLE_BITS, bool)
            self._known[self.slots] = True
        present = present_slots(text or "", self._known)
        total = self.bias + self.weights[np.searchsorted(self.slots, present)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _slot_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per slot, how many of a task's other and toxic texts have it."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[int(label), present_slots(text)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 1 << 16):
        slots = seen[at : at + (1 << 16)]
        yield pd.DataFrame({"slot": slots, "other": counts[0, slots], "toxic": counts[1, slots]})


def clearest_slots(sample: DataFrame, others: int, toxic: int, features: int, smoothing: float) -> pd.DataFrame:
    """The ``slot`` and log-count ``ratio`` of the n-grams that tell toxic texts best, by slot."""
    counted = sample.select("text", "label").mapInPandas(_slot_counts, "slot long, other long, toxic long")
    summed = counted.groupBy("slot").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    # N-grams seen once or twice do not crowd out real signs.
    known = summed.withColumn("seen", F.col("other") + F.col("toxic")).where("seen >= 3")
    sizes = float(np.log((toxic + 2 * smoothing) / (others + 2 * smoothing)))
    ratio = F.log((F.col("toxic") + smoothing) / (F.col("other") + smoothing)) - sizes
    # How far a ratio stands out from chance.
    clarity = F.abs("ratio") * F.sqrt("seen")
    ranked = known.withColumn("ratio", ratio).orderBy(clarity.desc(), "slot").limit(features)
    return ranked.select("slot", "ratio").toPandas().sort_values("slot", ignore_index=True)


def present_features(sample: DataFrame, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sampled text which of the ``slots`` it has, as a row of bits, and its label."""

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.zeros(1 << TABLE_BITS, bool)
        known[slots] = True
        for batch in batches:
            bits = [np.packbits(np.isin(slots, present_slots(t, known), assume_unique=True)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "bits": bits})

    rows = sample.withColumn("doc_id", F.xxhash64("doc_id")).mapInPandas(marked, "doc_id long, label int, bits binary").toPandas()
    rows = rows.sort_values("doc_id")
    packed = np.frombuffer(b"".join(rows["bits"]), np.uint8).reshape(len(rows), -1)
    return np.unpackbits(packed, axis=1, count=len(slots)), rows["label"].to_numpy() == 1


def regression(inputs: np.ndarray, toxic: np.ndarray, share: float, penalty: float, steps: int) -> np.ndarray:
    """Weights of a logistic regression, the last one for a constant input, by
    ``steps`` Newton steps under a ridge ``penalty``."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1), np.float32)])
    # Rows are weighed so that the sample stands for the expected share.
    weigh = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum()) * len(toxic)
    weights = np.zeros(inputs.shape[1])
    weights[-1] = np.log(share / (1 - share))
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        gradient = inputs.T @ (weigh * (guess - toxic)) + ridge * weights
        spread = np.sqrt(weigh * np.maximum(guess * (1 - guess), 1e-6)).astype(np.float32)
        curve = np.diag(ridge)
        for at in range(0, len(inputs), 500):
            part = inputs[at : at + 500] * spread[at : at + 500, None]
            curve += part.T @ part
        weights -= np.linalg.solve(curve, gradient)
    return weights


def train(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 2000,
    features: int = 2048,
    smoothing: float = 0.5,
    penalty: float = 5.0,
    steps: int = 8,
) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks.

    Learns from at most ``per_label`` whole texts of each label. Their n-grams
    are counted in the tasks, and the driver gets the ``features`` clearest ones
    and which texts have them. Scores stand for the share of toxic labels, not
    for that of the sample. With no usable label of one kind, every text gets
    the share of toxic labels as its score.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)")
    share = min(max(marked.agg(F.avg("label")).first()[0] or 0.0, 1e-4), 1 - 1e-4)
    sample = stored(sampled_texts(docs, marked, per_label).repartition(TRAINING_TASKS, "doc_id"), "labelled_texts")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    chosen = clearest_slots(sample, sizes[0], sizes[1], features, smoothing) if len(sizes) == 2 else None
    if chosen is None or chosen.empty:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    slots, ratios = chosen["slot"].to_numpy(), chosen["ratio"].to_numpy(np.float32)
    present, toxic = present_features(sample, slots)
    weights = regression(present * ratios, toxic, share, penalty, steps)
    return ToxicityModel(slots, weights[:-1] * ratios, float(weights[-1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's score of a text column; null and empty texts are scored too."""

    @pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return scored(text)
