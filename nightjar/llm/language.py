"""Language identification by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of a fixed length. In each window,
filters of several widths slide over the embedded bytes, every filter keeps its
strongest answer, and a softmax layer turns the answers into probabilities. A
text's language is the one with the greatest mean probability over its windows.
The network is trained in numpy on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from nightjar.llm.sampling import labelled_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
WINDOWS_AT_ONCE = 512
UNDETERMINED = "und"


def windows(data: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last filled up with zeros."""
    count = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)


class ByteNetwork:
    """Weights: ``embedding`` (256 bytes), ``filters`` (the widest filter's
    inputs by all filters; narrow ones are zero beyond their width), ``bias``,
    ``dense`` and ``dense_bias``."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.embedding = draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        widest, total = max(WIDTHS), FILTERS * len(WIDTHS)
        self.shape = np.zeros((widest * EMBEDDING, total), np.float32)
        for n, width in enumerate(WIDTHS):
            self.shape[: width * EMBEDDING, n * FILTERS : (n + 1) * FILTERS] = 1
        self.filters = draw.normal(0, 0.3, self.shape.shape).astype(np.float32) * self.shape
        self.bias = np.zeros(total, np.float32)
        self.dense = draw.normal(0, 0.1, (total, len(languages))).astype(np.float32)
        self.dense_bias = np.zeros(len(languages), np.float32)

    def _slide(self, rows: np.ndarray) -> np.ndarray:
        """The embedded bytes under the widest filter, at each of its places."""
        embedded = self.embedding[rows].reshape(len(rows), -1)
        places = WINDOW - max(WIDTHS) + 1
        step = embedded.strides[1]
        shape, strides = (len(rows), places, max(WIDTHS) * EMBEDDING), (embedded.strides[0], EMBEDDING * step, step)
        return np.lib.stride_tricks.as_strided(embedded, shape, strides).reshape(-1, shape[2])

    def _strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Max pooling, and the places slid over."""
        slid = self._slide(rows)
        return (slid @ self.filters).reshape(len(rows), -1, len(self.bias)), slid

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """One row of probabilities per window."""
        parts = [self._strongest(rows[n : n + 64])[0].max(axis=1) for n in range(0, len(rows), 64)]
        return self._softmax(np.concatenate(parts))

    def train(self, rows: np.ndarray, targets: np.ndarray, epochs: int = 10, rate: float = 0.005, seed: int = 7) -> None:
        """Adam on the cross-entropy, in batches of 64 windows."""
        draw = np.random.default_rng(seed)
        names = ("embedding", "filters", "bias", "dense", "dense_bias")
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), 64):
                batch, wanted = rows[order[at : at + 64]], targets[order[at : at + 64]]
                answers, slid = self._strongest(batch)
                best = answers.argmax(axis=1)
                pooled = np.take_along_axis(answers, best[:, None], 1)[:, 0]
                error = self._softmax(pooled)
                error[np.arange(len(batch)), wanted] -= 1
                error /= len(batch)
                active = np.maximum(pooled + self.bias, 0)
                back = (error @ self.dense.T) * (active > 0)
                under = slid.reshape(len(batch), -1, slid.shape[1])[np.arange(len(batch))[:, None], best]
                found = {"dense": active.T @ error, "dense_bias": error.sum(0), "bias": back.sum(0)}
                found["filters"] = np.einsum("bfi,bf->if", under, back) * self.shape
                found["embedding"] = np.zeros_like(self.embedding)
                spread = back[:, :, None, None] * self.filters.T.reshape(1, len(self.bias), -1, EMBEDDING)
                places = best[:, :, None] + np.arange(max(WIDTHS))
                np.add.at(found["embedding"], batch[np.arange(len(batch))[:, None, None], places], spread)
                step += 1
                for name in names:
                    mean, square = moments[name]
                    mean += 0.1 * (found[name] - mean)
                    square += 0.001 * (found[name] ** 2 - square)
                    slope = (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                    setattr(self, name, getattr(self, name) - np.float32(rate) * slope.astype(np.float32))

    def identify(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and its mean probability for each text; undetermined
        with 0 for a null text and one without any letter."""
        found: list[tuple[str, float]] = []
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []

        def run() -> None:
            owner = np.concatenate(owners)
            np.add.at(sums, owner, self.probabilities(np.concatenate(waiting)))
            np.add.at(counts, owner, 1)
            waiting.clear()
            owners.clear()

        for number, text in enumerate(texts):
            if text and any(map(str.isalpha, text)):
                rows = windows(text.encode("utf-8", "replace"))
                for at in range(0, len(rows), WINDOWS_AT_ONCE):
                    waiting.append(rows[at : at + WINDOWS_AT_ONCE])
                    owners.append(np.full(len(waiting[-1]), number))
                    if sum(map(len, owners)) >= WINDOWS_AT_ONCE:
                        run()
        if waiting:
            run()
        for total, count in zip(sums, counts):
            best = int(total.argmax()) if len(total) else 0
            found.append((self.languages[best], min(float(total[best] / count), 1.0)) if count else (UNDETERMINED, 0.0))
        return found


def fit(texts: list[str], labels: list[str], windows_per_text: int = 4) -> ByteNetwork:
    """Train on labelled texts; each gives up to ``windows_per_text`` windows, spread over it."""
    network = ByteNetwork(sorted(set(labels)))
    rows, targets = [], []
    for text, label in zip(texts, labels):
        own = windows(text.encode("utf-8", "replace"))
        taken = np.unique(np.linspace(0, len(own) - 1, windows_per_text).astype(int)) if len(own) else []
        rows.extend(own[taken])
        targets.extend([network.languages.index(label)] * len(taken))
    if len(network.languages) > 1 and rows:
        network.train(np.array(rows), np.array(targets))
    return network


def train(docs: DataFrame, per_language: int = 600, characters: int = 5_000) -> ByteNetwork:
    """Fit on ``docs`` (``doc_id, text, lang``), with at most ``per_language``
    texts of each non-null ``lang`` and ``characters`` of each text."""
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language, characters)
    return fit(list(sample["text"]), list(sample["label"]))


def language(text: Column, network: ByteNetwork) -> Column:
    """A struct of ``lang``, ``und`` for null texts and those without a letter,
    and ``score``, the language's probability. A network without languages,
    which comes from training on no rows, calls every text ``und``."""

    @pandas_udf("lang string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = network.identify(list(texts)) if network.languages else [(UNDETERMINED, 0.0)] * len(texts)
            yield pd.DataFrame(rows, columns=["lang", "score"]).astype({"lang": "object", "score": "float64"})

    return identified(text)
