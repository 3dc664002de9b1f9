"""Text probabilities under a log-bilinear neural language model.

The model predicts the class of each token from the tokens before it. A frequent
token is a class of its own; all others are put in groups by their first two
bytes, and within its group a token has its smoothed share of the training
counts. The score of a class is bilinear: the vectors of the tokens before are
weighed by position, added up and multiplied with the class's own vector.

Training is noise-contrastive: the model learns to tell real next tokens from
ones drawn by frequency, which needs no sum over all classes. Scoring does
normalise, by one matrix product for a batch of places.

Every task trains on its own texts, and the tasks' weights are averaged several
times on the way, so that the model learns from all training texts. Counts cover
all training documents. The commonest tokens' counts travel to the tasks; all
others are looked up in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.storage import stored

END = b""  # after the last word of every text
SINGLE_CLASSES = 192
GROUPS = 64
CONTEXT = 6
DIMENSIONS = 32
COMMON_TOKENS = 1 << 17
PREFIX_BYTES = 2
PLACES_AT_ONCE = 512  # their scores fit into a core's cache
TRAINED_AT_ONCE = 1 << 17
RATES = (0.01, 0.01, 0.005, 0.002)  # of the rounds of training; weights are averaged after each


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, split at ASCII white space, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """``token, n`` over the ``text`` of all ``docs``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update(tokens(text))
            yield pd.DataFrame({"token": list(found), "n": np.fromiter(found.values(), np.int64, len(found))})

    return docs.select("text").mapInPandas(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """The commonest tokens with their counts, ``most`` at most.

    Counts are cut at a step of a scale of eighths of powers of two, so that
    only the chosen tokens reach the driver.
    """
    step = F.floor(F.log2("n") * 8)
    total, cut = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # 512 steps at most
        total += row["count"]
        if total > most:
            break
        cut = row["step"]
    chosen = counts.where(step >= cut).collect() if cut is not None else []
    return sorted(((bytes(r["token"]), r["n"]) for r in chosen), key=lambda x: (-x[1], x[0]))


class Vocabulary:
    """Classes of tokens, and the training counts of the commonest ones.

    ``groups`` maps first bytes to classes; bytes that it lacks share the last
    class. ``spread`` has log10 of each class's smoothed total, 0 for single tokens.
    """

    def __init__(self, common: list[tuple[bytes, int]], prefixes: list[tuple[bytes, int, int]]):
        """``common``: tokens and counts, commonest first. ``prefixes``: first
        bytes, count and number of different tokens, over all tokens."""
        single = common[:SINGLE_CLASSES]
        totals = {bytes(p): np.array([n, kinds], np.int64) for p, n, kinds in prefixes}
        for token, n in single:
            totals[token[:PREFIX_BYTES]] -= (n, 1)
        ordered = sorted(totals, key=lambda p: (-totals[p][0], p))
        self.single = len(single)
        self.classes = self.single + GROUPS
        self.groups = {p: self.single + n for n, p in enumerate(ordered[: GROUPS - 1])}
        self.mass, kinds = np.zeros(self.classes), np.zeros(self.classes)
        self.mass[: self.single] = [n for _, n in single]
        for prefix, (n, distinct) in totals.items():
            self.mass[self.group(prefix)] += n
            kinds[self.group(prefix)] += distinct
        self.spread = np.log10(self.mass + 0.5 * (kinds + 1))
        self.spread[: self.single] = 0
        self.number = {token: n for n, (token, _) in enumerate(common)}
        self.log_count = np.log10(np.array([n for _, n in common] or [0]) + 0.5)
        self.class_of = np.array([n if n < self.single else self.group(t) for n, (t, _) in enumerate(common)] or [0], np.int64)

    def group(self, token: bytes) -> int:
        return self.groups.get(token[:PREFIX_BYTES], self.classes - 1)

    def look_up(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each token among the common ones, or -1, and its class."""
        numbers = np.fromiter(map(self.number.get, found, repeat(-1)), np.int64, len(found))
        classes = self.class_of[numbers]
        for place in np.flatnonzero(numbers < 0):
            classes[place] = self.group(found[place])
        return numbers, classes


def _summed(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size``, the sum of the values that have it as index."""
    order = np.argsort(index.astype(np.int16), kind="stable")  # short numbers are sorted in one go
    ordered = index[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    total = np.zeros((size, *values.shape[1:]), np.float32)
    total[ordered[first]] = np.add.reduceat(values.take(order, axis=0), first)
    return total


class LogBilinearModel:
    """``before``: a vector for each class as context, and one for the start of a
    text; ``position``: the weight of each place before; ``after`` and ``bias``:
    each class as the next one."""

    WEIGHTS = ("before", "position", "after", "bias")

    def __init__(self, mass: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.noise = (mass + 1) / (mass + 1).sum()
        self.start = len(mass)
        self.before = draw.normal(0, 0.1, (len(mass) + 1, DIMENSIONS)).astype(np.float32)
        self.position = np.tile(1 / np.arange(1, CONTEXT + 1)[:, None], DIMENSIONS).astype(np.float32)
        self.after = draw.normal(0, 0.1, (len(mass), DIMENSIONS)).astype(np.float32)
        self.bias = np.log(self.noise).astype(np.float32)
        self.steps = 0
        self.moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in self.WEIGHTS}

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([getattr(self, n).ravel() for n in self.WEIGHTS])

    def set_flat(self, weights: np.ndarray) -> None:
        """Take over weights in the order of ``flat``."""
        at = 0
        for name in self.WEIGHTS:
            old = getattr(self, name)
            setattr(self, name, weights[at : at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size

    def join(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts in one row, each behind ``CONTEXT`` starts, and the places of their tokens."""
        lead = np.full(CONTEXT, self.start)
        row = np.concatenate([x for t in texts for x in (lead, t)])
        return row, np.flatnonzero(row != self.start)

    def train(self, texts: list[np.ndarray], epochs: int = 3, batch: int = 1024, noise: int = 128, rate: float = 0.01) -> None:
        """Noise-contrastive estimation with Adam; a batch shares its noise tokens.

        Batches are runs of neighbouring places, in random order, and each place
        is learned once an epoch. A later call goes on from an earlier one.
        """
        draw = np.random.default_rng(11 + self.steps)
        row, _ = self.join(texts)
        offset = np.log(noise * self.noise).astype(np.float32)
        begins = np.arange(CONTEXT, len(row), batch)
        shares = self.noise.cumsum()
        errors = np.empty((batch, noise), np.float32)
        for begin in np.concatenate([draw.permutation(begins) for _ in range(epochs)]):
            self.steps += 1
            part = row[begin - CONTEXT : begin + batch]
            size = len(part) - CONTEXT
            counts = (part[CONTEXT:] != self.start).astype(np.float32) / batch  # starts are not predicted
            real = np.where(counts > 0, part[CONTEXT:], 0)
            false = (shares / shares[-1]).searchsorted(draw.random(noise), side="right")
            vectors = self.before.take(part, axis=0)
            earlier = [slice(CONTEXT - k, CONTEXT - k + size) for k in range(1, CONTEXT + 1)]
            hidden = sum(vectors[e] * p for e, p in zip(earlier, self.position))
            after_real, after_false = self.after.take(real, axis=0), self.after.take(false, axis=0)
            real_score = np.einsum("bd,bd->b", hidden, after_real) + (self.bias[real] - offset[real])
            real_error = -counts / (1 + np.exp(np.clip(real_score, -30, 30)))
            false_error = np.matmul(hidden, -after_false.T, out=errors[:size])  # the score with its sign changed, and then the error in its place
            false_error -= self.bias[false] - offset[false]
            np.exp(np.minimum(false_error, 30, out=false_error), out=false_error)
            false_error += 1
            np.divide(counts[:, None], false_error, out=false_error)
            back = real_error[:, None] * after_real
            back += false_error @ after_false
            spread = np.zeros_like(vectors)
            shifted = np.empty_like(back)
            for e, p in zip(earlier, self.position):
                spread[e] += np.multiply(back, p, out=shifted)
            classes = len(self.noise)
            # The last column belongs to the bias.
            slopes = np.empty((size + noise, DIMENSIONS + 1), np.float32)
            np.multiply(real_error[:, None], hidden, out=slopes[:size, :-1])
            slopes[:size, -1] = real_error
            slopes[size:, :-1] = false_error.T @ hidden
            slopes[size:, -1] = false_error.sum(axis=0)
            after = _summed(np.append(real, false), slopes, classes)
            found = {
                "before": _summed(part, spread, classes + 1),
                "position": np.stack([np.einsum("bd,bd->d", back, vectors[e]) for e in earlier]),
                "after": after[:, :-1],
                "bias": after[:, -1],
            }
            for name in self.WEIGHTS:
                mean, square = self.moments[name]
                mean += 0.1 * (found[name] - mean)
                square += 0.001 * (found[name] ** 2 - square)
                slope = (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)
                setattr(self, name, getattr(self, name) - np.float32(rate) * slope.astype(np.float32))

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of the normalised probability of every token's class, texts one after another."""
        row, places = self.join(texts)
        # One more column holds the bias, so that the product adds it.
        weighed = [np.pad(self.before * p, ((0, 0), (0, 1)), constant_values=k == 0) for k, p in enumerate(self.position)]
        after = np.column_stack([self.after, self.bias]).T.copy()
        room, ones = np.empty((PLACES_AT_ONCE, len(self.bias)), np.float32), np.ones(len(self.bias), np.float32)
        found = np.empty(len(places))
        for n in range(0, len(places), PLACES_AT_ONCE):
            at = places[n : n + PLACES_AT_ONCE]
            hidden = weighed[0].take(row[at - 1], axis=0)
            for k, w in enumerate(weighed[1:], 2):
                hidden += w.take(row[at - k], axis=0)
            scores = np.matmul(hidden, after, out=room[: len(at)])
            np.clip(scores, -80, 80, out=scores)  # the sum of their powers stays finite
            real = scores[np.arange(len(at)), row[at]]
            found[n : n + len(at)] = real - np.log(np.exp(scores, out=scores) @ ones)
        return found / np.log(10)


def train_on_all(training: DataFrame, vocabulary: Broadcast, model: LogBilinearModel) -> None:
    """Train ``model`` on the whole of every training text.

    In each round the tasks start from the same weights, and what they learn is
    averaged by their numbers of tokens. The rounds share out the texts, so that
    each text is learned once, however many there are.
    """
    for number, rate in enumerate(RATES):

        def learn(batches: Iterator[pd.DataFrame], rate: float = rate) -> Iterator[pd.DataFrame]:
            own, waiting, size, learned = deepcopy(model), [], 0, 0
            for batch in batches:
                for text in batch["text"]:
                    waiting.append(vocabulary.value.look_up(tokens(text))[1])
                    size += len(waiting[-1])
                    if size >= TRAINED_AT_ONCE:
                        own.train(waiting, epochs=1, rate=rate)
                        waiting, size, learned = [], 0, learned + size
            if waiting:
                own.train(waiting, epochs=1, rate=rate)
            if learned + size:
                yield pd.DataFrame({"tokens": [learned + size], "weights": [own.flat()]})

        share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(len(RATES))) == number
        trained = training.where(share).select("text").mapInPandas(learn, "tokens long, weights array<float>")
        weights = trained.select("tokens", F.posexplode("weights").alias("place", "weight")).groupBy("place")
        mean = weights.agg((F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).alias("mean")).toPandas()
        if len(mean):  # one row for each weight, whatever the number of texts
            model.set_flat(mean.sort_values("place")["mean"].to_numpy())


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The log10 probability of every text, with a unigram model's beside it.

    Both tables need ``doc_id`` and ``text``; other columns are not read. The
    neural part and the counts learn from the whole of all ``training`` texts.

    Returns one row per row of ``docs``: ``doc_id, n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens`` (all of training),
    ``base_score`` (each token by its training count plus a half) and ``score``.
    Null and empty texts consist of the end token. Rows with null or repeated
    ids are scored each for itself. Without training texts, counts are zero.
    """
    counts = stored(count_tokens(training), "tokens")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = commonest(counts, COMMON_TOKENS)
    prefix = F.substring("token", 1, PREFIX_BYTES)
    groups = counts.groupBy(prefix.alias("prefix")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    vocabulary = Vocabulary(common, [tuple(r) for r in groups.collect()])  # at most 256**2 + 257 rows
    model = LogBilinearModel(vocabulary.mass)
    known_words = docs.sparkSession.sparkContext.broadcast(vocabulary)
    if total:
        train_on_all(training, known_words, model)
    share = float(np.log10(total + 0.5 * (distinct + 1)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = known_words.value
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.iloc[first : first + 500]
                found = [tokens(t) for t in part["text"]]
                looked_up = [vocabulary.look_up(t) for t in found]
                sizes = np.array([len(t) for t in found])
                numbers = np.concatenate([n for n, _ in looked_up])
                classes = np.concatenate([c for _, c in looked_up])
                known = np.where(numbers >= 0, vocabulary.log_count[numbers], 0)
                inner = np.where(classes < vocabulary.single, 0, known) - vocabulary.spread[classes]
                neural = model.log_probabilities([c for _, c in looked_up])
                starts = np.cumsum(sizes) - sizes
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].astype("Int64"),
                        "row": part["row"],
                        "n_tokens": sizes,
                        "n_common": np.add.reduceat((numbers >= 0).astype(np.int64), starts),
                        "base_part": np.add.reduceat(known - share, starts),
                        "score_part": np.add.reduceat(neural + inner, starts),
                        "others": [[t[i] for i in np.flatnonzero(n < 0)] for t, (n, _) in zip(found, looked_up)],
                    }
                )

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    schema = "doc_id long, row long, n_tokens long, n_common long, base_part double, score_part double, others array<binary>"
    parts = stored(numbered.mapInPandas(score, schema), "scores")
    others = parts.select("row", F.explode("others").alias("token")).join(counts, "token", "left")
    n = F.coalesce("n", F.lit(0))
    summed = others.groupBy("row").agg(F.sum(F.log10(n + 0.5)).alias("rest"), F.count("n").alias("n_rest"))
    rest = F.coalesce("rest", F.lit(0.0))
    return parts.join(summed, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_part") + rest).alias("base_score"),
        (F.col("score_part") + rest).alias("score"),
    )
