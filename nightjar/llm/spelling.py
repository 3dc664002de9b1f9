"""Grouping of spelling variants: words that are one letter apart.

Two words that differ by one inserted, deleted or replaced letter share their
first or their last half. So every word is dealt out by both halves, and the
words that share one are searched in sorted order. The search keeps a row of the
edit matrix, only the three cells around the diagonal, for each prefix in the
sorted list. Neighbours go on from the row of their longest common prefix, and
all words behind a prefix that is more than one edit away are skipped at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS_AT_ONCE = 1 << 16
SEARCHED_AT_ONCE = 2048


def words_in(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``doc_id, word`` for each run of at least ``least_length`` letters in
    ``text``, with A-Z in lower case. Null texts have no words."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _ranges(starts: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each span from ``low`` to ``high`` all ``starts`` within it: the
    number of the span and the index of the start."""
    first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
    counts = last - first
    owner = np.repeat(np.arange(len(low)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]


def near_words(letters: np.ndarray, lengths: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of words that share their first ``shared`` letters and
    are one edit apart.

    ``letters`` has a row of code points for each word, filled up with zeros, in
    sorted order and without repeats.
    """
    size, width = letters.shape
    common = np.zeros(size, np.int64)  # letters shared with the word before
    common[1:] = (letters[1:] != letters[:-1]).argmax(axis=1)
    starts = {depth: np.flatnonzero(common <= depth) for depth in range(shared - 1, width)}
    groups = np.append(starts[shared - 1], size)
    padded = np.zeros((size, width + 2), letters.dtype)
    padded[:, :width] = letters
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for begin in range(0, size, SEARCHED_AT_ONCE):
        word = np.arange(begin, min(begin + SEARCHED_AT_ONCE, size))
        group = np.searchsorted(groups, word, side="right") - 1
        low, high = groups[group], groups[group + 1]
        # Edits so far if the candidate is one letter ahead, level, or one behind.
        ahead, level, behind = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for depth in range(shared, width + 1):
            # Words that end here are the first of their range.
            ends = lengths[low] == depth
            left = lengths[word] - depth
            edits = np.where(left == 0, level, np.where(left == 1, behind, np.where(left == -1, ahead, 2)))
            hit = ends & (edits == 1)
            found.append((word[hit], low[hit]))
            low = low + ends
            if depth == width or not len(word):
                break
            # A range splits where neighbours share no more than this prefix. Its first word may have ended.
            owner, at = _ranges(starts[depth], low, high)
            low = starts[depth][at]
            high = np.minimum(np.append(starts[depth], size)[at + 1], high[owner])
            letter, word = letters[low, depth], word[owner]
            ahead, level, behind = ahead[owner], level[owner], behind[owner]
            before = padded[word, depth - 1] if depth > shared else 0
            new_ahead = np.minimum(ahead + (before != letter), level + 1)
            new_level = np.minimum(np.minimum(level + (padded[word, depth] != letter), behind + 1), new_ahead + 1)
            behind = np.minimum(np.minimum(behind + (padded[word, depth + 1] != letter), new_level + 1), 2).astype(np.int8)
            ahead, level = np.minimum(new_ahead, 2).astype(np.int8), np.minimum(new_level, 2).astype(np.int8)
            alive = np.minimum(np.minimum(ahead, level), behind) < 2
            word, low, high = word[alive], low[alive], high[alive]
            ahead, level, behind = ahead[alive], level[alive], behind[alive]
    return np.concatenate([w for w, _ in found]), np.concatenate([c for _, c in found])


def _best(words: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word has, and the commonest, among words of one
    ``half`` length and side in sorted order."""
    half, is_turned = int(words["half"].iloc[0]), bool(words["is_turned"].iloc[0])
    turned, counts = words["turned"].to_numpy(), words["n"].to_numpy()
    lengths = np.fromiter(map(len, turned), np.int64, len(turned))
    width = int(lengths.max())
    joined = "".join(t.ljust(width, "\0") for t in turned)
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(-1, width)
    word, near = near_words(letters, lengths, half)
    # Two longer words share a longer half, and are found there.
    fits = np.minimum(lengths[word], lengths[near]) < 2 * half + 2
    if is_turned:  # words that share their first half too are found by that
        ends = [letters[w, lengths[w] - 1 - k] for k in range(half) for w in (word, near)]
        fits &= ~np.all([a == b for a, b in zip(ends[::2], ends[1::2])], axis=0)
    word, near = word[fits], near[fits]
    texts = np.array([t[::-1] for t in turned] if is_turned else turned, dtype=object)
    place = np.empty(len(texts), np.int64)
    place[np.argsort(texts, kind="stable")] = np.arange(len(texts))
    order = np.lexsort((place[near], -counts[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    best_n, best = np.zeros(len(texts), np.int64), np.full(len(texts), None, dtype=object)
    best_n[word[first]], best[word[first]] = counts[near[first]], texts[near[first]]
    return pd.DataFrame({"word": texts, "n": counts, "n_near": np.bincount(word, minlength=len(texts)), "near_n": best_n, "near": best})


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run over sorted words, some groups at a time; a group is never parted."""
    waiting: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size < WORDS_AT_ONCE:
            continue
        held = pd.concat(waiting, ignore_index=True)
        last = held.iloc[-1]
        same = (held["half"] == last["half"]) & (held["is_turned"] == last["is_turned"]) & (held["key"] == last["key"])
        for _, part in held[~same].groupby(["is_turned", "half"], sort=False):
            yield _best(part)
        waiting, size = [held[same]], int(same.sum())
    if size:
        for _, part in pd.concat(waiting, ignore_index=True).groupby(["is_turned", "half"], sort=False):
            yield _best(part)


def with_nearest(vocabulary: DataFrame, least_length: int = 2) -> DataFrame:
    """``word, n, n_near, near, near_n``: for each different ``word`` of a
    vocabulary with its count ``n`` how many others are one edit away, and the
    commonest of these, ties by code point.

    All words have at least ``least_length`` letters. A task holds the different
    words that share one half at a time, whatever their counts.
    """
    length = F.length("word")
    # A word of even length also meets those that are one letter shorter, by their shorter half.
    halves = F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))
    sides = F.array(F.struct(F.lit(False).alias("is_turned"), F.col("word").alias("turned")), F.struct(F.lit(True).alias("is_turned"), F.reverse("word").alias("turned")))
    dealt = vocabulary.select("word", "n", F.explode(halves).alias("half"))
    dealt = dealt.where(F.col("half") >= least_length // 2).select("n", "half", F.inline(sides))
    keyed = dealt.withColumn("key", F.expr("left(turned, half)")).repartition("is_turned", "half", "key")
    ordered = keyed.sortWithinPartitions("is_turned", "half", "turned")
    found = ordered.mapInPandas(_search, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), "near"))).alias("best")
    summed = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    return summed.select("word", "n", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all rows that have a ``form``: the last word on the way
    from form to form. Each round doubles the steps taken; the way must end."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "roots")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the spelling variants among ``words``, which has a row with ``word``
    for each occurrence.

    Words of at least ``least_length`` letters that occur ``least_count`` times
    count. A word's ``form`` is the commonest word that is one edit away, ties by
    code point, if that is at least ``ratio`` times as common; ``root`` is where
    the forms of forms end, or the word itself. Returns one row for each word:
    ``word, form, root, n, n_near, form_n``, where ``n_near`` counts the words one
    edit away. Null words are left out, and an empty table gives an empty result.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    near = with_nearest(stored(counted.where(F.col("n") >= least_count), "vocabulary"), least_length)
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = near.withColumns({"form": F.when(is_form, F.col("near")), "form_n": F.when(is_form, F.col("near_n"))})
    formed = stored(formed.drop("near", "near_n"), "forms")
    rooted = formed.join(with_roots(formed), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
