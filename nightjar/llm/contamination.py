"""Find test items of a benchmark inside training documents.

Word n-grams of the items are the seeds. Where a document shares a rare seed or
several seeds with an item, the passages around them are aligned with the item by
the Smith-Waterman algorithm, so that paraphrased and edited copies are found as
well as exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.storage import stored

SEED_WORDS = 3
FILTER_BITS = 24
BLOCK_BITS = 1 << 15  # what one row of Spark's bitmap aggregate holds
MATCH, MISMATCH, GAP = 2, -1, -1
REGION_WORDS = 2000
_PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()


def seeds(tokens: list[bytes]) -> np.ndarray:
    """The hash of every run of ``SEED_WORDS`` words, as signed longs."""
    if len(tokens) < SEED_WORDS:
        return np.empty(0, np.int64)
    each = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    total = np.zeros(len(tokens) - SEED_WORDS + 1, np.uint64)
    for n in range(SEED_WORDS):
        total = (total ^ each[n : n + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def align(passage: list[bytes], item: list[bytes]) -> tuple[float, int, int]:
    """The best local alignment of an item's words within a passage.

    Returns its score as a share of the item's score with itself, and the
    passage words it covers, from the first to one past the last. Of equally
    good alignments, the one that ends first counts.
    """
    numbers = {w: n for n, w in enumerate(dict.fromkeys(item))}
    across = np.array([numbers[w] for w in item])
    down = np.array([numbers.get(w, -1) for w in passage])
    width = len(item)
    steps = np.arange(width + 1)
    score, start = np.zeros(width + 1, np.int64), np.zeros(width + 1, np.int64)
    best, span = 0, (0, 0)
    for row, word in enumerate(down):
        diagonal = np.zeros(width + 1, np.int64)
        diagonal[1:] = score[:-1] + np.where(across == word, MATCH, MISMATCH)
        from_diagonal = np.concatenate(([row], np.where(score[:-1] > 0, start[:-1], row)))
        above = score + GAP
        reached = np.maximum(diagonal, above)
        begun = np.where(diagonal >= above, from_diagonal, start)
        reached, begun = np.where(reached > 0, reached, 0), np.where(reached > 0, begun, row + 1)
        # Gaps along the row: the best earlier cell less one GAP for each step from it.
        lifted = reached - GAP * steps
        highest = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == highest, steps, 0))
        score = np.maximum(highest + GAP * steps, 0)
        start = begun[source]
        at = int(score.argmax())
        if score[at] > best:
            best, span = int(score[at]), (int(start[at]), row + 1)
    return best / (MATCH * width), *span


def seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A bit table of the items' seeds: ``2**FILTER_BITS`` bits, however many items.

    With millions of items more foreign n-grams pass it, and the join on the
    seeds themselves removes them.
    """
    slot = F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    blocks = item_seeds.groupBy(F.floor(slot / BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(slot % BLOCK_BITS).alias("bits")
    )
    table = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in blocks.collect():  # at most 2**FILTER_BITS / BLOCK_BITS rows
        at = row["block"] * BLOCK_BITS // 8
        table[at : at + BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def _item_seeds(items: DataFrame) -> DataFrame:
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                found = np.unique(seeds(words(text)))
                yield pd.DataFrame({"item_id": np.full(len(found), item, np.int64), "seed": found})

    return items.mapInPandas(made, "item_id long, seed long")


def _regions(docs: DataFrame, table: np.ndarray, margin: int) -> DataFrame:
    """The passages of each document that hold seeds, with ``margin`` words round them.

    Very long passages are cut into overlapping ones.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = words(text)
                own = seeds(tokens)
                slots = own & ((1 << FILTER_BITS) - 1)
                places = np.flatnonzero((table[slots >> 3] >> (slots & 7)) & 1)
                if not len(places):
                    continue
                breaks = np.flatnonzero(np.diff(places) > margin) + 1
                for run in np.split(places, breaks):
                    for first in range(run[0], run[-1] + 1, REGION_WORDS):
                        part = run[(run >= first) & (run < first + REGION_WORDS)]
                        if len(part):
                            begin = max(int(part[0]) - margin, 0)
                            end = int(part[-1]) + SEED_WORDS + margin
                            rows.append((doc_id, begin, b" ".join(tokens[begin:end]), np.unique(own[part])))
            yield pd.DataFrame(rows, columns=["doc_id", "first_word", "passage", "seeds"])

    return docs.mapInPandas(found, "doc_id long, first_word long, passage binary, seeds array<long>")


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.6, rarity: float = 4.0) -> DataFrame:
    """Documents that hold a test item, whole or edited.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Returns one row per document and item
    whose best alignment reaches ``similarity``, a share of the item's alignment
    with itself: ``doc_id, item_id, similarity, first_word, end_word`` (the
    document's words that are aligned).

    A document is aligned with an item if they share at least two different
    n-grams, however frequent these are, or one that the corpus holds at most
    ``rarity`` times as often as the item's median n-gram. This leaves out only
    documents that share a lone stock phrase with the item.

    Null ids and null texts match nothing, nor do items of fewer than three
    words. Repeated rows of a document or an item count once.
    """
    known = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().dropDuplicates(["item_id"])
    item_seeds = stored(_item_seeds(known), "seeds")
    longest = known.agg(F.max(F.size(F.split(F.trim("text"), r"[^\p{L}\p{N}]+")))).first()[0] or 0
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna()
    regions = stored(_regions(texts, seed_filter(item_seeds), longest), "passages")
    hits = regions.select("doc_id", "first_word", F.explode("seeds").alias("seed"))
    frequency = item_seeds.join(hits.groupBy("seed").agg(F.count("*").alias("found")), "seed")
    median = F.percentile("found", 0.5).over(Window.partitionBy("item_id"))
    rated = frequency.withColumn("usual", median).select("item_id", "seed", (F.col("found") <= rarity * F.col("usual")).alias("rare"))
    shared = hits.join(rated, "seed").groupBy("doc_id", "item_id")
    several = F.min("seed") != F.max("seed")
    met = shared.agg((several | F.bool_or("rare")).alias("close"), F.collect_set("first_word").alias("places"))
    candidates = met.where("close").select("doc_id", "item_id", F.explode("places").alias("first_word"))
    pairs = candidates.join(regions.drop("seeds").dropDuplicates(["doc_id", "first_word"]), ["doc_id", "first_word"]).join(
        known.withColumnRenamed("text", "item"), "item_id"
    )

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known_scores: dict[tuple[bytes, int], tuple[float, int, int]] = {}
        for batch in batches:
            rows = []
            for doc_id, item_id, first, passage, item in batch.itertuples(index=False):
                if (passage, item_id) not in known_scores:
                    if len(known_scores) > 10_000:
                        known_scores.clear()
                    known_scores[passage, item_id] = align(passage.split(), words(item))
                share, begin, end = known_scores[passage, item_id]
                if share >= similarity:
                    rows.append((doc_id, item_id, share, first + begin, first + end))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "end_word"])

    scored = pairs.select("doc_id", "item_id", "first_word", "passage", "item").mapInPandas(
        aligned, "doc_id long, item_id long, similarity double, first_word long, end_word long"
    )
    best = F.max_by(F.struct("similarity", "first_word", "end_word"), F.struct("similarity", -F.col("first_word"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
