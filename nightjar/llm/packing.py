"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut so that only their first piece is
shorter than a sequence. What then has to be packed are pieces of 1 to
``capacity`` tokens, and pieces of equal length are interchangeable. The plan is
therefore made from the number of pieces of each length, a table of at most
``capacity`` rows whatever the input, and every piece finds its place in the
plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.storage import stored
from nightjar.llm.tokens import ByteBpe

ROWS_PER_BUCKET = 500_000


class Slots(NamedTuple):
    """Places for the pieces of one length: ``count`` pieces, ranks from
    ``first_rank``, go to the sequences from ``first_sequence``, at ``offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Plan sequences for ``counts[length]`` pieces of each length.

    Pieces above a third of the capacity fit at most two to a sequence. They are
    matched greedily: the longest piece takes the longest partner that fits.
    Shorter pieces then go, longest first, to the sequence with the least room
    that still holds them. All of this is done for whole runs of equal pieces.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    if any(not 1 <= n <= capacity for n in left):
        raise ValueError(f"lengths must be 1 to {capacity}")
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by room left
    rooms: list[int] = []

    def put(lengths: tuple[int, ...], count: int) -> None:
        room = capacity - sum(lengths)
        if room not in bins or not bins[room]:
            bisect.insort(rooms, room)
        bins[room].append((lengths, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect.bisect_right(large, capacity - longest) - 1
        if at < 0:
            put((longest,), left[longest])
            large.pop()
            continue
        partner = large[at]
        pairs = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if pairs:
            put((longest, partner), pairs)
            left[longest] -= pairs
            left[partner] -= pairs
        else:  # a last one, whose only partner was itself
            large.pop()
            at = bisect.bisect_right(large, capacity - longest) - 1
            put((longest, large[at]) if at >= 0 else (longest,), 1)
            if at >= 0:
                left[large[at]] -= 1
        large = [n for n in large if left[n] > 0]
    for small in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[small]
        while count:
            at = bisect.bisect_left(rooms, small)
            if at == len(rooms):
                each = capacity // small
                if count >= each:
                    put((small,) * each, count // each)
                if count % each:
                    put((small,) * (count % each), 1)
                break
            room = rooms[at]
            lengths, number = bins[room].pop()
            if not bins[room]:
                rooms.pop(at)
            each = min(room // small, count)
            used = min(number, count // each)
            put(lengths + (small,) * each, used)
            if number > used:
                put(lengths, number - used)
            count -= used * each
    slots, ranks, sequence = [], Counter(), 0
    for room in sorted(bins):
        for lengths, number in bins[room]:
            offset = 0
            for length in lengths:
                slots.append(Slots(length, ranks[length], number, sequence, offset))
                ranks[length] += number
                offset += length
            sequence += number
    return slots


def tokenised_pieces(docs: DataFrame, vocabulary: ByteBpe, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its text's ids and then ``end_id``; a null text is empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(vocabulary.ids(text or ""), end_id).astype("<u4")
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + capacity, piece + 1
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0 without gaps among those of one length.

    Pieces of one length can be a large share of all, so they are numbered
    within buckets, and a bucket starts where the ones before it end.
    """
    buckets = pieces.count() // ROWS_PER_BUCKET + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("row", F.row_number().over(inside) - 1)
        .join(starts, ["length", "bucket"])
        .withColumn("rank", F.col("row") + F.col("before"))
        .drop("bucket", "row", "before")
    )


def pack(docs: DataFrame, vocabulary: ByteBpe, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as it can.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Returns
    one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null and empty texts become a
    piece with the end id alone, so every row is packed; rows with a null or
    repeated id are packed each for itself. An empty table gives an empty result.
    """
    pieces = stored(tokenised_pieces(docs, vocabulary, capacity, end_id), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    by_length: dict[int, list[Slots]] = defaultdict(list)
    for slots in plan:
        by_length[slots.length].append(slots)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences, offsets = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            ranks, lengths = batch["rank"].to_numpy(), batch["length"].to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                _, first_rank, _, first_sequence, offset = (np.array(x) for x in zip(*by_length[int(length)]))
                at = np.searchsorted(first_rank, ranks[rows], side="right") - 1
                sequences[rows] = first_sequence[at] + ranks[rows] - first_rank[at]
                offsets[rows] = offset[at]
            yield batch.drop(columns="rank").assign(sequence_id=sequences, offset=offsets)

    return (
        ranked(pieces)
        .select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
        .mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
