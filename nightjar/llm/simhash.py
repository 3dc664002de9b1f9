"""Near-duplicate groups by SimHash, with pigeonring filtering of candidates.

A text's fingerprint has 64 bits; a bit is set when more than half of the
text's shingle hashes have it set. Fingerprints within a few bits of each other
are linked, and linked documents form a group.

**Pigeonring.** Put the 64 bits on a ring of 8 segments. If two fingerprints
differ in at most ``d`` bits, some segment starts a chain in which, for every
length ``l``, the first ``l`` segments differ in at most ``l * d / 8`` bits
together. Candidates are therefore joined on the start of such a chain, must
keep to the budget along the whole chain, and only then have all bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from nightjar.llm.components import components
from nightjar.llm.storage import stored

SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
SEED = 42
# Buckets with more fingerprints than this are dealt again by finer keys.
CROWDED = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned SimHash of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist())
    total, ones = last + 1, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans)
    for at in range(0, total, 100_000):
        part = np.fromiter(hashes, np.uint64, min(100_000, total - at))
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed long with the same bits."""

    @pandas_udf("long")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return signed(text)


def _segments(value: Column, numbers: list[int]) -> Column:
    """The bits of the given segments, the others zero."""
    mask = sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * n) for n in numbers)
    return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _chain_starts(distance: int) -> list[list[int]]:
    """Sets of segments such that every linked pair agrees in all of one set.

    Along a chain whose budget still is 0, all segments agree. In the stretch
    where the budget is 1, at most one segment differs, so all but one agree.
    """
    exact = max(n for n in range(1, SEGMENTS + 1) if n * distance < SEGMENTS)
    single = max(n for n in range(exact, SEGMENTS + 1) if n * distance < 2 * SEGMENTS)
    rest = range(exact, single)
    keys = set()
    for start in range(SEGMENTS):
        for kept in combinations(rest, max(len(rest) - 1, 0)):
            keys.add(tuple(sorted((start + n) % SEGMENTS for n in [*range(exact), *kept])))
    return [list(k) for k in sorted(keys)]


def _keeps_budget(differing: Column, distance: int) -> Column:
    """Whether some chain round the ring stays within its budget at every length."""
    any_start = F.lit(False)
    for start in range(SEGMENTS):
        whole = F.lit(True)
        for length in range(1, SEGMENTS):
            chain = _segments(differing, [(start + n) % SEGMENTS for n in range(length)])
            whole = whole & (F.bit_count(chain) <= length * distance // SEGMENTS)
        any_start = any_start | whole
    return any_start


def _keyed(values: DataFrame, keys: list[list[int]]) -> DataFrame:
    """One row per fingerprint and key: the key's number and its bits."""
    each = F.array(*[F.struct(F.lit(i).alias("k"), _segments(F.col("fp"), k).alias("bits")) for i, k in enumerate(keys)])
    return values.select("fp", F.inline(each))


def _finer(crowded: DataFrame, distance: int) -> DataFrame:
    """Deal crowded buckets again, by half-segments.

    Linked fingerprints agree in all but ``distance`` of the 16 half-segments.
    Every choice of the differing ones makes a key that leaves only
    ``4 * distance`` bits open, so a bucket holds at most that many bits'
    worth of different fingerprints, however large the table is.
    """
    masks = []
    for open_ in combinations(range(16), distance):
        mask = (1 << 64) - 1 - sum(15 << (4 * n) for n in open_)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    values = crowded.select("fp").distinct()
    keyed = values.select("fp", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("k", "mask"))
    return keyed.select("fp", (F.col("k") + 1_000_000).alias("k"), F.col("fp").bitwiseAND(F.col("mask")).alias("bits"))


def linked_fingerprints(values: DataFrame, distance: int) -> DataFrame:
    """Pairs of different fingerprints at most ``distance`` bits apart.

    ``values`` has one long column ``fp`` without repeats. The result has the
    columns ``a`` and ``b``, with ``a < b``; a pair can come more than once.
    """
    if not 1 <= distance <= 7:
        raise ValueError("the distance must be 1 to 7 bits")
    keyed = _keyed(values, _chain_starts(distance))
    sizes = keyed.groupBy("k", "bits").count().where("count > 1")
    shared = stored(keyed.join(sizes, ["k", "bits"]), "buckets")
    roomy = shared.where(F.col("count") <= CROWDED).select("fp", "k", "bits")
    crowded = shared.where(F.col("count") > CROWDED)
    dealt = roomy if crowded.isEmpty() else roomy.union(_finer(crowded, distance))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    return (
        dealt.withColumnRenamed("fp", "a")
        .join(dealt.withColumnRenamed("fp", "b"), ["k", "bits"])
        .where("a < b")
        .where(_keeps_budget(differing, distance))
        .where(F.bit_count(differing) <= distance)
        .select("a", "b")
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per input row: ``doc_id``, ``fp`` (signed long) and
    ``component_id``, the smallest id in the group. Null and blank texts have
    fingerprint 0 and are linked like any other. Rows with a null id are
    fingerprinted, but are alone in their group if no other row has an id:
    their ``component_id`` is then null. Repeated rows are kept. Other columns
    are not read. An empty table gives an empty result.

    Equal fingerprints are first reduced to one, so a text with a million
    copies enters the search once.
    """
    prints = stored(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), fingerprint_column(F.col(text_column), shingle_words).alias("fp")),
        "fingerprints",
    )
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")).where("first is not null"), "fingerprints")
    pairs = linked_fingerprints(firsts.select("fp"), distance).distinct()
    links = pairs.join(firsts.select(F.col("fp").alias("a"), F.col("first").alias("first_a")), "a").join(
        firsts.select(F.col("fp").alias("b"), F.col("first").alias("first_b")), "b"
    )
    grouped = components(links.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))
    classes = firsts.join(grouped, firsts["first"] == grouped["node"], "left").select(
        "fp", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(classes, "fp", "left").select("doc_id", "fp", "component_id")
