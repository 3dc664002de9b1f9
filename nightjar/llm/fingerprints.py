"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by the letters it takes up in the text
(its length times its count). Each of a fingerprint's samples draws, for every
word, a gamma-distributed scale and rank and a uniform shift, all from the
word's hash; rounds the word's weight down on that scale; and keeps the word
with the lowest rank. Two texts keep the same word at the same rounded weight
with a probability equal to the generalised Jaccard similarity of their weights:
the sum of the smaller weights over the sum of the larger ones.

Everything is built-in Spark functions, so no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.storage import stored

SAMPLES = 64
SAMPLES_AT_ONCE = 8  # more in one pass make a method that the JVM does not compile
DIGEST_BITS = 24
WHITE_SPACE = r"[\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 1024


def _uniform(value: Column, shift: int, bits: int) -> Column:
    """A number between 0 and 1, without both, from some bits of a hash."""
    drawn = F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << bits) - 1))
    return (drawn + 0.5) / float(1 << bits)


def ranked_sample(term: Column, log_weight: Column, number: int) -> Column:
    """One term's entry for sample ``number``: its rank in the high bits, so
    that the least entry wins, and a digest of term and rounded weight in the low ones.

    The logarithm of a product of two uniform numbers gives a Gamma(2, 1) variate.
    """
    first = F.xxhash64(term, F.lit(number))
    second = F.xxhash64(first)
    scale = -F.log(_uniform(first, 0, 32) * _uniform(first, 32, 32))
    rank = -F.log(_uniform(second, 0, 21) * _uniform(second, 21, 21))
    shift = _uniform(second, 42, 22)
    level = F.floor(log_weight / scale + shift)
    log_rank = F.log(rank) - scale * (level + 1 - shift)
    digest = first.bitwiseXOR(level * 40503).bitwiseAND(F.lit((1 << DIGEST_BITS) - 1))
    return F.shiftleft(F.floor((log_rank + 80) * float(1 << 32)), DIGEST_BITS).bitwiseOR(digest)


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples of two fingerprint arrays."""
    equal = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, x: total + x) / F.size(one).cast("double")


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), DIGEST_BITS // 4, "0")), "")


def with_next(docs: DataFrame) -> DataFrame:
    """Every document beside the text of the next one, by ascending id.

    The rows lie in buckets of neighbouring ids, and a bucket also gets, as its
    last row, a copy of the first row of the next bucket (``guest``). So every
    row finds the next one without sorting the whole table in one task. The
    buckets, of which widely spaced ids make as many as there are rows, are put
    in order in the same way, by ranges. The last bucket is followed by the
    first. Equal ids are ordered by text; rows without an id come in buckets by
    their text's hash.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    by_id = F.floor(F.col("doc_id") / ROWS_PER_BUCKET)
    by_hash = -1 - F.pmod(F.xxhash64("text"), F.lit(ROWS_PER_BUCKET))
    placed = named.withColumn("bucket", F.coalesce(by_id, by_hash))
    known = placed.where("doc_id is not null").groupBy("bucket").agg(F.min("doc_id").alias("first_id"))
    unknown = placed.where("doc_id is null").select("bucket", F.lit(None).cast("long").alias("first_id")).distinct()
    buckets = known.union(unknown).groupBy("bucket").agg(F.min("first_id").alias("first_id"))
    ranged = stored(buckets.repartitionByRange("bucket").withColumn("range", F.spark_partition_id()), "buckets")
    ends = ranged.groupBy("range").agg(F.max("bucket").alias("end"))
    last = ends.agg(F.max("end")).first()[0]
    order = Window.orderBy("range")  # one row for each partition
    ends = ends.select("range", F.coalesce(F.lag("end").over(order), F.lit(last)).alias("end_before"))
    in_range = Window.partitionBy("range").orderBy("bucket")
    before = F.coalesce(F.lag("bucket").over(in_range), F.col("end_before"))
    edges = stored(ranged.join(ends, "range").select("bucket", "first_id", before.alias("before")), "edges")
    met = placed.join(edges, "bucket", "left")
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    seats = F.array(
        F.struct(F.col("bucket"), F.lit(False).alias("guest")),
        F.when(is_first, F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest"))),
    )
    seated = met.select("doc_id", "text", F.explode(F.filter(seats, lambda x: x.isNotNull())).alias("seat"))
    seated = seated.select("doc_id", "text", "seat.bucket", "seat.guest")
    inside = Window.partitionBy("bucket").orderBy("guest", "doc_id", "text")
    return seated.select(
        "*", F.row_number().over(inside).alias("place"), F.coalesce(F.lead("text").over(inside), F.lit("")).alias("next_text")
    )


def fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited text has the last half of the characters (rounded down) replaced
    by as many from the start of the next document, or all it has. Returns one
    row per input row: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. The two ``near`` columns
    estimate the similarity to the edited text and to the next document.

    Equal texts have equal fingerprints. Null texts count as empty, and texts
    without a word share one fingerprint. Repeated rows are kept; other columns
    are not read. An empty table gives an empty result. ``samples`` is a
    multiple of 8; the standard error of a similarity is at most half of one
    over its square root.
    """
    if samples < SAMPLES_AT_ONCE or samples % SAMPLES_AT_ONCE:
        raise ValueError(f"samples must be a multiple of {SAMPLES_AT_ONCE}, not {samples}")
    half = F.floor(F.length("text") / 2).cast("int")
    paired = with_next(docs).withColumn("kept", F.left("text", F.length("text") - half))
    paired = paired.withColumn("edited", F.concat("kept", F.left("next_text", half)))
    # Whole words of the kept half are in both texts, and are read once.
    paired = paired.withColumn("common", F.regexp_replace("kept", r"[^\x20\x09-\x0D]+$", ""))
    rest = F.length("common") + 1
    parts = [F.split(x, WHITE_SPACE) for x in (F.col("common"), F.substr("text", rest), F.substr("edited", rest))]
    split = paired.select("bucket", "place", *[p.alias(f"part_{n}") for n, p in enumerate(parts)])
    words = split.select(
        "bucket",
        "place",
        F.size("part_0").alias("both_end"),
        (F.size("part_0") + F.size("part_1")).alias("own_end"),
        F.posexplode(F.concat("part_0", "part_1", "part_2")).alias("at", "word"),
    )
    # An empty word has weight 0; it only keeps texts without words in the result.
    length = F.length("word").cast("long")
    weighed = words.select(
        "bucket",
        "place",
        F.xxhash64("word").alias("term"),
        F.when(F.col("at") < F.col("own_end"), length).otherwise(0).alias("own"),
        F.when((F.col("at") < F.col("both_end")) | (F.col("at") >= F.col("own_end")), length).otherwise(0).alias("edit"),
    )
    weights = weighed.groupBy("bucket", "place", "term").agg(F.sum("own").alias("own"), F.sum("edit").alias("edit"))
    logs = weights.select("bucket", "place", "term", F.log("own").alias("own"), F.log("edit").alias("edit"))
    blocks = logs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(samples // SAMPLES_AT_ONCE - 1))))
    seeded, numbers = blocks.withColumn("seed", F.xxhash64("term", "block")), range(SAMPLES_AT_ONCE)
    least = [F.min(ranked_sample(F.col("seed"), F.col(side), n)).alias(f"{side}_{n}") for side in ("own", "edit") for n in numbers]
    digest = F.lit((1 << DIGEST_BITS) - 1)
    arrays = [
        F.array(*[F.coalesce(F.col(f"{side}_{n}"), F.lit(0)).bitwiseAND(digest) for n in numbers]).alias(side) for side in ("own", "edit")
    ]
    drawn = seeded.groupBy("bucket", "place", "block").agg(*least).select("bucket", "place", F.struct("block", *arrays).alias("drawn"))
    drawn = drawn.groupBy("bucket", "place").agg(F.array_sort(F.collect_list("drawn")).alias("drawn"))
    drawn = drawn.select("bucket", "place", F.flatten("drawn.own").alias("own"), F.flatten("drawn.edit").alias("edit"))
    described = paired.select(
        "bucket", "place", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    following = F.lead("own").over(Window.partitionBy("bucket").orderBy("place"))
    compared = described.join(drawn, ["bucket", "place"]).withColumn("next", following)
    return compared.where(~F.col("guest")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
