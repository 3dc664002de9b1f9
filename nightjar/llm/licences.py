"""Find known licence texts by the digest of their canonical form.

Two copies of a licence seldom agree to the letter: they are wrapped, spelled
and punctuated differently and name other copyright holders. The canonical form
leaves such differences out, so that equal licences have equal digests and a
plain hash join finds them. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.licence_texts import EQUIVALENT_SPELLINGS, KNOWN_TEXTS

COPYRIGHT_LINE = r"^[^\p{L}\p{N}©]*(?:copyright\s+(?:\(c\)|©|\d)|©|\(c\)\s*\d|all rights reserved)"
# Anything but letters, digits and line ends, except blanks that already stand alone.
_BETWEEN_WORDS = r" ?[^\p{L}\p{N}\n ][^\p{L}\p{N}\n]*| {2,}"


def _plain_lines(text: Column) -> Column:
    """The lines of a text as lower-case words, one blank apart; lines without words are empty.

    Punctuation and copyright lines are gone.
    """
    written = F.filter(F.split(F.lower(text), "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    plain = F.regexp_replace(F.array_join(written, "\n"), _BETWEEN_WORDS, " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def canonical_lines(text: Column) -> Column:
    """The lines of a text that hold words, in canonical form."""
    return F.filter(_plain_lines(text), lambda line: line != "")


def _wrapped_paragraphs(plain: Column) -> Column:
    """The paragraphs of several lines, each as one line. Lines without words part them."""
    parts = F.filter(F.split(F.array_join(plain, "\n"), "\n{2,}"), lambda part: part.contains("\n"))
    return F.transform(parts, lambda part: F.trim(F.replace(part, F.lit("\n"), F.lit(" "))))


def spelling_digest(form: Column) -> Column:
    """SHA-256 of canonical words after equivalent spellings are made one."""
    spelt = F.concat(F.lit(" "), form)
    for variant, usual in EQUIVALENT_SPELLINGS:
        spelt = F.replace(spelt, F.lit(f" {variant}"), F.lit(f" {usual}"))
    return F.sha2(spelt, 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts: ``licence`` (SPDX identifier) and ``text``."""
    return spark.createDataFrame(KNOWN_TEXTS, "licence string, text string")


def licence_scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Look up every text, and every line and paragraph of it, among known licence texts.

    Returns one row per row of ``docs``: ``doc_id``; ``digest`` of the whole
    canonical text; ``licence`` if that is a known one, else null; ``notices``,
    the licences that single lines or paragraphs of the text state, sorted, each once.

    Null and wordless texts have a null digest and no notices. Of known texts
    with equal digests, the first licence name counts. Rows with null or
    repeated ids are looked up each for itself. Other columns are not read.
    """
    whole = F.array_join("lines", " ")
    known = (
        licences.select("licence", canonical_lines(F.col("text")).alias("lines"))
        .where("licence is not null and size(lines) > 0")
        .groupBy(spelling_digest(whole).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    # The row number keeps rows with equal ids apart.
    read = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _plain_lines(F.col("text")).alias("plain"))
    read = read.withColumn("lines", F.filter("plain", lambda line: line != ""))
    worded = F.coalesce(F.size("lines") > 0, F.lit(False))
    units = F.when(worded, F.concat(F.array(whole), F.col("lines"), _wrapped_paragraphs(F.col("plain")))).otherwise(F.array(F.lit(None).cast("string")))
    parts = read.select("doc_id", "row", F.posexplode(units).alias("part", "words"))
    digests = parts.select("doc_id", "row", "part", spelling_digest(F.col("words")).alias("digest"))
    is_whole = F.col("part") == 0
    return (
        digests.join(known, "digest", "left")
        .where(is_whole | F.col("licence").isNotNull())
        .groupBy("doc_id", "row")
        .agg(
            F.max(F.when(is_whole, F.col("digest"))).alias("digest"),
            F.max(F.when(is_whole, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(~is_whole, F.col("licence")))).alias("notices"),
        )
        .drop("row")
    )
