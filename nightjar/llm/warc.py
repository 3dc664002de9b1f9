"""WARC archives of web pages, and the merged index of all their captures.

Archives are written by Spark's text writer, one WARC 1.1 record per row, so
they can go to any store that Spark reaches. Reading them back gives one run of
captures per archive, sorted by URL key and time. The runs are merged by loser
trees, each over one range of keys, into the capture history of every URL.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.storage import stored
from nightjar.sources.tables import scratch_path

NEWLINE = "\r\n"
RECORD_END = NEWLINE * 2
RECORDS_PER_ARCHIVE = 10_000
CAPTURES_PER_RANGE = 200_000
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, position long"
)
CAPTURE_COLUMNS = [part.split()[0] for part in CAPTURE_SCHEMA.split(", ")]


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("unknown")), F.lit(">"))


def records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """One WARC record per page, as text without the blank lines that end it.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the greatest id is a ``response``; the others are ``revisit`` records,
    which refer to it and leave the payload out.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    described = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\x00-\x20\x7f]", "").alias("url"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"),
        F.sha1(payload.cast("binary")).alias("digest"),
    )
    repeated = (
        described.where(F.col("size") >= revisit_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    # Stored, so that its true size decides whether the payloads have to move for the join.
    typed = described.join(stored(repeated, "payloads"), ["digest", "size"], "left")
    revisits = F.coalesce(~F.col("page_id").eqNullSafe(F.col("original")) & F.col("original").isNotNull(), F.lit(False))
    lines = lambda *parts: F.concat(*[x for p in parts for x in (p if isinstance(p, Column) else F.lit(p), F.lit(NEWLINE))])
    http = lines(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        F.concat(F.lit("Content-Length: "), F.col("size").cast("string")),
        "",
    )
    body = F.concat(http, F.when(revisits, "").otherwise(F.col("payload")))
    optional = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(NEWLINE)), F.lit(""))
    header = F.concat(
        lines("WARC/1.1", F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response"))),
        lines(F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id")))),
        optional("WARC-Date", F.col("date")),
        optional("WARC-Target-URI", F.col("url")),
        optional("WARC-Refers-To", F.when(revisits, _record_id(F.col("original")))),
        optional("WARC-Profile", F.when(revisits, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        lines(F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")), "Content-Type: application/http;msgtype=response"),
        lines(F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))),
    )
    return typed.select(F.concat(header, F.lit(NEWLINE), body).alias("value"))


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 1000) -> None:
    """Write ``pages`` (``page_id, url, html, captured_at``) as gzipped WARC files.

    ``path`` must be new. Null pages have an empty payload; a null address or
    time leaves its header out.
    """
    writer = records(pages, revisit_bytes).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)


def url_key(url: str | None) -> str:
    """The sort key of an address: host parts from the right, then path and query.

    Scheme, ``www.``, port and fragment do not count, nor does letter case in the host.
    """
    text = url or ""
    try:
        parts = urlsplit(text if "//" in text else f"//{text}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return text
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The place, headers and block of each record of an unpacked archive."""
    position = 0
    while first := stream.readline():
        if first != b"WARC/1.1\r\n":
            raise ValueError(f"no WARC record at {position}")
        size, headers = len(first), {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
            size += len(line)
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]) or stream.read(4) != RECORD_END.encode():
            raise ValueError(f"the record at {position} is cut short")
        yield position, headers, block
        position += size + 2 + len(block) + 4


def _page_of(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def capture(position: int, headers: dict[str, str], block: bytes, archive: str) -> tuple:
    """A record's row in the index. The payload of a response is digested anew."""
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(next(x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")))
    if headers["warc-type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload at {position} of {archive} is damaged")
    url, page_id = headers.get("warc-target-uri"), _page_of(headers["warc-record-id"])
    referred = _page_of(headers.get("warc-refers-to"))
    return url_key(url), headers.get("warc-date"), page_id, url, headers["warc-type"], referred, size, digest, archive, position


def order_of(row: tuple) -> tuple:
    """URL key, time and page id; nulls come first, as Spark sorts them."""
    return row[0], row[1] is not None, row[1] or "", row[2] is not None, row[2] or 0, row[8], row[9]


def capture_runs(archives: DataFrame) -> DataFrame:
    """The captures of each archive (``path, content``), sorted as one run."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = path.rsplit("/", 1)[-1]
                with gzip.open(io.BytesIO(content)) as stream:
                    run = sorted((capture(*found, archive) for found in read_records(stream)), key=order_of)
                yield _frame(run)

    return archives.select("path", "content").mapInPandas(read, CAPTURE_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=CAPTURE_COLUMNS).astype({"page_id": "Int64", "refers_to": "Int64"})


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree.

    Leaf ``n`` of the tree is run ``n``'s next row. Each inner node keeps the
    loser of the match played there and passes the winner up, so that replacing
    the overall winner takes one match per level. Of equal rows, the one of the
    earlier run wins.
    """
    count = len(runs)
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    keys = [(head is None, order_of(head) if head else (), n) for n, head in enumerate(heads)]
    losers = [0] * count

    def play(node: int) -> int:
        if node >= count:
            return node - count
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if keys[left] < keys[right] else (right, left)
        return winner

    winner = play(1) if count else 0
    while count and heads[winner] is not None:
        yield heads[winner]
        head = heads[winner] = next(sources[winner], None)
        keys[winner] = (head is None, order_of(head) if head else (), winner)
        node = (winner + count) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_history(runs: DataFrame) -> DataFrame:
    """All captures in one order: URL key, time, page id.

    The key ranges hold about equally many captures, also where one address has
    most of them, since time and page id are part of the key. Within a range,
    rows arrive as pieces of the sorted runs, which a loser tree merges.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[list[tuple]] = []
        for batch in batches:
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                if not pieces or order_of(row) < order_of(pieces[-1][-1]):
                    pieces.append([])
                pieces[-1].append(row)
        merged: list[tuple] = []
        for row in merge_runs(pieces):
            merged.append(row)
            if len(merged) == 10_000:
                yield _frame(merged)
                merged = []
        yield _frame(merged)

    ranges = runs.count() // CAPTURES_PER_RANGE + 1
    cores = runs.sparkSession.sparkContext.defaultParallelism
    return runs.repartitionByRange(max(ranges, cores), "url_key", "captured_at", "page_id").mapInPandas(merge, CAPTURE_SCHEMA)


def archived(pages: DataFrame, revisit_bytes: int = 1000, path: str | None = None) -> DataFrame:
    """Write pages as WARC archives, read these back and index all captures.

    ``pages`` needs ``page_id, url, html, captured_at``; other columns are not
    read. Returns one row per page in the order of ``capture_history``. Rows
    with null or repeated ids get a record each. An empty table gives an empty
    result. Without a ``path``, the archives go to the shared scratch folder.
    """
    path = path or scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, revisit_bytes)
    archives = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return capture_history(stored(capture_runs(archives), "captures"))
