"""WARC archives of crawled pages, and an index of their captures.

Spark's text writer produces the archives: one row is one record, and the
separator between rows is the blank line that ends a WARC record. Archives are
compressed as a whole, offsets count from the start of the plain archive, and they stay
small enough for one task to read whole. Each archive read back gives a run of
captures sorted by URL key and time; the runs are dealt into key ranges and
merged with a loser tree, so that the index is ordered across its partitions.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.storage import read_table, saved, shared_folder
from tableload.operators.joins import join_lookup

#: Aimed-at size of an archive. A larger record still makes one of its own.
ARCHIVE_BYTES = 16_000_000
#: The capture time of pages that bring none.
CAPTURED_AT = "2024-01-01T00:00:00Z"

END = "\r\n"
INDEX = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, offset long"
)
COLUMNS = [field.split()[0] for field in INDEX.split(", ")]


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: 40 bits at a time become 8 digits."""
    hexadecimal = F.sha1(payload.cast("binary"))
    digits = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html`` and, if
    present, ``captured_at`` as ISO text) to a new folder.

    Of pages with equal payloads, the one with the smallest id is stored as a
    response and the others as revisits without payload. A null payload is an
    empty one. White space in URLs is written as ``%20``; a page without a URL is
    named by its id.
    """
    captured = F.col("captured_at") if "captured_at" in pages.columns else F.lit(None).cast("string")
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20").alias("url"), html.alias("html"),
        payload_digest(html).alias("digest"), F.octet_length(html).alias("bytes"),
        F.coalesce(captured, F.lit(CAPTURED_AT)).alias("captured_at"),
    )
    groups = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"), F.sum("bytes").alias("total"))
    groups = saved(groups)
    total = groups.agg(F.sum("total")).first()[0] or 0
    repeated = groups.where("n > 1").select("digest", "first_id")
    records = join_lookup(rows, repeated, "digest", "left")

    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("bytes"), F.lit(END * 2)
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    header = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: "), name,
        F.lit(f"{END}WARC-Date: "), F.col("captured_at"),
        F.lit(f"{END}WARC-Target-URI: "), F.coalesce(F.when(F.col("url") != "", F.col("url")), F.substring(name, F.lit(2), F.length(name) - 2)),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit(f"{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: <urn:page:"),
            F.col("first_id"), F.lit(">"),
        )).otherwise(""),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "), length, F.lit(END * 2),
    )
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    archives = max(1, -(-total // archive_bytes))
    dealt = records.select(F.concat(header, body).alias("record"), F.xxhash64("page_id", "url").alias("_deal"))
    dealt.repartition(archives, "_deal").select("record").write.options(lineSep=END * 2, compression="gzip").text(folder)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that a domain's pages sort together."""
    _, found, rest = url.partition("://")
    if not found:
        return url
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:]


def page_number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def captures(archive: str, content: bytes) -> Iterator[tuple]:
    """The captures in an archive, as index rows; stored payloads are measured
    and digested anew, so a damaged one doesn't pass unnoticed."""
    at = 0
    while at < len(content):
        start = content.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in content[at:start].decode("utf-8").split(END)[1:] if line)
        block = content[start : start + int(fields["Content-Length"])]
        cut = block.index(b"\r\n\r\n") + 4
        http = dict(line.split(": ", 1) for line in block[:cut].decode("utf-8").split(END)[1:] if line)
        size, digest = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response":
            size, stored = len(block) - cut, digest
            digest = base64.b32encode(hashlib.sha1(memoryview(block)[cut:]).digest()).decode()
            if digest != stored:
                raise ValueError(f"damaged payload in {archive} at {at}")
        yield (
            url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page_number(fields["WARC-Record-ID"]), size, digest,
            fields["WARC-Type"], page_number(fields.get("WARC-Refers-To")), archive, at,
        )
        at = start + len(block) + 4


def capture_order(row: tuple) -> tuple:
    """URL key, time, then page id, nulls first."""
    return row[0], row[1], -1 if pd.isna(row[2]) else row[2], row[7], row[8]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that
    lost there, so that a new head only replays the path from its own leaf."""
    k = len(runs)
    heads = [iter(run) for run in runs]
    rows = [next(head, None) for head in heads]
    keys = [(row is None, capture_order(row) if row else ()) for row in rows]
    losers = [-1] * k

    def replay(run: int) -> int:
        node = (run + k) // 2
        while node > 0:
            other = losers[node]
            if other < 0:  # while the tree is built, the first to come waits here
                losers[node] = run
                return -1
            if keys[other] < keys[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, replay(run))
    while k and rows[winner] is not None:
        yield rows[winner]
        rows[winner] = next(heads[winner], None)
        keys[winner] = (rows[winner] is None, capture_order(rows[winner]) if rows[winner] else ())
        winner = replay(winner)


def as_frame(rows: Iterable[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=COLUMNS)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back: one row per capture, ordered by URL key and time
    across the partitions of the result."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                yield as_frame(sorted(captures(path.rsplit("/", 1)[-1], gzip.decompress(content)), key=capture_order))

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[list[tuple]] = []
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if not found or capture_order(found[-1][-1]) > capture_order(row):
                    found.append([])  # a row below the last one begins the next run
                found[-1].append(row)
        if found:
            yield as_frame(merge_runs(found))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt.gz").load(folder).select("path", "content")
    index = saved(files.mapInPandas(runs, INDEX))
    return index.repartitionByRange("url_key", "captured_at", "page_id").mapInPandas(merged, INDEX)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives in the shared folder and read them back."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, root, "pages"), folder)
    return read_captures(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset"
    )
