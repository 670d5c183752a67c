"""WARC archives of captured pages, with a globally ordered index of captures.

Spark's text writer puts the records into gzipped archives, ended by the two
line breaks that close a WARC record, so any shared store will do and a lost
task is written again. Each archive gives a run of index entries sorted by URL
key and time; range partitions of all runs are then merged by loser trees, which
puts the captures of each URL in order across all archives.

Defined cases: a null payload is empty; a null URL has an empty URL key; control
characters in URLs are percent-encoded; ties in time go by page number;
repeated rows make a record each; an empty table makes an empty index.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from cardsift.llm.common import left_join_hot, saved

#: Payloads under this size are stored each time; a reference would save little.
REVISIT_BYTES = 1000
#: Records in one archive file.
ARCHIVE_RECORDS = 2000
INDEX = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_digest string, "
         "payload_bytes long, refers_to long, archive string, record_start long, record_length long")


def classified(pages: DataFrame) -> DataFrame:
    """Add payload_digest, payload_bytes, record_type and refers_to to (page_id, url, html).

    Of equal payloads of REVISIT_BYTES or more, the page with the largest id holds the response.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.select("page_id", F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    groups = keys.where(f"payload_bytes >= {REVISIT_BYTES}").groupBy("payload_digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    sized = pages.withColumns({"payload_digest": F.sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    found = left_join_hot(sized, groups, "payload_digest", "page_id")
    again = F.col("holder").isNotNull() & (F.col("page_id") != F.col("holder")) & (F.col("payload_bytes") >= REVISIT_BYTES)
    return found.withColumns({"record_type": F.when(again, "revisit").otherwise("response"),
                              "refers_to": F.when(again, F.col("holder"))}).drop("holder")


def write_archives(pages: DataFrame, path: str, captured_at: str) -> None:
    """Write a WARC record for each page to new gzipped archives under ``path``.

    captured_at: the time of the crawl, as in 2025-01-31T12:00:00Z; a column of that name wins over it.
    """
    at = F.coalesce("captured_at", F.lit(captured_at)) if "captured_at" in pages.columns else F.lit(captured_at)
    rows = classified(pages.select("page_id", "url", "html", at.alias("captured_at")))
    url = F.coalesce("url", F.lit(""))
    for code in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("html", F.lit(""))))
    kind = F.when(revisit, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
        F.col("refers_to"), F.lit(">\r\n"))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "record_type", F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), "captured_at", F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest", F.lit("\r\n"), kind,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that pages of a site stand together: com,example)/path."""
    try:
        parts = urlsplit(url if "//" in url else "//" + url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Header fields, block, start and length of each record in an archive's uncompressed bytes."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(fields["Content-Length"])
        if data[end:end + 4] != b"\r\n\r\n":
            raise ValueError(f"record at {at} doesn't end where its length says")
        yield fields, data[head + 4:end], at, end + 4 - at
        at = end + 4


def _entries(archive: str, data: bytes) -> list[tuple]:
    """An archive's index entries, sorted by URL key, time and page."""
    found = []
    for fields, block, start, length in records(zlib.decompress(data, 31)):
        http, payload = block.split(b"\r\n\r\n", 1)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(http.rsplit(b"Content-Length: ", 1)[1])
        if fields["WARC-Type"] == "response" and (hashlib.sha1(payload).hexdigest() != digest or len(payload) != size):
            raise ValueError(f"payload at {start} in {archive} isn't what its header says")
        page, other = (x[10:-1] for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To", "<urn:page:>")))
        found.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], int(page) if page else None, fields["WARC-Target-URI"],
                      fields["WARC-Type"], digest, size, int(other) if other else None, archive, start, length))
    return sorted(found, key=order)


def order(entry: tuple) -> tuple:
    return entry[0], entry[1], -1 if entry[2] is None else entry[2], entry[8], entry[9]


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the loser of its match, so an entry costs one path to the root."""
    end = ((1,),)
    size = 1 << max(len(runs) - 1, 0).bit_length()
    streams = [iter(run) for run in runs] + [iter(()) for _ in range(size - len(runs))]

    def key(stream: int) -> tuple:
        heads[stream] = next(streams[stream], None)
        return end if heads[stream] is None else ((0,), order(heads[stream]))

    heads: list[tuple | None] = [None] * size
    keys = [key(i) for i in range(size)]
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        keys[best] = key(best)
        node = (best + size) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back, check each payload, and return the index of all captures in global order.

    Rows are ordered by url_key, captured_at and page_id, within and across partitions.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                yield frame(_entries(archive, data))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:  # the shuffle keeps the order within each archive's run
            for entry in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None):
                runs.setdefault(entry[8], []).append(entry)
        ordered = list(merged([sorted(run, key=order) for run in runs.values()]))
        for at in range(0, len(ordered), 10_000):
            yield frame(ordered[at:at + 10_000])

    def frame(entries: list[tuple]) -> pd.DataFrame:
        table = pd.DataFrame(entries, columns=[x.split()[0] for x in INDEX.split(", ")], dtype=object)
        return table.astype({"page_id": "Int64", "refers_to": "Int64"})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    runs = saved(archives.select("path", "content").mapInPandas(run, INDEX), "runs")  # sorting by ranges reads them twice
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInPandas(merge, INDEX)
