"""WARC archives of web pages, and their captures in order of URL and time."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import saved
from quarry.session import output_dir, table

EOL = "\r\n"
RECORD_ID = "urn:page:"
CAPTURES = "page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, payload_bytes long, payload_digest string, archive string, position long"
BATCH_ROWS = 10_000


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page with a larger id also has: ``id``, ``digest`` and that page's id."""
    digests = saved(pages.where(F.octet_length("payload") >= least_bytes).select("id", "digest"), "payload-digests")
    last = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(last, "digest").where("id < refers_to").distinct()


def write_archives(pages: DataFrame, path: str, captured_at: Column, url: str = "url", html: str = "html", key: str = "page_id",
                   least_bytes: int = 1000, records_per_file: int = 5000) -> str:
    """Write one WARC record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest key is a
    response, and the others are revisits that refer to it.  Null html is an empty payload, and a
    null URL an empty one.  A page without a key is a response whose record id comes from its URL and
    payload.  Pages that share a key are judged one by one.  A record ends as a line of Spark's text
    writer does, with a separator of two line ends, so archives can go to any store that Spark writes."""
    html_or_none = F.coalesce(F.col(html), F.lit(""))
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20\x7f]", "%20")
    own = pages.select(F.col(key).alias("id"), address.alias("uri"), captured_at.alias("at"), html_or_none.alias("payload"), F.sha1(html_or_none).alias("digest"))
    known = own.join(revisits(own, least_bytes), ["id", "digest"], "left")
    payload, again = F.col("payload"), F.col("refers_to").isNotNull()
    named = lambda k: F.concat(F.lit(f"<{RECORD_ID}"), k.cast("string"), F.lit(">"))
    unnamed = F.concat(F.lit("<urn:sha1:"), F.sha1(F.concat_ws(" ", "uri", "digest")), F.lit(">"))
    lines = lambda *parts: F.concat_ws(EOL, *parts, F.lit(""), F.lit(""))
    http = lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.octet_length(payload)))
    block = F.concat(http, F.when(again, "").otherwise(payload))
    head = lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(named(F.col("id")), unnamed)),
        F.concat(F.lit("WARC-Date: "), F.col("at")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("uri")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), named(F.col("refers_to")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    known.select(F.concat(head, block)).write.options(lineSep=EOL * 2, compression="gzip", maxRecordsPerFile=records_per_file).text(path)
    return path


def fields(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, with names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Each WARC record's position, header fields and block."""
    while True:
        position = stream.tell()
        version = stream.readline()
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {position}")
        head = fields(stream)
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at {position} has no end")
        yield position, head, block


def url_key(url: str) -> str:
    """A URL without its scheme, user and port, with its host's parts reversed, so that a domain's pages sort together."""
    rest = url.partition("://")[2] or url
    host, slash, path = rest.partition("/")
    host = host.rpartition("@")[2].partition(":")[0].lower().removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")" + slash + path.partition("#")[0]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives of a folder, each archive's in order of URL key and time.

    A response's payload is measured and digested anew; a digest other than the recorded one is an error."""

    def capture(archive: str, position: int, head: dict[str, str], block: bytes) -> tuple:
        http = io.BytesIO(block)
        http.readline()
        length = int(fields(http)["content-length"])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if head["warc-type"] == "response" and (length, digest) != (len(payload := http.read()), hashlib.sha1(payload).hexdigest()):
            raise ValueError(f"{archive}: the record at {position} doesn't hold the payload that it names")
        number = lambda name: int(head[name][len(RECORD_ID) + 1:-1]) if head.get(name, "").startswith(f"<{RECORD_ID}") else None
        uri = head["warc-target-uri"]
        return number("warc-record-id"), uri, url_key(uri), head["warc-date"], head["warc-type"], number("warc-refers-to"), length, digest, archive, position

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                    found = sorted((capture(name.as_py(), *r) for r in records(stream)), key=order)
                yield from rows(found)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, CAPTURES)


def order(capture: tuple) -> tuple:
    """Captures sort by URL key and time, and those of one moment by page, with no page first."""
    return capture[2], capture[3], capture[0] is not None, capture[0] or 0


def rows(captures: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Captures as Arrow batches."""
    names = [c.split()[0] for c in CAPTURES.split(", ")]
    types = [pa.int64() if c.endswith("long") else pa.string() for c in CAPTURES.split(", ")]
    for i in range(0, len(captures), BATCH_ROWS):
        columns = zip(*captures[i:i + BATCH_ROWS], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the run that lost there, so that
    the next capture is found by one comparison on each level."""
    n, places = len(runs), [0] * len(runs)
    heads = [order(r[0]) for r in runs]  # None once a run is over
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n else None
    while best is not None and heads[best] is not None:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = order(runs[best][places[best]]) if places[best] < len(runs[best]) else None
        node = (best + n) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key and time, over all partitions.

    Captures are dealt out by ranges of that order, which also split a URL with many captures.
    What a task gets is made of runs that were sorted where they were read; it merges these."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not runs or order(row) < order(runs[-1][-1]):
                    runs.append([])
                runs[-1].append(row)
        yield from rows(list(merged(runs)))

    return saved(captures, "captures").repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURES)


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what was captured, by URL and time.

    The pages carry no time, so all have the same."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    path = write_archives(pages, output_dir(spark, "archives"), F.lit("2024-01-01T00:00:00Z"))
    return capture_index(read_archives(spark, path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


#: DuckDB: the columns that ``page_captures`` derives from payloads.
PAGE_CAPTURES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), last AS (
  SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS last_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN last_id END AS refers_to
FROM last
"""
