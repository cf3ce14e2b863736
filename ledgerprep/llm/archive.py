"""WARC archives of web pages and their index of captures.

Pages are written as WARC/1.1 records into compressed archive files on shared storage. Of
pages with equal content only one stores its payload; the others are revisit records that
refer to it. Reading an archive yields a run of captures sorted by URL key and time. An
external merge turns all runs into one ordered history: runs are cut at common bounds, and
a loser tree merges the pieces of each range.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm.words import stored
from ledgerprep.session import work_dir
from ledgerprep.sources.tables import read_table

ARCHIVE_RECORDS = 8192   # records of one archive file at most; a reader holds one file at a time
RANGE_CAPTURES = 50_000  # captures merged together
FIRST_CAPTURE = 1_767_225_600  # 2026-01-01; pages carry no time, so one second passes per page id

CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long, url string, archive string, record_offset long")
FIELDS = [f.split()[0] for f in CAPTURE.split(", ")]
ARCHIVE = FIELDS.index("archive")
GZIP = b"\x1f\x8b"
ARROW = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in (f.split() for f in CAPTURE.split(", "))])


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string column."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_record(key: Column, url: Column, captured_at: Column, payload: Column, digest: Column,
                refers_to: Column) -> Column:
    """One record as text, without its last line feed; with ``refers_to`` it carries no payload."""
    line = "\r\n"
    size = F.octet_length(payload)
    clean = F.regexp_replace(url, r"[\x00-\x1F\x7F]", "")
    revisit = refers_to.isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), key.cast("string"), F.lit(">\r\nWARC-Date: "),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(line),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), clean, F.lit(line)), F.lit("")),
        F.coalesce(F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(">\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"), digest, F.lit("\r\nX-Payload-Length: "), size.cast("string"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.when(revisit, 0).otherwise(size).cast("string"), F.lit("\r\n\r\n"),
        F.when(revisit, "").otherwise(payload), F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   captured_at: str = "captured_at") -> None:
    """Write one record per page to gzip archives in the new folder ``path``.

    A null payload is stored as an empty one. Of equal payloads, the page with the largest
    key stores it. Page content is not shuffled unless it must meet many repeated digests.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(captured_at).alias("at"),
                        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    shared = stored(rows.groupBy("digest").agg(F.max("key").alias("holder"), F.count("*").alias("n"))
                    .where("n > 1").select(F.col("digest").alias("shared"), "holder"), "shared-payloads")
    placed = rows.join(shared, F.col("digest") == F.col("shared"), "left")
    refers_to = F.when(F.col("holder") != F.col("key"), F.col("holder"))
    record = warc_record(F.col("key"), F.col("url"), F.col("at"), F.col("payload"), F.col("digest"), refers_to)
    (placed.select(record.alias("value")).write.option("lineSep", "\n").option("compression", "gzip")
     .option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query (``net,example)/a``)."""
    host, slash, rest = (url or "").partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest


def read_records(data: bytes, archive: str) -> Iterator[tuple]:
    """The captures of one uncompressed archive, checked against their digests."""
    at = 0
    while at < len(data):
        begin = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:begin].decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no record at byte {at} of {archive}")
        head = dict(line.split(": ", 1) for line in lines[1:] if line)
        end = begin + int(head["Content-Length"])
        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
        if kind == "response" and base64.b32encode(hashlib.sha1(data[begin:end]).digest()).decode() != digest:
            raise ValueError(f"payload at byte {begin} of {archive} does not match its digest")
        refers_to = head.get("WARC-Refers-To")
        url = head.get("WARC-Target-URI")
        yield (url_key(url), head["WARC-Date"], int(head["WARC-Record-ID"][10:-1]), int(head["X-Payload-Length"]),
               digest, kind, int(refers_to[10:-1]) if refers_to else None, url, archive, at)
        at = end + 4


class LoserTree:
    """Merges sorted runs: every inner node keeps the loser of its match, the root the winner."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.nodes = [0] * max(len(runs), 1)
        winners = [0] * len(runs) + list(range(len(runs)))
        for node in range(len(runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.nodes[node] = (a, b) if self._wins(a, b) else (b, a)
        self.winner = winners[1] if runs else 0

    def _wins(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or (x[:3], a) <= (y[:3], b))

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._wins(self.nodes[node], run):
                    self.nodes[node], run = run, self.nodes[node]
                node //= 2
            self.winner = run


def _as_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 4096):
        columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), ARROW.types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=ARROW)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in ``path``, in order of URL key and time.

    Partitions follow each other in order, and rows are in order inside each. Captures of one
    URL at the same time are ordered by page id, so a page with very many captures spans
    several ranges. An empty folder gives an empty index.
    """

    def sorted_run(batches):
        for batch in batches:
            for name, data in zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True):
                raw = zlib.decompress(data, 31) if data[:2] == GZIP else data
                rows = sorted(read_records(raw, name.rsplit("/", 1)[-1]), key=lambda r: r[:3])
                yield from _as_batches(rows)

    def merge(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[ARCHIVE], []).append(row)
        for run in runs.values():  # a shuffle may deliver a run's parts in any order
            run.sort(key=lambda r: r[:3])
        yield from _as_batches(LoserTree([iter(runs[name]) for name in sorted(runs)]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    runs = stored(files.mapInArrow(sorted_run, CAPTURE), "capture-runs")
    ranges = runs.count() // RANGE_CAPTURES + 1
    return runs.repartitionByRange(ranges, *FIELDS[:3]).mapInArrow(merge, CAPTURE)


def run_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and return the captures read back from the archives."""
    pages = read_table(spark, data_dir, "pages")
    pages = pages.withColumn("captured_at", F.timestamp_seconds(F.col("page_id") + FIRST_CAPTURE))
    path = work_dir(spark, "archives")
    write_archives(pages, path)
    return index_archives(spark, path)
