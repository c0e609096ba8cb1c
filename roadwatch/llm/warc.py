"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version record that names the fields of its header
lines. Every later record is one such line, whose last field is the length of
what follows. The converter makes the WARC identifiers, timestamps, types and
digests that ARC lacks. Records with equal payloads are stored once.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.store import share_package, stored

# Payloads shorter than this are always stored in full.
LEAST_SHARED_BYTES = 100
# Parts into which the records of one much repeated payload are dealt.
SALTS = 64
RECORDS_PER_FILE = 1000

RECORD_SCHEMA = "target_uri string, warc_date string, http_header string, payload binary, payload_bytes long, payload_digest string"
ARCHIVE_SCHEMA = "warc_type string, record_id string, target_uri string, refers_to string, record_key string, refers_to_key string, payload_bytes long, payload_digest string, payload binary"


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an ARC file, after the version record.

    Versions 1 and 2 differ in their header fields, which the version record
    lists. A URL may hold spaces, so a line is split from its end.
    """
    line_end = data.index(b"\n")
    length = int(data[:line_end].rsplit(b" ", 1)[1])
    version = data[line_end + 1 : line_end + 1 + length].decode("utf-8", "replace").split("\n")
    names = version[1].lower().split(" ")
    at = line_end + 1 + length
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        line_end = data.index(b"\n", at)
        values = data[at:line_end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)
        fields = dict(zip(names, values, strict=True))
        length = int(fields["archive-length"])
        yield fields, data[line_end + 1 : line_end + 1 + length]
        at = line_end + 1 + length


def warc_date(archive_date: str) -> str:
    """An ARC date of up to 14 digits as an ISO 8601 time; missing parts count from the start."""
    digits = archive_date + "00000101000000"[len(archive_date) :]
    return datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def split_http(content: bytes) -> tuple[str, bytes]:
    """HTTP header block and body; content that is no HTTP response is all body."""
    if content.startswith(b"HTTP/"):
        head, gap, body = content.partition(b"\r\n\r\n")
        if gap:
            return head.decode("utf-8", "replace"), body
    return "", content


def converted(archives: DataFrame) -> DataFrame:
    """The records of ARC files, given as a column ``content``, with WARC dates and digests."""
    share_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in arc_records(content.as_py()):
                    header, payload = split_http(block)
                    digest = hashlib.sha256(payload).hexdigest()
                    rows.append((fields["url"], warc_date(fields["archive-date"]), header, payload, len(payload), digest))
                if rows:
                    columns = [pa.array(c) for c in zip(*rows, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["target_uri", "warc_date", "http_header", "payload", "payload_bytes", "payload_digest"])

    return archives.select("content").mapInArrow(run, RECORD_SCHEMA)


def record_id(key: Column, digest: Column) -> Column:
    """A WARC record identifier that is the same on every run."""
    h = F.md5(F.concat_ws("/", key.cast("string"), digest).cast("binary"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def with_types(records: DataFrame, key: str) -> DataFrame:
    """Adds ``refers_to_key``: null for a response, else the smallest key with the same payload.

    The records of a much repeated payload are dealt over SALTS parts. The first
    keys are joined by broadcast only while their table is small.
    """
    long = records.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    firsts = long.groupBy("payload_digest").agg(F.min(key).alias("first_key"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("n > 1").select(F.col("payload_digest").alias("digest"), "first_key"), "first-payloads")
    firsts = firsts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = records.withColumn("salt", F.pmod(F.xxhash64(key, "target_uri"), F.lit(SALTS)).cast("int"))
    same = (dealt["payload_digest"] == firsts["digest"]) & (dealt["salt"] == firsts["part"])
    revisit = (F.col("payload_bytes") >= LEAST_SHARED_BYTES) & (F.col(key) > F.col("first_key"))
    joined = dealt.join(firsts, same, "left").withColumn("refers_to_key", F.when(revisit, F.col("first_key")))
    return joined.drop("digest", "first_key", "part", "salt")


def write_warc(records: DataFrame, key: str, path: str) -> None:
    """Write gzipped WARC files with one record per row of ``with_types``.

    A revisit holds only the HTTP header and names the record that has the payload.
    """
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    revisit, digest = F.col("refers_to_key").isNotNull(), F.col("payload_digest")
    head = F.concat(F.col("http_header"), F.lit("\r\n\r\n"))
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload").cast("string")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id(F.col(key), digest)),
        line("WARC-Date", F.col("warc_date")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", record_id(F.col("refers_to_key"), digest)), line("X-Refers-To-Key", F.col("refers_to_key")))).otherwise(""),
        F.when(F.col(key).isNotNull(), line("X-Record-Key", F.col(key))).otherwise(""),
        line("X-Payload-Length", F.col("payload_bytes")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    writer = records.select(record.alias("value")).write.option("compression", "gzip")
    writer.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Named header fields and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        gap = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:gap].decode("utf-8", "replace").split("\r\n")
        if not re.fullmatch(r"WARC/\d\.\d", version):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {name.lower(): value for name, value in (x.split(": ", 1) for x in lines)}
        length = int(fields["content-length"])
        yield fields, data[gap + 4 : gap + 4 + length]
        at = gap + 8 + length


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files in a folder. A payload that differs from its length or digest is an error."""
    share_package(spark)
    names = [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for f, block in warc_records(gzip.decompress(content.as_py())):
                    payload, size, digest = None, int(f["x-payload-length"]), f["warc-payload-digest"].removeprefix("sha256:")
                    if f["warc-type"] == "response":
                        payload = split_http(block)[1]
                        if (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged payload: {f['warc-record-id']}")
                    rows.append(
                        (f["warc-type"], f["warc-record-id"], f["warc-target-uri"], f.get("warc-refers-to"), f.get("x-record-key"), f.get("x-refers-to-key"))
                        + (size, digest, payload)
                    )
                if rows:
                    columns = zip(zip(*rows, strict=True), [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, ARCHIVE_SCHEMA)
