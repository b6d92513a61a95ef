"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file is a sequence of documents, each after a header line. The first record names
the version: version 1 lines hold address, IP, date, type and length; version 2 lines also
hold status, checksum, location, offset and file name. Only the declared length says where a
document ends. WARC records get what ARC lacks: ids that follow from the content, ISO
timestamps, record types and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtrends.session import ship_package

_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
_BATCH_BYTES = 4 << 20
_RECORDS = "url string, ip string, date string, mime string, http string, payload binary, payload_bytes long, payload_digest string"


def _sha1(raw: bytes) -> str:
    return base64.b32encode(hashlib.sha1(raw).digest()).decode()


def _inflated(raw: bytes) -> bytes:
    """A file's bytes; gzip files may have any number of members."""
    parts = []
    while raw[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(raw) + member.flush())
        raw = member.unused_data
    return b"".join(parts) if parts else raw


def _http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Status line with headers, and body, of a stored response; other documents are all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.start()], block[end.end() :]) if end else (block, b"")


def arc_documents(raw: bytes) -> Iterator[dict]:
    """The documents of one ARC file. A damaged or cut record ends the file with ``ValueError``."""
    raw, at, version = _inflated(raw), 0, 0
    while at < len(raw):
        end = raw.find(b"\n", at)
        line = raw[at : end if end >= 0 else len(raw)]
        if not line.strip():
            at += len(line) + 1
            continue
        fields = line.decode("utf-8", "replace").strip().split(" ")
        start = end + 1
        if not fields[-1].isdigit() or end < 0 or start + int(fields[-1]) > len(raw):
            raise ValueError(f"bad ARC header at byte {at}: {line[:200]!r}")
        block, at = raw[start : start + int(fields[-1])], start + int(fields[-1])
        if fields[0].startswith("filedesc:"):
            version = int(block.split(b" ", 1)[0])
            continue
        record = dict(zip(_FIELDS[version], fields, strict=True))
        http, body = _http_parts(block)
        yield {**record, "http": http.decode("utf-8", "replace"), "payload": body}


def read_arc(files: DataFrame, content_col: str = "content") -> DataFrame:
    """The documents of ARC files of version 1 or 2, one row each, in any number of files.

    ``content_col`` holds whole files, plain or gzipped, as the ``binaryFile`` source reads
    them. A row has the header's values, ``http`` (status line and headers, if a response
    was stored), ``payload`` and its size and digest (base32 SHA-1). Null or empty files
    have no documents; a damaged file fails the job rather than losing records.
    """
    ship_package(files.sparkSession)
    names = ["url", "ip", "date", "mime", "http", "payload"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, size = [], 0
                for document in arc_documents(batch.column(0)[i].as_py() or b""):
                    rows.append(document)
                    size += len(document["payload"])
                    if size > _BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[dict]) -> pa.RecordBatch:
        columns = [pa.array([r[n] for r in rows], pa.binary() if n == "payload" else pa.string()) for n in names]
        sizes = pa.array([len(r["payload"]) for r in rows], pa.int64())
        digests = pa.array([_sha1(r["payload"]) for r in rows], pa.string())
        return pa.RecordBatch.from_arrays([*columns, sizes, digests], names=[*names, "payload_bytes", "payload_digest"])

    return files.select(content_col).mapInArrow(run, _RECORDS)


def as_warc(records: DataFrame, rank: Column, min_bytes: int = 0) -> DataFrame:
    """What WARC adds to the documents of ``read_arc``: ids, times, types and references.

    Of documents with equal payloads of at least ``min_bytes`` bytes, the one of highest
    ``rank`` is the ``response`` (among equals, that of the last id) and the others are
    ``revisit`` records that refer to it, without a payload. Shorter documents are all
    responses. Ids are name-based UUIDs of address, date, headers and payload.
    """
    name = F.sha1(F.concat_ws("\n", "url", "date", "http", "payload_digest"))
    parts = [F.substring(name, 1, 8), F.substring(name, 9, 4), F.concat(F.lit("5"), F.substring(name, 14, 3))]
    parts += [F.concat(F.lit("8"), F.substring(name, 18, 3)), F.substring(name, 21, 12)]
    time = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    records = records.withColumns({"id": F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts)), "time": time, "rank": rank})
    first = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("rank", "id", "url", "time")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = records.join(first, "payload_digest", "left")
    revisit = (F.col("payload_bytes") >= min_bytes) & ((F.col("first.rank") > F.col("rank")) | (F.col("first.id") > F.col("id")))
    return records.withColumn("first", F.when(revisit, F.col("first"))).drop("rank")


def write_warc(records: DataFrame, path: str, records_per_file: int = 2000) -> None:
    """Write the rows of ``as_warc`` as gzipped WARC 1.1 files of bounded size below ``path``.

    Spark's own text writer does it, so any storage that Spark reaches will do. Lines end as
    WARC asks for, and payloads are written byte for byte.
    """
    again = F.col("first").isNotNull()
    http = F.when(F.col("http") != "", F.concat(F.regexp_replace("http", r"\r?\n", "\r\n"), F.lit("\r\n\r\n"))).otherwise("")
    block = F.concat(F.encode(http, "UTF-8"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    headers = {
        "WARC-Type": F.when(again, "revisit").when(F.col("http") == "", "resource").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), "id", F.lit(">")),
        "WARC-Date": F.col("time"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "X-Payload-Length": F.col("payload_bytes").cast("string"),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.concat(F.lit("<"), F.col("first.id"), F.lit(">")),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": F.col("first.time"),
        "Content-Type": F.when(F.col("http") != "", "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    written = records.select(F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def warc_records(raw: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    raw, at = _inflated(raw), 0
    while at < len(raw):
        end = raw.find(b"\r\n\r\n", at)
        lines = raw[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"bad WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        stop = end + 4 + int(headers["content-length"])
        yield headers, raw[end + 4 : stop]
        at = stop + 4


def read_warc(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of the WARC files below ``path``: one row each.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload; for records that
    hold it they are taken from its bytes. ``payload`` is added on demand.
    """
    ship_package(spark)
    fields = {"record_type": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri", "time": "warc-date"}
    fields |= {"refers_to_id": "warc-refers-to", "refers_to_url": "warc-refers-to-target-uri"}
    schema = ", ".join(f"{f} string" for f in fields) + ", payload_bytes long, payload_digest string" + ", payload binary" * payloads

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in warc_records(content.as_py()):
                    http = headers["content-type"].startswith("application/http")
                    body = _http_parts(block)[1] if http else block
                    kept = headers["warc-type"] != "revisit"
                    measured = (len(body), _sha1(body)) if kept else (int(headers["x-payload-length"]), headers["warc-payload-digest"].removeprefix("sha1:"))
                    rows.append([*(headers.get(f) for f in fields.values()), *measured, *([body if kept else None] * payloads)])
                    size += len(block)
                    if size > _BATCH_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                yield as_batch(rows)

    names = [f.split(" ")[0] for f in schema.split(", ")]
    kinds = [pa.string()] * len(fields) + [pa.int64(), pa.string()] + [pa.binary()] * payloads

    def as_batch(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
