"""Conversion of legacy ARC web archives to WARC.

An ARC file names its version and its header fields in its first record; each record then has one header line,
which ends with the length of what follows. WARC identifiers, timestamps, types and digests are made from these.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; equal ones refer to the record that has them.
SHARED_FROM = 1000
#: Records of one WARC file, at most.
FILE_RECORDS = 5000
ARC_SCHEMA = ("record_id string, url string, ip string, date string, head binary, payload binary, "
              "payload_bytes long, payload_digest string")
WARC_SCHEMA = ("record_type string, record_id string, refers_to string, url string, date string, head string, payload binary, "
               "payload_bytes long, payload_digest string")


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _after_blank_lines(file: io.BufferedIOBase) -> bytes:
    """The next line that is not blank, without its end; empty at the end of the file."""
    while line := file.readline():
        if line.strip(b"\r\n"):
            return line.rstrip(b"\r\n")
    return b""


def _exactly(file: io.BufferedIOBase, length: int) -> bytes:
    if len(data := file.read(length)) != length:
        raise ValueError("the archive ends within a record")
    return data


def _http_parts(data: bytes) -> tuple[bytes, bytes]:
    """HTTP header lines with the blank line after them, and the body; data without such lines is all body."""
    if data[:5] == b"HTTP/":
        ends = [(at, at + len(e)) for e in (b"\r\n\r\n", b"\n\n") if (at := data.find(e)) >= 0]
        if ends:
            end = min(ends)[1]
            return data[:end], data[end:]
    return b"", data


def read_arc(content: bytes) -> Iterator[dict]:
    """Records of an ARC file (version 1 or 2, gzip or plain), without its first."""
    file = _opened(content)
    first = _after_blank_lines(file)
    if not first:
        return
    if not first.startswith(b"filedesc:"):
        raise ValueError("not an ARC file")
    about = _exactly(file, int(first.split(b" ")[-1])).splitlines()
    if about[0].split()[0] not in (b"1", b"2"):
        raise ValueError(f"unknown ARC version {about[0]!r}")
    names = [n.decode().lower() for n in about[1].split()]
    kind = names.index("content-type")
    while line := _after_blank_lines(file):
        values = line.decode("utf-8", "replace").split(" ")
        more = len(values) - len(names)  # a content type may have spaces
        values[kind:kind + more + 1] = [" ".join(values[kind:kind + more + 1])]
        yield dict(zip(names, values)) | {"data": _exactly(file, int(values[-1]))}


def _iso_date(digits: str) -> str:
    """``YYYYMMDDhhmmss`` as an ISO instant; what is missing at the end counts as the start of the period."""
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _arc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in ARC_SCHEMA.split(", ")]
    kinds = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[f.split()[1]] for f in ARC_SCHEMA.split(", ")]
    schema = pa.schema(list(zip(names, kinds)))
    for batch in batches:
        for content in batch.column("content").to_pylist():
            rows = []
            for place, r in enumerate(read_arc(content or b"")):
                head, payload = _http_parts(r["data"])
                digest = hashlib.sha1(payload).hexdigest()
                name = hashlib.sha1(f"{r['url']} {r['archive-date']} {digest} {place} ".encode() + head).digest()[:16]
                rows.append({"record_id": f"<urn:uuid:{uuid.UUID(bytes=name)}>", "url": r["url"], "ip": r["ip-address"],
                             "date": _iso_date(r["archive-date"]), "head": head, "payload": payload,
                             "payload_bytes": len(payload), "payload_digest": digest})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def arc_records(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as rows with ``content``, as Spark's ``binaryFile`` reads them.

    Captures alike in address, time, headers and payload get the same identifier only if they also have the same
    place in their files, so a capture repeated in one file is a record of its own. A null or empty file has no
    records; a damaged one fails the job.
    """
    return archives.select("content").mapInArrow(_arc_rows, ARC_SCHEMA)


def write_warc(records: DataFrame, path: str, latest: Column) -> None:
    """Write ``records`` (as of ``arc_records``) as gzipped WARC files under ``path``.

    Of equal payloads of ``SHARED_FROM`` bytes or more, the record with the largest ``latest`` holds the
    payload as a response; the others become revisits that refer to it.
    """
    ranked = records.withColumn("latest", latest)
    shared = (ranked.filter(F.col("payload_bytes") >= SHARED_FROM).groupBy("payload_digest")
              .agg(F.max(F.struct("latest", "record_id")).alias("best"), F.count("*").alias("n")).filter("n > 1")
              .select("payload_digest", F.col("best.record_id").alias("holder")))
    joined = ranked.join(shared, "payload_digest", "left")
    revisit = F.coalesce((F.col("holder") != F.col("record_id")) & (F.col("payload_bytes") >= SHARED_FROM), F.lit(False))
    http = F.length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        F.when(revisit, F.concat(field("WARC-Refers-To", F.col("holder")), field(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise("application/octet-stream")),
        field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # Two line ends close a WARC record, so a text file with that separator is a WARC file.
    (joined.select(F.concat(header.cast("binary"), block).cast("string").alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _hex_digest(digest: str) -> str:
    """The bare digest in lower-case hex, be it written in hex or in base 32."""
    value = digest.partition(":")[2]
    return value.lower() if len(value) == 40 else base64.b32decode(value).hex()


def _warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in WARC_SCHEMA.split(", ")]
    kinds = [{"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[f.split()[1]] for f in WARC_SCHEMA.split(", ")]
    schema = pa.schema(list(zip(names, kinds)))
    for batch in batches:
        for content in batch.column("content").to_pylist():
            file, rows = _opened(content), []
            while _after_blank_lines(file):
                fields = {}
                while line := file.readline().rstrip(b"\r\n"):
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    fields[name.lower()] = value.strip()
                head, payload = _http_parts(_exactly(file, int(fields["content-length"])))
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                if fields["warc-type"] == "revisit":
                    sizes = [v for k, _, v in (h.partition(b":") for h in head.splitlines()) if k.lower() == b"content-length"]
                    size, digest = int(sizes[0]) if sizes else None, _hex_digest(fields["warc-payload-digest"])
                rows.append({"record_type": fields["warc-type"], "record_id": fields["warc-record-id"],
                             "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
                             "date": fields["warc-date"], "head": head.decode("utf-8", "replace"), "payload": payload,
                             "payload_bytes": size, "payload_digest": digest})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``.

    Revisits have an empty payload; their digest is the declared one, their size the ``Content-Length`` that the
    server sent, or null.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_warc_rows, WARC_SCHEMA)
