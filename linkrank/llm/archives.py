"""Web archives: a converter from the legacy ARC format to WARC, and readers of both.

An ARC file opens with a version block that names the fields of its header
lines; each record is such a line and as many bytes as it declares. The
converter gives every record what WARC asks for beyond that: an identifier, a
timestamp, a type and digests. Repeated payloads become revisit records.
Archives are written and read through Spark's own text writer and binary file
reader, so they may lie in any store Spark reaches, and a lost task leaves
nothing half written.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.storage import scratch_path

# Payloads shorter than this are stored again each time.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
BATCH_BYTES = 8 << 20

ARC_RECORDS = ("record_id string, archive string, position long, url string, ip string, date string, content_type string, "
               "truncated boolean, number long, head binary, payload binary, digest string, block_digest string")
WARC_RECORDS = ("type string, record_id string, refers_to string, url string, date string, number long, "
                "payload_bytes long, payload_digest string, payload binary")


def sha1(data: bytes) -> str:
    """A digest as WARC writes it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def opened(content: bytes) -> io.BufferedIOBase:
    """A reader of archive bytes, compressed or not."""
    raw = io.BytesIO(content)
    return gzip.open(raw) if content[:2] == b"\x1f\x8b" else raw


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header and body of a stored HTTP response; other blocks are all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, _, body = block.partition(b"\r\n\r\n")
    return head + b"\r\n\r\n", body


def http_number(head: bytes, name: str) -> int | None:
    """An integer HTTP header, if it is there."""
    for line in head.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode() and value.strip().isdigit():
            return int(value)
    return None


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes, bool]]:
    """Records of one ARC file: position, header fields, block, whether bytes are missing.

    The version block's third line names the fields, five in version 1 and ten
    in version 2. URLs may hold spaces, so fields are counted from the right. A
    line that is no header is skipped.
    """
    archive, names, position = opened(content), ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"], 0
    while line := archive.readline():
        at, position = position, position + len(line)
        values = line.decode("utf-8", errors="replace").rstrip("\r\n").rsplit(" ", 4 if line.startswith(b"filedesc:") else len(names) - 1)
        if len(values) < 5 or not values[-1].isdigit():
            continue
        length = int(values[-1])
        block = archive.read(length)
        position += len(block)
        if line.startswith(b"filedesc:"):
            described = block.decode("utf-8", errors="replace").split("\n")
            names = described[1].split() if len(described) > 1 and described[1].strip() else names
        else:
            yield at, dict(zip(names, values)), block, len(block) < length


def warc_date(date: str | None) -> str:
    """An ARC date (14 digits, or fewer from the left) as a WARC timestamp; 1970 if it is none."""
    digits = ((date or "") + "19700101000000"[len(date or ""):])[:14]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def record_name(archive: str, position: int) -> str:
    """A record's identifier, the same whenever its archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=pa.schema(fields))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=pa.schema(fields))


def read_arc(spark: SparkSession, path: str, number_header: str = "X-Page-Id") -> DataFrame:
    """Every record of the ARC files under a folder, with HTTP header and payload apart.

    ``number_header`` names an HTTP header that numbers the records (null where
    it is missing).
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for at, f, block, truncated in parse_arc(content.as_py()):
                        head, payload = http_parts(block)
                        archive = name.rsplit("/", 1)[-1]
                        yield (record_name(archive, at), archive, at, f.get("URL"), f.get("IP-address"), warc_date(f.get("Archive-date")),
                               f.get("Content-type"), truncated, http_number(head, number_header), head, payload,
                               sha1(payload), sha1(block))
        return _batches(rows(), ARC_RECORDS)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, ARC_RECORDS)


def convert(records: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ARC records as WARC files under ``path``, a new folder.

    Of records with equal payloads of ``revisit_bytes`` or more, the one with
    the highest number is written whole and the others become revisits of it,
    which keep their HTTP header only. Records without a number count as lowest;
    ties go to the later record of the later archive. Blocks that are no HTTP
    response become resource records.
    """
    order = F.struct(F.coalesce("number", F.lit(-1)).alias("number"), "archive", "position", "record_id")
    repeated = (records.where(F.octet_length("payload") >= revisit_bytes)
                .groupBy("digest").agg(F.max(order).alias("original"), F.count("*").alias("copies"))
                .where("copies > 1").select(F.col("digest").alias("_digest"), F.col("original.record_id").alias("original")))
    joined = records.join(repeated, (F.col("digest") == F.col("_digest")) & (F.octet_length("payload") >= revisit_bytes), "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise(F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).when(http, F.lit("response")).otherwise(F.lit("resource"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.col("digest")),
        line("WARC-Block-Digest", F.when(~revisit, F.col("block_digest"))),
        line("WARC-Refers-To", F.when(revisit, F.col("original"))),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        line("WARC-Truncated", F.when(F.col("truncated"), F.lit("length"))),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"))
    # A record ends with two line breaks, which the text writer adds after each row.
    (joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one WARC file."""
    archive = opened(content)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def digest_hex(digest: str | None) -> str | None:
    """A WARC digest as bare lower-case hex."""
    return base64.b32decode(digest.removeprefix("sha1:")).hex() if digest else None


def read_warc(spark: SparkSession, path: str, number_header: str = "X-Page-Id", payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under a folder.

    payload_bytes is the full payload's size; a revisit takes it from the HTTP
    header it kept, and payload_digest is SHA-1 in hex. ``payloads`` false leaves
    the payload column null.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column(0):
                    for f, block in parse_warc(content.as_py()):
                        head, payload = http_parts(block)
                        size = http_number(head, "Content-Length") if f["warc-type"] == "revisit" else len(payload)
                        yield (f["warc-type"], f.get("warc-record-id"), f.get("warc-refers-to"), f.get("warc-target-uri"),
                               f.get("warc-date"), http_number(head, number_header), size, digest_hex(f.get("warc-payload-digest")),
                               payload if payloads else None)
        return _batches(rows(), WARC_RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, WARC_RECORDS)


def convert_and_list(spark: SparkSession, arc_path: str) -> DataFrame:
    """Convert a folder of ARC files, read the WARC files back and list their records.

    Returns page_id (the record's number), payload_bytes, payload_digest (SHA-1
    in hex, of the full payload), record_type and refers_to (the number of the
    record that a revisit points at).
    """
    path = scratch_path(spark, "warc")
    convert(read_arc(spark, arc_path), path)
    records = read_warc(spark, path, payloads=False)
    originals = records.where("type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("number").alias("original"))
    return (records.join(originals, "refers_to", "left")
            .select(F.col("number").alias("page_id"), "payload_bytes", "payload_digest",
                    F.col("type").alias("record_type"), F.col("original").alias("refers_to")))
