"""Web archives: write pages as WARC records, and read archives back, segmented records included."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
END = "\r\n\r\n"
CHUNK_BYTES = 16 << 10
SEGMENT_BYTES = 64 << 10
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 8 << 20
HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, segment int, origin string, total_bytes long, body binary")


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 of bytes in base 32: each five hex digits give four letters."""
    digits = F.sha1(payload)
    letters = []
    for at in range(1, 41, 5):
        value = F.conv(F.substring(digits, at, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), (F.shiftright(value, shift).bitwiseAND(31) + 1).cast("int"), F.lit(1))
                    for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def pieces(data: Column, size: int) -> Column:
    """``data`` as an array of ``size`` bytes each; no bytes give no element."""
    starts = F.when(F.length(data) > 0, F.sequence(F.lit(1), F.length(data), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.substring(data, at, F.lit(size)))


def chunked(payload: Column) -> Column:
    """The payload in HTTP chunks: each with its length in hex, and an empty one at the end."""
    frames = F.transform(pieces(payload, CHUNK_BYTES), lambda part: F.concat(
        F.encode(F.concat(F.hex(F.length(part)), F.lit("\r\n")), "UTF-8"), part, F.encode(F.lit("\r\n"), "UTF-8")))
    return F.concat(F.aggregate(frames, F.encode(F.lit(""), "UTF-8"), lambda whole, part: F.concat(whole, part)),
                    F.encode(F.lit("0" + END), "UTF-8"))


def lines(*fields: tuple[str, Column]) -> Column:
    """Header lines for the fields that have a value."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one WARC record per page into compressed archives under ``path``, a folder that must be new.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id becomes a
    response and the others revisit it. Blocks over ``segment_bytes`` go on in continuation records.
    Null payloads count as empty; null urls leave out the target. Rows that repeat an id and a
    payload give equal records. Each record ends with two line breaks, which is the archive's own
    separator, so Spark's text writer makes the files.
    """
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", sha1_base32(F.col("payload")))
    first = source.where(F.length("payload") >= least_bytes).groupBy(F.col("digest").alias("known")).agg(F.min("id").alias("first"))
    known = source.join(first, F.col("digest") == F.col("known"), "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.col("first").isNotNull() & F.col("id").isNull())
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), F.when(
        revisit, lines(("Content-Length", F.length("payload")))).otherwise(F.lit("Transfer-Encoding: chunked\r\n")), F.lit("\r\n"))
    block = F.concat(F.encode(head, "UTF-8"), F.when(revisit, F.encode(F.lit(""), "UTF-8")).otherwise(chunked(F.col("payload"))))
    records = known.select(
        name(F.col("id")).alias("name"), F.regexp_replace("url", "[\r\n]", "").alias("url"), "digest", revisit.alias("revisit"),
        F.when(revisit, name(F.col("first"))).alias("original"), block.alias("block")).select(
        "*", F.length("block").alias("total"), F.posexplode(pieces(F.col("block"), segment_bytes)).alias("at", "part"))
    segmented, start, last = F.col("total") > segment_bytes, F.col("at") == 0, (F.col("at") + 1) * segment_bytes >= F.col("total")
    kind = F.when(~start, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    header = F.concat(F.lit("WARC/1.1\r\n"), lines(
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.when(start, F.col("name")).otherwise(F.concat(F.expr("left(name, length(name) - 1)"), F.lit(":"), F.col("at") + 1, F.lit(">")))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(start, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Refers-To", F.when(start, F.col("original"))),
        ("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Segment-Number", F.when(segmented, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(~start, F.col("name"))),
        ("WARC-Segment-Total-Length", F.when(segmented & last, F.col("total"))),
        ("Content-Type", F.when(start, F.lit("application/http; msgtype=response"))),
        ("Content-Length", F.length("part"))), F.lit("\r\n"))
    records.select(F.concat(F.encode(header, "UTF-8"), F.col("part")).cast("string").alias("value")).write.option(
        "lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def records_in(data: bytes) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields, names in lower case, and block of each record of an archive."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = {k.lower(): v for k, v in HEADER.findall(data, data.index(b"\n", at) + 1, end + 1)}
        size = int(fields[b"content-length"])
        if end + 4 + size > len(data):
            raise ValueError(f"a record ends {end + 4 + size - len(data)} bytes after its archive")
        yield fields, data[end + 4 : end + 4 + size]
        at = data.find(b"WARC/", end + 4 + size)


def http_payload(block: bytes) -> tuple[bytes, int | None]:
    """The body of an HTTP message without its transfer framing, and the length that its header states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in HEADER.findall(head + b"\r\n")}
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        parts, at = [], 0
        while size := int(body[at : (line := body.index(b"\r\n", at))].split(b";")[0], 16):
            parts.append(body[line + 2 : line + 2 + size])
            at = line + 4 + size
        body = b"".join(parts)
    return body, int(fields[b"content-length"]) if b"content-length" in fields else None


def text_of(fields: dict[bytes, bytes], name: bytes) -> str | None:
    value = fields.get(name)
    return None if value is None else value.decode("utf-8", "replace")


def parse(batches: Iterator[pa.RecordBatch], segments: bool) -> Iterator[pa.RecordBatch]:
    """Either the whole records of each archive, with their payload, or the segments of the others."""
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t])
                        for n, t in (field.split() for field in RECORD.split(", "))])
    for batch in batches:
        for data in batch.column(0).to_pylist():
            rows, held = [], 0
            for fields, block in records_in(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                number = fields.get(b"warc-segment-number")
                kind = text_of(fields, b"warc-type")
                if (number is not None) != segments or kind not in ("response", "revisit", "continuation"):
                    continue
                record = text_of(fields, b"warc-record-id")
                body, stated = (block, None) if segments else http_payload(block)
                rows.append((record, kind, text_of(fields, b"warc-target-uri"), text_of(fields, b"warc-refers-to"),
                             (text_of(fields, b"warc-payload-digest") or "").removeprefix("sha1:") or None,
                             stated if kind == "revisit" else None if segments else len(body), int(number) if number else None,
                             text_of(fields, b"warc-segment-origin-id") or record,
                             int(fields.get(b"warc-segment-total-length", 0)) or None, None if kind == "revisit" else body))
                held += len(block)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


@pandas_udf(BinaryType())
def joined_payload(parts: pd.Series, totals: pd.Series) -> pd.Series:
    """The payload of segments in order, once their total length is verified."""
    payloads = []
    for segments, total in zip(parts, totals):
        block = b"".join(part["body"] for part in segments)
        if [part["segment"] for part in segments] != list(range(1, len(segments) + 1)) or len(block) != total:
            raise ValueError(f"segments of {len(block)} bytes do not make up a record of {total}")
        payloads.append(http_payload(block)[0])
    return pd.Series(payloads, dtype=object)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses and revisits of all archives in ``path``, plain or compressed.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest`` (base 32
    SHA-1 as stated), ``payload_bytes`` and ``payload``, without transfer framing; a revisit has no
    payload of its own. Segments are grouped by the record that they continue, ordered by number
    and checked against the stated total length; a gap or a wrong length fails the read. Records
    written twice come back twice. An archive is read by one task.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    whole = files.mapInArrow(lambda batches: parse(batches, False), RECORD)
    segments = files.mapInArrow(lambda batches: parse(batches, True), RECORD)
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    rebuilt = (segments.groupBy("origin").agg(
        first("record_type"), first("target_uri"), first("refers_to"), first("payload_digest"), F.max("total_bytes").alias("total"),
        F.count(F.when(F.col("segment") == 1, 1)).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.struct("segment", "body"))).alias("parts"))
        .withColumn("payload", joined_payload("parts", "total"))
        .select("*", F.explode(F.expr("sequence(1, copies)")).alias("copy")))
    return whole.select("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes",
                        F.col("body").alias("payload")).union(rebuilt.select(
        F.col("origin").alias("record_id"), "record_type", "target_uri", "refers_to", "payload_digest",
        F.length("payload").cast("long"), "payload"))


def page_of(record: Column) -> Column:
    """The page id in the name of a record that ``write_archives`` made."""
    return F.regexp_extract(record, "^<urn:page:(-?[0-9]*):", 1).try_cast("long")
