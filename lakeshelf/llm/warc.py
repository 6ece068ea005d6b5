"""Web archives (WARC 1.1): pages written as records, and archives read back, also where records come in segments.

A page becomes a ``response`` record that holds the HTTP response with its body in chunks. Pages with equal bodies share
one response; the others become short ``revisit`` records. A record longer than a segment goes on in ``continuation``
records, so no record, and no file of a fixed number of records, grows with the longest page.

The reader takes whole records as they are. Only segments are shuffled: they are grouped by the identifier of the record
that they continue, put in order by their number, and joined if their length adds up to the one declared.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.text import small_batches
from lakeshelf.session import materialize

SEGMENT_BYTES = 1 << 14
CHUNK_BYTES = 1 << 13
RECORDS_PER_FILE = 8192
LEAST_SHARED_BYTES = 100
END = b"\r\n\r\n"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, payload_bytes long, "
          "payload_digest string, complete boolean")
SEGMENT = "record_id string, number int, total long, head binary, block binary"


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """The identifier of a page's record; it can be told from the page alone, so that other records can refer to it."""
    return f"urn:x-page:{'' if page_id is None else page_id}:{hashlib.sha256(f'{url} {digest}'.encode()).hexdigest()[:32]}"


def _head(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + END


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0" + END


def _records(page_id: int | None, url: str | None, payload: bytes, digest: str, first: dict | None, date: str) -> Iterator[bytes]:
    """The records of one page, without the empty lines that end each of them."""
    own_id = record_id(page_id, url, digest)
    uri = None if url is None else quote(url, safe="".join(map(chr, range(33, 127))))
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{own_id}>", **common, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<{record_id(first['page_id'], first['url'], digest)}>"}
        block = http + b"Content-Length: %d" % len(payload) + END
    else:
        block = http + b"Transfer-Encoding: chunked" + END + _chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{own_id}:{number}>", **common, "WARC-Segment-Origin-ID": f"<{own_id}>"}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
        if number == len(parts) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _head(fields | {"Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, *, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files into a new folder; ``date`` is when they were fetched.

    Of pages with equal bodies of at least 100 bytes, the one with the smallest identifier holds the body and the others
    refer to it. A null body is empty. Pages without an identifier hold a body only if no other page with it has one, and
    rows that repeat the smallest identifier hold it once each. An empty table gives a folder without records; further
    columns are ignored. Characters that no URI may hold are written percent-encoded.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", "url", "digest")
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url")).alias("first")
    groups = shared.groupBy("digest").agg(first, F.count("*").alias("n")).where("n > 1").select("digest", "first.page_id", "first.url")
    revisits = materialize(shared.alias("s").join(groups.alias("g"), "digest").where("not s.page_id <=> g.page_id")
                           .select("digest", F.col("s.page_id").alias("of"), F.struct("g.page_id", "g.url").alias("first")).distinct(), "revisits")
    known = rows.alias("r").join(revisits.alias("v"), F.expr("r.digest = v.digest and r.page_id <=> v.of"), "left").select("r.*", "first")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches([batch], "html"):
                found = [record for row in part.to_pylist() for record in _records(
                    row["page_id"], row["url"], row["html"], row["digest"], row["first"], date)]
                yield pa.record_batch([pa.array(found, pa.binary())], ["record"])

    (known.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _split(archive: bytes) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Head, header fields and block of every record; a record that is cut off ends with the archive."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = archive.find(b"WARC/")
    while 0 <= at < len(archive):
        end = archive.find(END, at)
        if end < 0:
            return
        fields = _fields(archive[at:end])
        start = end + len(END)
        stop = start + int(fields.get("content-length", 0))
        yield archive[at:end], fields, archive[start:stop]
        at = archive.find(b"WARC/", stop)


def dechunk(body: bytes) -> bytes | None:
    """The data of a body in chunked transfer framing, or None if its last chunk is missing."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0 and (size := re.match(rb"\s*([0-9A-Fa-f]+)", body[at:line])):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + length])
        at = line + 2 + length + 2
    return None


def _bare(identifier: str | None) -> str | None:
    return identifier and identifier.strip("<>")


def _record(fields: dict[str, str], block: bytes | None) -> tuple:
    """A result row from a record's header fields and its whole block, None if parts of it are missing."""
    kind, digest, payload, length = fields.get("warc-type"), fields.get("warc-payload-digest"), block, None
    if block is not None and fields.get("content-type", "").replace(" ", "").startswith("application/http"):
        head, _, payload = block.partition(END)
        http = _fields(head)
        if http.get("transfer-encoding", "").lower() == "chunked":
            payload = dechunk(payload)
        if kind == "revisit":
            payload, length = None, int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    found = None if payload is None else hashlib.sha256(payload).hexdigest()
    declared = digest.partition(":")[2].lower() if digest and digest.lower().startswith("sha256:") else None
    complete = block is not None if kind == "revisit" else found is not None and declared in (None, found)
    return (_bare(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"), _bare(fields.get("warc-refers-to")),
            payload, len(payload) if payload is not None else length, declared or found, complete)


def _batches(rows: Iterator[tuple], schema: pa.Schema, sizes: tuple[int, ...], limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows in batches whose large columns, given by their index, hold about ``limit`` bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(row[i] or b"") for i in sizes) + 200
        if size >= limit:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


_TYPES = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, plain or gzipped, with ``continuation`` records joined to their origin.

    Columns: ``record_id, record_type, target_uri, refers_to, payload, payload_bytes, payload_digest, complete``. The
    payload is the HTTP body without transfer framing, or the whole block of other records. A ``revisit`` has no payload of
    its own, but the length and digest of the one it refers to. ``complete`` is false, and the payload null or as found,
    where segments are missing, lengths don't add up or the digest differs. A folder without records gives an empty
    result. A task holds one archive at a time.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    record_schema, segment_schema = _schema(RECORD), _schema(SEGMENT)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
        for batch in batches:
            for value in batch.column(0):
                yield from _split(value.as_py())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_record(fields, block if len(block) == int(fields.get("content-length", 0)) else None)
                for _, fields, block in contents(batches) if "warc-segment-number" not in fields)
        yield from _batches(rows, record_schema, (4,))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((_bare(fields.get("warc-segment-origin-id", fields.get("warc-record-id"))), int(fields["warc-segment-number"]),
                 int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                 head if fields["warc-segment-number"] == "1" else None, block)
                for head, fields, block in contents(batches) if "warc-segment-number" in fields)
        yield from _batches(rows, segment_schema, (4,))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for batch in batches for i in range(len(batch)) for row in _join_segments(batch.slice(i, 1).to_pylist()[0]["parts"])),
                            record_schema, (4,))

    part = F.struct("number", "total", "head", "block")
    grouped = archives.mapInArrow(segments, SEGMENT).groupBy("record_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return archives.mapInArrow(whole, RECORD).unionByName(grouped.select("parts").mapInArrow(join, RECORD))


def _join_segments(parts: list[dict]) -> Iterator[tuple]:
    """The record made of these segments, once for each copy of its first segment: equal rows have equal identifiers."""
    heads = [part["head"] for part in parts if part["number"] == 1]
    blocks = {part["number"]: part["block"] for part in parts}
    total = next((part["total"] for part in parts if part["total"] is not None), None)
    block = b"".join(blocks.values())
    for head in heads:
        yield _record(_fields(head), block if len(block) == total and len(blocks) == max(blocks) else None)
