"""Write web pages as WARC archives, and read archives back into whole payloads.

Writing: pages with equal payloads of at least ``REVISIT_BYTES`` are stored once,
under the smallest page id; the others become ``revisit`` records that refer to
it.  Responses carry their payload in chunked transfer framing.  A record longer
than ``segment_bytes`` is split: its first segment keeps the record type, the rest
are ``continuation`` records that name it as their origin.

Reading: segments are grouped by origin, ordered by number and joined; a missing
segment or a length that differs from the stated total is an error in the row, not
of the job.  Then the transfer framing is taken off.

Archives are plain WARC 1.1 compressed as a whole file, written and read by Spark,
so they can lie wherever Spark can write.  A null payload is empty; a null url is
left out of the record, and a page without an id gets a random record id.  Page ids
should be unique: of several rows with one id and equal payloads each gets a record.

Archives from elsewhere can be read too: their records have a ``record_id`` but no
``page_id``.  Records about requests, the crawl or the archive itself are passed over.
"""

from __future__ import annotations

import gzip
import io
import json
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
#: Records per archive file; with ``SEGMENT_BYTES`` this bounds what a reader holds.
FILE_RECORDS = 10_000

_CRLF = b"\r\n"
_ID = "urn:page:"
#: Types of records that hold a page; "continuation" records are parts of them.
PAGE_TYPES = {"response", "revisit", "resource", "conversion", "continuation"}
SEGMENT = "origin string, number int, total bigint, block binary, fields string"
PAYLOAD = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
           "url string, payload binary, error string, record_id string")

_SEGMENT_ARROW = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                            ("block", pa.binary()), ("fields", pa.string())])
_PAYLOAD_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload", pa.binary()), ("error", pa.string()), ("record_id", pa.string())])


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in the chunked transfer framing of HTTP/1.1."""
    parts = [b"%x\r\n%s\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """What chunked framing holds; chunk extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(_CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) < size or body[end + 2 + size:end + 4 + size] != _CRLF:
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def _record(block: bytes, **fields) -> bytes:
    """A record without the two line ends that close it."""
    lines = [b"WARC/1.1", *(f"{k.replace('_', '-')}: {v}".encode() for k, v in fields.items() if v is not None),
             b"Content-Length: %d" % len(block)]
    return _CRLF.join(lines) + _CRLF * 2 + block


def records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, digest: str,
            segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    name = f"urn:uuid:{uuid4()}" if page_id is None else f"{_ID}{page_id}"
    common = {"WARC_Target_URI": None if url is None else re.sub(r"[\r\n]", "", url),
              "WARC_Payload_Digest": f"sha256:{digest}", "Content_Type": "application/http;msgtype=response"}
    if refers_to is not None:
        head = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        yield _record(head, WARC_Type="revisit", WARC_Record_ID=f"<{name}>", WARC_Refers_To=f"<{_ID}{refers_to}>", **common)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _record(block, WARC_Type="response", WARC_Record_ID=f"<{name}>", **common)
        return
    yield _record(parts[0], WARC_Type="response", WARC_Record_ID=f"<{name}>", WARC_Segment_Number=1, **common)
    for number, part in enumerate(parts[1:], 2):
        yield _record(part, WARC_Type="continuation", WARC_Record_ID=f"<{name}:{number}>",
                      WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=number,
                      WARC_Segment_Total_Length=len(block) if number == len(parts) else None)


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives below ``path``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    long = F.octet_length("html") >= REVISIT_BYTES
    first = (rows.filter(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select(F.col("digest").alias("same"), "first"))
    # Short payloads meet nothing, so they are spread by id instead of meeting in one task.
    rows = (rows.withColumn("same", F.when(long, F.col("digest")).otherwise(F.col("page_id").cast("string")))
            .join(first, "same", "left")
            .select("page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                found = [r for row in batch.slice(i, 256).to_pylist() for r in records(
                    row["page_id"], row["url"], row["html"].encode(), row["refers_to"], row["digest"], segment_bytes)]
                yield pa.RecordBatch.from_pydict({"record": pa.array(found, pa.binary())})

    (rows.mapInArrow(build, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).option("compression", "gzip").text(path))


def parse(content: bytes) -> Iterator[dict]:
    """Header fields (lower-case names) and ``block`` of each record of one archive, unzipped as it is read."""
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():  # the version
            fields = {}
            while (line := archive.readline().strip()):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields | {"block": archive.read(int(fields["content-length"]))}
            archive.read(4)


def _payload(fields: dict, error: str | None = None) -> dict:
    """One row of ``PAYLOAD`` from a whole record."""
    kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha256:")
    head, _, body = fields["block"].partition(_CRLF * 2)
    size, payload = None, None
    if kind == "revisit":
        told = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
        size = int(told[1]) if told else None
    elif not error:
        try:
            if kind != "response":
                payload = fields["block"]  # no HTTP head
            else:
                payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body
        except ValueError as e:
            error = str(e)
        else:
            size, found = len(payload), sha256(payload).hexdigest()
            # Digests of another kind (sha1:...) are not checked.
            error = None if ":" in stated or stated in ("", found) else "the payload has another digest"
            stated = found
    return {"page_id": _page(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": stated, "record_type": kind,
            "refers_to": _page(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"), "payload": payload,
            "error": error, "record_id": fields["warc-record-id"].strip("<>")}


def _page(name: str | None) -> int | None:
    """The page that a record id of ours names."""
    found = re.fullmatch(rf"<?{_ID}(-?\d+)>?", name or "")
    return int(found[1]) if found else None


def join_segments(segments: Iterable[dict]) -> Iterator[dict]:
    """Whole records from segments that come ordered by origin and number."""
    for _, group in groupby(segments, key=lambda x: x["origin"]):
        fields, blocks, total, number = {}, [], None, 0
        for number, segment in enumerate(group, 1):
            fields = fields or json.loads(segment["fields"])
            if segment["number"] != number:
                break
            blocks.append(segment["block"])
            total = segment["total"]
        fields["block"] = b"".join(blocks)
        complete = len(blocks) == number and total == len(fields["block"])
        yield _payload(fields, None if complete else "a segment is missing or its length is wrong")


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row of ``PAYLOAD`` per page in the archives below ``path``; segments are put together."""
    files = spark.read.format("binaryFile").load(path).select("content")

    def rows_of(found: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for some in iter(lambda: list(islice(found, 256)), []):
            yield pa.RecordBatch.from_pylist(some, schema=schema)

    def dressed(found: Iterable[dict]) -> Iterator[pa.RecordBatch]:
        return rows_of((x if with_payload else x | {"payload": None} for x in found), _PAYLOAD_ARROW)

    def records_of(batches) -> Iterator[dict]:
        return (r for batch in batches for content in batch.column("content") for r in parse(content.as_py())
                if r.get("warc-type") in PAGE_TYPES)

    def whole(batches):
        return dressed(_payload(r) for r in records_of(batches) if "warc-segment-number" not in r)

    def segments(batches):
        found = ({"origin": r.get("warc-segment-origin-id", r["warc-record-id"]), "number": int(r["warc-segment-number"]),
                  "total": int(r["warc-segment-total-length"]) if "warc-segment-total-length" in r else None,
                  "block": r.pop("block"), "fields": json.dumps(r)}
                 for r in records_of(batches) if "warc-segment-number" in r)
        return rows_of(found, _SEGMENT_ARROW)

    def joined(batches):
        return dressed(join_segments(row for batch in batches for row in batch.to_pylist()))

    parts = files.mapInArrow(segments, SEGMENT).repartition("origin").sortWithinPartitions("origin", "number")
    return files.mapInArrow(whole, PAYLOAD).unionByName(parts.mapInArrow(joined, PAYLOAD))
