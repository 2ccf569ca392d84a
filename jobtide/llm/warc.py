"""Web archives (WARC 1.1) written from page tables, and payloads put together again from their records.

Writing: every row gets a record of its own, rows that repeat an id or have none too, and
the record's ``Page-ID`` header holds the id. Equal payloads are stored once, in the
``response`` record of the page with the largest id; the others are ``revisit`` records that
refer to it. Payloads are framed as HTTP
responses with chunked transfer coding, and blocks longer than a limit are carried on in
``continuation`` records. Archives are gzip text files of Spark's own writer.

Reading: a task reads an archive record by record. The segments of a record are grouped
by the id of the first, put in order of their numbers, checked against the total length, and
the chunked framing is taken off. Segments that follow each other are joined where they are
read, so only record ids are shuffled. Blocks are shuffled, compressed, only if segments of a
record lie apart.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table, scratch_path

#: Bytes of a record's block from which it is carried on in another record.
SEGMENT_BYTES = 4096
_CHUNK_BYTES = 2048
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_MARK = "WARC/1."
#: Records that a task hands over at once.
_RECORDS_AT_ONCE = 500
_SEGMENT = pa.schema(
    {
        "origin_id": pa.string(),
        "page_id": pa.string(),
        "type": pa.string(),
        "refers_to": pa.string(),
        "digest": pa.string(),
        "segment": pa.int32(),
        "total": pa.int64(),
        "whole": pa.bool_(),
        "size": pa.int64(),
        "block": pa.binary(),
    }
)
_RECORD = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.string(),
        "type": pa.string(),
        "refers_to": pa.string(),
        "digest": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "complete": pa.bool_(),
    }
)


def _base32(hexadecimal):
    """Bare upper-case base 32 of a SHA-1 given in hexadecimal: ten digits make eight."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + _CHUNK_BYTES] for i in range(0, len(payload), _CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes | None:
    """A body without its chunked framing; null if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _written(segment_bytes: int):
    def record(headers: list[tuple[str, object]], block: bytes) -> bytes:
        lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", len(block))] if v is not None)
        return f"WARC/1.1\r\n{lines}\r\n".encode() + block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, _RECORDS_AT_ONCE) for b in batches for k in range(0, b.num_rows, _RECORDS_AT_ONCE)):
            out = []
            for row in batch.to_pylist():
                revisit = row["refers_to"] is not None
                block = _HTTP if revisit else _HTTP + _chunked(row["payload"] or b"")
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                name = f"<{row['record_id']}>"
                uri, page_id = ((row[c] or "").replace("\r", "%0D").replace("\n", "%0A") or None for c in ("uri", "page_id"))
                for k, part in enumerate(parts, 1):
                    last = k == len(parts)
                    headers = [
                        ("WARC-Type", "revisit" if revisit else "response" if k == 1 else "continuation"),
                        ("WARC-Record-ID", name if k == 1 else f"<{row['record_id']}:{k}>"),
                        ("Page-ID", page_id),
                        ("WARC-Target-URI", uri),
                        ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
                        ("WARC-Refers-To", f"<{row['refers_to']}>" if revisit else None),
                        ("WARC-Segment-Number", k if len(parts) > 1 else None),
                        ("WARC-Segment-Origin-ID", name if k > 1 else None),
                        ("WARC-Segment-Total-Length", len(block) if last and k > 1 else None),
                    ]
                    out.append(record(headers, part))
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    return run


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (id, uri, payload) as archives. A null payload is empty.

    The record id is ``urn:page:<id>`` for the first row of an id, and ``urn:row:<number>`` for
    further rows and rows without an id. ``pages`` is read more than once and must give its rows
    in the same partitions and order each time, as stored tables do.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.withColumn("row", F.monotonically_increasing_id())
    first = pages.where("id is not null").groupBy("id").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    hashed = pages.select("row", "id", _base32(F.sha1(payload)).alias("digest")).join(first, "row", "left")
    name = F.when(F.col("first"), F.concat(F.lit("urn:page:"), "id")).otherwise(F.concat(F.lit("urn:row:"), "row"))
    hashed = stored(hashed.select("row", "id", "digest", name.alias("record_id")), "digests")
    newest = hashed.groupBy("digest").agg(F.max(F.struct("id", "row", "record_id")).alias("kept"))
    refers_to = F.when(F.col("row") != F.col("kept.row"), F.col("kept.record_id"))
    roles = hashed.join(newest, "digest").select("row", "digest", "record_id", refers_to.alias("refers_to"))
    rows = pages.join(roles, "row").select(
        "record_id",
        F.col("id").cast("string").alias("page_id"),
        F.col("uri").cast("string").alias("uri"),
        F.when(F.col("refers_to").isNull(), payload).alias("payload"),
        "digest",
        "refers_to",
    )
    records = rows.mapInArrow(_written(segment_bytes), "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _segments(pieces: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Segments from the pieces between version marks; a mark inside a block is put back by the block's length."""
    file, head, block, length = None, None, b"", 0

    def row() -> dict:
        bare = lambda key: (head.get(key) or "").strip("<>") or None
        number = lambda key: int(head[key]) if key in head else None
        return {
            "origin_id": bare("warc-segment-origin-id") or bare("warc-record-id"),
            "page_id": head.get("page-id"),
            "type": head.get("warc-type"),
            "refers_to": bare("warc-refers-to"),
            "digest": (head.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
            "segment": number("warc-segment-number") or 1,
            "total": number("warc-segment-total-length"),
            "whole": len(block) >= length,
            "block": block[:length],
        }

    for batch in pieces:
        for name, value in zip(batch.column("file"), batch.column("value"), strict=True):
            name, value = name.as_py(), value.as_py()
            if name == file and head is not None and len(block) < length:
                block += _MARK.encode() + value
                continue
            if head is not None:
                yield row()
                head = None
            file = name
            top, gap, rest = value.partition(b"\r\n\r\n")
            if gap:
                lines = [x.partition(":") for x in top.decode("utf-8", "replace").split("\r\n")[1:]]
                head = {k.strip().lower(): v.strip() for k, _, v in lines}
                block, length = rest, int(head.get("content-length") or 0)
    if head is not None:
        yield row()


def _runs(pieces: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, Iterator[dict]]]:
    """Record ids with the segments that follow each other."""
    return groupby(_segments(pieces), key=lambda s: s["origin_id"])


def _record(record_id: str | None, segments: Iterable[dict]) -> dict:
    """The record that ``segments``, all of one id, make up."""
    segments = sorted(segments, key=lambda s: s["segment"])
    largest = lambda key, among: max((s[key] for s in among if s[key] is not None), default=None)
    first, total = [s for s in segments if s["segment"] == 1], largest("total", segments)
    block = b"".join(s["block"] for s in segments)
    whole = [s["segment"] for s in segments] == list(range(1, len(segments) + 1)) and all(s["whole"] for s in segments)
    whole = whole and (total == len(block) if len(segments) > 1 or total is not None else True)
    top, _, payload = block.partition(b"\r\n\r\n")
    if b"\r\ntransfer-encoding: chunked" in top.lower() and payload:
        payload = _unchunked(payload)
        whole = whole and payload is not None
    return {
        "record_id": record_id,
        "page_id": largest("page_id", segments),
        "type": largest("type", first),
        "refers_to": largest("refers_to", first),
        "digest": largest("digest", segments),
        "payload": payload,
        "payload_digest": None if payload is None else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "complete": whole,
    }


def _handed_over(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _RECORDS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _record_ids(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _handed_over(({"record_id": name} for name, _ in _runs(pieces)), pa.schema({"record_id": pa.string()}))


def _joined_in_place(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _handed_over((_record(name, segments) for name, segments in _runs(pieces)), _RECORD)


def _packed(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = lambda s: s | {"size": len(s["block"]), "block": pa.compress(s["block"], "zstd", asbytes=True)}
    return _handed_over(map(pack, _segments(pieces)), _SEGMENT)


def _joined_from_packed(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = lambda s: s | {"block": pa.decompress(s["block"], s["size"], "zstd", asbytes=True) if s["size"] else b""}
    rows = ((name.as_py(), segments.as_py()) for g in groups for name, segments in zip(g.column("origin_id"), g.column("segments"), strict=True))
    return _handed_over((_record(name, map(unpack, segments)) for name, segments in rows), _RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzip archives in ``path``, segments put together.

    Returns record_id, page_id, type, refers_to, digest (as stated), payload, payload_digest (as
    found; of nothing for a revisit) and complete. A record with a missing segment, a length
    that doesn't match or broken chunks is returned with ``complete`` false.

    The archives are read once at the call, to see whether an id comes up in more than one place.
    """
    pieces = spark.read.option("lineSep", _MARK).text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    record = from_arrow_schema(_RECORD)
    places = pieces.mapInArrow(_record_ids, "record_id string").groupBy("record_id").count()
    if places.where("count > 1").isEmpty():
        return pieces.mapInArrow(_joined_in_place, record)
    segments = pieces.mapInArrow(_packed, from_arrow_schema(_SEGMENT))
    groups = segments.groupBy("origin_id").agg(F.collect_list(F.struct(*_SEGMENT.names[1:])).alias("segments"))
    return groups.mapInArrow(_joined_from_packed, record)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``pages`` table written as archives and read back: size, digest and record type of each page's payload."""
    path = scratch_path(spark, "archives")
    pages = read_table(spark, base_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), path)
    records = read_archives(spark, path).select(
        "record_id",
        F.col("page_id").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("own_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("refers_to").alias("kept_record"),
        "complete",
    )
    records = stored(records, "records")  # read three times below, without the payloads
    # A revisit holds no payload: its size is that of the record it refers to.
    own = records.where("record_type <> 'revisit'").withColumn("payload_bytes", F.col("own_bytes")).withColumn("refers_to", F.lit(None).cast("long"))
    kept = own.select(F.col("record_id").alias("kept_record"), F.col("page_id").alias("refers_to"), "payload_bytes")
    again = records.where("record_type = 'revisit'").join(kept, "kept_record", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete"]
    return own.select(columns).union(again.select(columns))
