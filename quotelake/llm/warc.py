"""Web archives: writing pages as WARC records, and reading archives back with segments reassembled.

Writing. A page becomes a ``response`` record that holds an HTTP message with a chunked body. Pages with
equal payloads are stored once: the page with the smallest id is the response, the others are ``revisit``
records that refer to it. A record longer than ``SEGMENT_BYTES`` is cut into segments, the later ones as
``continuation`` records.

Reading. Archives of version 1.0 and 1.1 are read with Spark's text reader, split wherever ``WARC/1.`` stands, so
any store and compression that Spark reads will do and a file is never held in memory. The stated length of a
record tells where it ends; pieces that a payload was split into are joined again. Continuation records
are grouped by the identifier of their origin, ordered by segment number and checked against the stated
total length; then the chunked transfer framing is decoded. Only records in segments are shuffled.

The opening line cannot occur inside a record written here: a payload that holds it is cut into two
chunks there. A record is marked as not ``complete`` if its file ends before it does. That can also
happen to an archive without compression, which Spark may cut between two tasks, where a payload holds ``WARC/1.`` at the cut.

Defined cases: a null payload is empty, a null url is left out of the record; rows that repeat a page_id and
payload are one page; a null page_id is never referred to unless all its copies lack one; an empty
table gives an archive without records. Payloads of any length and any bytes come back unchanged.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.columns import LONG, TEXT, text_function
from quotelake.llm.staging import prepare_text, staged
from quotelake.session import new_work_dir
from quotelake.tables import table_path

OPENING = "WARC/1.1"
SPLIT_AT = "WARC/1."
"""How the opening line of a record begins in all versions that can be read."""
VERSIONS = (b"0", b"1")
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
MIN_REVISIT_BYTES = 0
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
BINARY = pa.large_binary()


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(texts: pa.Array) -> dict[str, object]:
    payloads = [(x or "").encode() for x in texts.to_pylist()]
    return {"payload_bytes": [len(x) for x in payloads], "payload_digest": [sha1_base32(x) for x in payloads]}


payload_digest = text_function(_digests, payload_bytes=LONG, payload_digest=TEXT)


def chunked(payload: bytes) -> bytes:
    """Chunked transfer framing; no chunk holds the line that opens a record."""
    cuts = {*range(0, len(payload), CHUNK_BYTES), len(payload)}
    cuts |= {m.start() + 4 for m in re.finditer(OPENING.encode(), payload)}
    edges = sorted(cuts)
    parts = [b"%x\r\n%b\r\n" % (b - a, payload[a:b]) for a, b in zip(edges, edges[1:])]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(kind: str, name: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, **fields, "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return f"{OPENING}\r\n{head}\r\n".encode() + block + b"\r\n"


def page_records(page_id: int | None, url: str | None, html: str | None, digest: str, first_id: int | None, date: str) -> Iterator[bytes]:
    """The records of one page, each without its last line end; ``first_id`` names an earlier copy."""
    name = lambda i: f"<urn:page:{'' if i is None else i}:{digest}>"
    fields = {"WARC-Date": date, "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", "_", url).replace(OPENING, "WARC_1.1"),
              "WARC-Payload-Digest": f"sha1:{digest}"}
    if first_id is not None:
        yield _record("revisit", name(page_id), {
            **fields, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": name(first_id)}, b"")
        return
    fields["Content-Type"] = "application/http;msgtype=response"
    block = HTTP_HEAD + chunked((html or "").encode())
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", name(page_id), fields, block)
        return
    for n, start in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        last = len(block) if start + SEGMENT_BYTES >= len(block) else None
        segment = {"WARC-Segment-Number": n, "WARC-Segment-Total-Length": last}
        part = block[start : start + SEGMENT_BYTES]
        if n == 1:
            yield _record("response", name(page_id), {**fields, **segment}, part)
        else:
            yield _record("continuation", name(page_id)[:-1] + f":{n}>", {
                "WARC-Date": date, "WARC-Segment-Origin-ID": name(page_id), **segment}, part)


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files to the new folder ``path``."""
    prepare_text(pages.sparkSession)
    seen = staged(pages.select("page_id", payload_digest("html").alias("d")).select("page_id", "d.*").distinct(), "payloads")
    firsts = seen.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"))
    known = (seen.join(firsts, "payload_digest", "left")
             .select(F.col("page_id").alias("known_id"), "payload_digest",
                     F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                page_id, url, html, digest, first = (c[row].as_py() for c in batch.columns)
                found = list(page_records(page_id, url, html, digest, first, date))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    (pages.select("page_id", "url", "html", payload_digest("html").payload_digest.alias("digest"))
     .join(known, F.col("page_id").eqNullSafe(F.col("known_id")) & (F.col("digest") == F.col("payload_digest")))
     .select("page_id", "url", "html", "digest", "first_id").mapInArrow(records, "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


RECORD = pa.schema([
    ("record_type", TEXT), ("record_id", TEXT), ("target_uri", TEXT), ("payload_digest", TEXT), ("refers_to", TEXT), ("origin_id", TEXT),
    ("segment", LONG), ("total_length", LONG), ("complete", pa.bool_()), ("block", pa.binary())])
HEADERS = ("warc-type", "warc-record-id", "warc-target-uri", "warc-payload-digest", "warc-refers-to", "warc-segment-origin-id",
           "warc-segment-number", "warc-segment-total-length")


def _parse_head(piece: bytes) -> dict[str, str] | None:
    """Header fields of a record from what follows SPLIT_AT; None if no record begins here."""
    version, _, head = piece.partition(b"\r\n")
    if version not in VERSIONS:
        return None
    lines = head.partition(b"\r\n\r\n")[0].decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isdigit() else None


def _records_of(pieces: Iterator[tuple[int, bytes]]) -> Iterator[dict[str, object]]:
    """Records from the pieces of archives, each with a number for its file, in file order."""
    fields, parts, missing, of_file, open_head = None, [], 0, None, b""

    def record() -> dict[str, object]:
        block, length = b"".join(parts), _number(fields.get("content-length")) or 0
        values = [fields.get(name) for name in HEADERS]
        values[6:] = map(_number, values[6:])
        return dict(zip(RECORD.names, [*values, len(block) >= length, block[:length]]))

    for file, piece in pieces:
        if fields is not None and missing > 0 and file == of_file:
            # the record is longer than what was read of it, so its payload holds the text that archives are split at
            parts += [SPLIT_AT.encode(), piece]
            missing -= len(SPLIT_AT) + len(piece)
            continue
        piece = open_head + piece if file == of_file else piece
        head, open_head = _parse_head(piece), b""
        if head is None:
            continue
        if b"\r\n\r\n" not in piece:  # a header field holds the text that archives are split at
            open_head = piece + SPLIT_AT.encode()
        if fields is not None:
            yield record()
            fields = None
        of_file = file
        if open_head:
            continue
        fields, parts = head, [piece.partition(b"\r\n\r\n")[2]]
        missing = (_number(head.get("content-length")) or 0) - len(parts[0])
    if fields is not None:
        yield record()


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = ((file, piece) for batch in batches for file, piece in zip(*(c.to_pylist() for c in batch.columns)))
    for rows in batched(_records_of(pieces), RECORDS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(list(rows), RECORD)


RECORDS_AT_ONCE = 100


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, one row each, segments still apart."""
    prepare_text(spark)
    pieces = spark.read.option("lineSep", SPLIT_AT).text(path)
    return pieces.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary")).mapInArrow(
        _parse_records, from_arrow_schema(RECORD))


MESSAGE = pa.schema([("payload", pa.binary()), ("payload_bytes", LONG), ("payload_digest", TEXT)])


def message_payload(segments: list[bytes]) -> bytes:
    """The payload of an HTTP message that is given in parts."""
    head, _, body = b"".join(segments).partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:\s*chunked", head) else body


def _decoder(*names: str):
    """A column function of the segments of a message (null: null) that returns these fields of MESSAGE."""
    fields = pa.schema([MESSAGE.field(name) for name in names])

    def decode(messages: pa.Array) -> pa.Array:
        rows = []
        for segments in messages.to_pylist():
            payload = None if segments is None else message_payload(segments)
            row = payload if payload is None else {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1_base32(payload)}
            rows.append(row and {name: row[name] for name in names})
        return pa.array(rows, pa.struct(list(fields)))

    decode.__annotations__ = {"messages": pa.Array, "return": pa.Array}
    return F.arrow_udf(decode, from_arrow_schema(fields)).asNondeterministic()


decode_message = _decoder(*MESSAGE.names)
measure_message = _decoder("payload_bytes", "payload_digest")


def reassemble(records: DataFrame) -> DataFrame:
    """One row per response: record_id, complete, and blocks (its segments in order).

    ``complete`` is false when a segment is missing or the total length differs from the stated one.
    """
    whole = records.filter("record_type = 'response' and segment is null").select("record_id", "complete", F.array("block").alias("blocks"))
    parts = (records.filter("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
             .agg(F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"),
                  F.max("total_length").alias("total_length"), F.min("complete").alias("complete")))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, x: n + F.length(x.block))
    ordered = (F.size("parts") == F.col("parts")[F.size("parts") - 1].segment) & (F.col("parts")[0].segment == 1)
    return whole.union(parts.select(
        "record_id", (F.col("complete") & ordered & F.coalesce(length == F.col("total_length"), F.lit(False))).alias("complete"),
        F.col("parts.block").alias("blocks")))


def read_responses(records: DataFrame) -> DataFrame:
    """Decoded payloads of all complete responses: record_id, payload, payload_bytes, payload_digest."""
    return (reassemble(records).filter("complete").select("record_id", decode_message("blocks").alias("m")).select("record_id", "m.*"))


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record holds."""
    prepare_text(spark)
    path = new_work_dir(spark, "archive")
    write_archive(spark.read.parquet(table_path(tables_dir, "pages")), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d*):", 1).try_cast("long")
    single = F.col("complete") & (F.col("record_type") == "response") & F.col("segment").isNull()
    # archives are parsed once: of records that are whole only the measures are kept, of others the segments
    parsed = staged(read_records(spark, path).withColumn("m", measure_message(F.when(single, F.array("block")))).withColumn(
        "block", F.when(F.col("segment").isNotNull(), F.col("block"))), "archive-records")
    joined = reassemble(parsed.filter("segment is not null")).filter("complete").select("record_id", measure_message("blocks").alias("m"))
    responses = staged(parsed.filter("m is not null").select("record_id", "m").union(joined).select("record_id", "m.*").distinct(), "responses")
    revisits = parsed.filter("record_type = 'revisit'").select(F.col("record_id").alias("revisit_id"), "refers_to").distinct()
    return (responses.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
                             F.lit(None).cast("long").alias("refers_to"))
            .union(revisits.join(responses, F.col("refers_to") == F.col("record_id")).select(
                page("revisit_id"), "payload_bytes", "payload_digest", F.lit("revisit"), page("refers_to"))))
