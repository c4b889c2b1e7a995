"""Write pages to web archives and read them back.

A payload that another page already has becomes a revisit record.  Long records
are cut into segments: continuation records that name their origin, their number
and, in the last one, the total length.  Reading groups the segments by origin,
orders them by number, checks the total length and undoes the chunked transfer
encoding of the stored response.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steeped.llm.arrow import map_slices
from steeped.session import materialize

CRLF = b"\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Bytes of one chunk of the transfer encoding.
CHUNK = 8192
#: Rows that a reading task hands on at once hold about so many bytes.
BATCH_BYTES = 8 << 20


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest of a binary column in upper-case base32, as archives write it."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{name}: {value}".encode() for name, value in headers if value is not None]
    return CRLF.join([b"WARC/1.1", *lines, b"Content-Length: %d" % len(block), b"", block])


def _chunked(payload: bytes) -> bytes:
    parts = []
    for at in range(0, len(payload), CHUNK):
        part = payload[at : at + CHUNK]
        parts += [b"%x" % len(part), CRLF, part, CRLF]
    return b"".join([*parts, b"0", CRLF, CRLF])


def unchunked(body: bytes) -> bytes:
    """Undo the chunked transfer encoding; chunk extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        end = body.index(CRLF, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _records(page: dict, segment: int) -> Iterator[bytes]:
    """The archive records of one page."""
    payload, uri = page["payload"], re.sub(r"[\r\n]+", " ", page["url"] or "about:blank")
    name = lambda page_id, row: f"<urn:page:{'' if page_id is None else page_id}:{row}>"
    own, known = name(page["page_id"], page["row"]), page["first"]
    digest = ("WARC-Payload-Digest", f"sha1:{page['digest']}")
    start = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if known is not None:
        headers = [("WARC-Type", "revisit"), ("WARC-Record-ID", own), ("WARC-Target-URI", uri), digest]
        headers.append(("WARC-Refers-To", name(known["page_id"], known["row"])))
        yield _record(headers, start + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = start + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload)
    pieces = [block[at : at + segment] for at in range(0, len(block), segment)]
    for number, piece in enumerate(pieces, 1):
        headers = [("WARC-Type", "response" if number == 1 else "continuation")]
        headers.append(("WARC-Record-ID", own if number == 1 else f"{own[:-1]}:{number}>"))
        headers += [("WARC-Target-URI", uri), digest]
        if len(pieces) > 1:
            headers.append(("WARC-Segment-Number", number))
            headers.append(("WARC-Segment-Origin-ID", own if number > 1 else None))
            headers.append(("WARC-Segment-Total-Length", len(block) if number == len(pieces) else None))
        yield _record(headers, piece)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, segment: int = 32768, rows_per_file: int = 20000) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the folder ``path``.

    Of rows with equal payloads of at least ``revisit_from`` bytes, those with the
    smallest ``page_id`` are responses and the others revisit them.  A null
    ``html`` is an empty payload.  Blocks over ``segment`` bytes are continued in
    further records.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    large = rows.where(F.octet_length("payload") >= revisit_from)
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "row"))
    known = materialize(
        large.groupBy("digest").agg(F.count("*").alias("n"), first.alias("first")).where("n > 1").select("digest", "first"),
        "payloads",
    )
    copies = materialize(large.select("digest", "page_id", "row").join(known, "digest"), "copies")
    revisits = copies.where(~F.col("page_id").eqNullSafe(F.col("first.page_id"))).select("row", F.struct("first.page_id", "first.row").alias("first"))

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            records = [record for page in part.to_pylist() for record in _records(page, segment)]
            return pa.record_batch({"value": pa.array(records, pa.binary())})

        return step

    records = map_slices(rows.join(revisits, "row", "left"), make, "value binary", column="payload")
    # Each record ends with two line ends, which is what separates the lines of this text file.
    writer = records.select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n")
    writer.option("maxRecordsPerFile", rows_per_file).text(path)


def _parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, content[start:at]
        at += 4


RECORD = (
    "record_id string, record_type string, url string, refers_to string, payload_digest string, number int,"
    " total bigint, block binary"
)


def _read_records(files: DataFrame, segmented: bool) -> DataFrame:
    """The records of archive files, either the whole ones or the segments; ``record_id`` is a segment's origin."""
    names = [column.split()[0] for column in RECORD.split(", ")]
    schema = pa.schema(
        [(name, {"number": pa.int32(), "total": pa.int64(), "block": pa.binary()}.get(name, pa.string())) for name in names]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for headers, block in _parsed(content.as_py()):
                    get = headers.get
                    if (get("warc-segment-number") is not None) != segmented or get("warc-type") == "warcinfo":
                        continue
                    values = (
                        get("warc-segment-origin-id") or get("warc-record-id"),
                        get("warc-type"),
                        get("warc-target-uri"),
                        get("warc-refers-to"),
                        (get("warc-payload-digest") or "").removeprefix("sha1:"),
                        int(get("warc-segment-number", 0)),
                        int(get("warc-segment-total-length", 0)),
                        block,
                    )
                    rows.append(dict(zip(names, values)))
                    size += len(block)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("content").mapInArrow(run, RECORD)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response and revisit record of the uncompressed archives in the folder ``path``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest``, ``payload`` (null for revisits) and ``payload_bytes`` (of
    the full payload, also for revisits).  A record whose segments are not all
    there, or do not add up to the stated length, is an error.
    """
    files = spark.read.format("binaryFile").load(path)
    one = lambda name: F.max(name).alias(name)
    segments = F.sort_array(F.collect_list(F.struct("number", "block")))
    parts = (
        _read_records(files, segmented=True)
        .withColumn("record_type", F.when(F.col("number") == 1, F.col("record_type")))
        .groupBy("record_id")
        .agg(*(one(c) for c in ("record_type", "url", "refers_to", "payload_digest", "total")), segments.alias("parts"))
    )
    blocks = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    complete = (F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))) & (F.octet_length("block") == F.col("total"))
    broken = F.raise_error(F.concat(F.lit("incomplete segments of "), "record_id"))
    joined = parts.withColumn("block", blocks).withColumn("block", F.when(complete, F.col("block")).otherwise(broken))
    fields = ["record_id", "record_type", "url", "refers_to", "payload_digest"]
    records = _read_records(files, segmented=False).select(*fields, "block").unionByName(joined.select(*fields, "block"))

    def make():
        def step(part: pa.RecordBatch) -> pa.RecordBatch:
            payloads, sizes = [], []
            for kind, block in zip(part.column("record_type").to_pylist(), part.column("block").to_pylist()):
                head, _, body = block.partition(b"\r\n\r\n")
                if re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
                    body = unchunked(body)
                stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                payloads.append(None if kind == "revisit" else body)
                sizes.append(int(stated[1]) if kind == "revisit" and stated else len(body))
            columns = {name: part.column(name) for name in fields}
            return pa.record_batch(columns | {"payload": pa.array(payloads, pa.binary()), "payload_bytes": pa.array(sizes, pa.int64())})

        return step

    schema = ", ".join(f"{name} string" for name in fields) + ", payload binary, payload_bytes bigint"
    return map_slices(records, make, schema, column="block")


def page_of(record: Column) -> Column:
    """The ``page_id`` in a record's name."""
    return F.regexp_extract(record, "<urn:page:(-?[0-9]+):", 1).try_cast("bigint")
