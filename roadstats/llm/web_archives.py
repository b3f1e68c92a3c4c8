"""Writing pages to WARC archives and reading archives back, damaged ones included.

Writing: one record per page. Of pages with equal content of at least ``MIN_REVISIT_BYTES``, the one with
the largest id is stored as a response, the others as revisits that refer to it.

Reading: a record counts only if its header is complete, its block has the announced length and digest and
its end is where it should be. Where a check fails, the reader looks for the next version line (or gzip
member) from which a whole record can be read, goes on from there, and reports the bytes in between as a
gap instead of giving up the rest of the archive.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import attach, read, stored
from roadstats.operators.lineage import require_checkpoint_dir

MIN_REVISIT_BYTES = 1000
#: Archives are read whole, so none may grow large: pages of up to so many bytes are stored so many to an archive.
RECORDS_PER_ARCHIVE = ((100_000, 5000), (10_000_000, 50), (1 << 31, 1))
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = re.compile(rb"\x1f\x8b\x08")
_READ = "archive string, start long, end long, problem string, record_type string, page_id string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary"
_BATCH_BYTES = 16_000_000
#: Bytes that are unpacked at a time.
_SLICE = 1 << 14


def _line(name: str, value: Column) -> Column:
    """A header line; none for a null value, and no line breaks inside."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def with_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, digest, refers_to): refers_to is set where another page holds the content."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    copies = rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    found = attach(rows, stored(copies.where("n > 1")), "digest", "n", ["page_id", "url"], "copy")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("copy.holder")), F.col("copy.holder"))
    return found.select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, captured: datetime | None = None) -> None:
    """Store ``pages`` (page_id, url, html) as WARC archives in the new folder ``path``."""
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    records = with_revisits(pages).withColumn("block", F.concat(http, F.when(is_revisit, "").otherwise(F.col("html"))))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_name(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Refers-To", F.when(is_revisit, _page_name(F.col("refers_to")))),
        _line("WARC-Profile", F.when(is_revisit, PROFILE)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(F.col("block").cast("binary")))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    # The writer ends every record with the line feed that completes its closing blank lines.
    whole = records.select(F.octet_length("html").alias("size"), F.concat(header, "block", F.lit("\r\n\r")).alias("value"))
    largest, above = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0, -1
    for most, per_archive in RECORDS_PER_ARCHIVE:
        if largest > above:
            some = whole.where((F.col("size") > above) & (F.col("size") <= most)).select("value")
            some.write.mode("error" if above < 0 else "append").option("lineSep", "\n").option("maxRecordsPerFile", per_archive).text(path)
        above = most


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _length(headers: dict[str, str], otherwise: int | None = None) -> int | None:
    """The announced length, ``otherwise`` if there is none, or None if it is not a number."""
    written = headers.get("content-length")
    if written is None:
        return otherwise
    return int(written) if re.fullmatch("[0-9]{1,18}", written) else None


def _runs_on(lines: bytes) -> bool:
    """Whether a header was cut off, so that the next record's header follows in the middle of a line."""
    names = [line.partition(b":")[:2] for line in lines.split(b"\r\n")[1:] if line[:1] not in b" \t"]
    once = [name.strip().lower() for name, _ in names if name.strip().lower() != b"warc-concurrent-to"]
    return any(not colon for _, colon in names) or len(set(once)) < len(once)


def _record(data: bytes, start: int) -> tuple[int, tuple] | str:
    """End and fields of the record at ``start``, or what is wrong with it."""
    if not _VERSION.match(data, start):
        return "no version line"
    header_end = data.find(b"\r\n\r\n", start)
    lines = data[start:header_end] if header_end >= 0 else b""
    fields = _headers(lines)
    length = _length(fields)
    if length is None or _runs_on(lines):
        return "incomplete header"
    block_start = header_end + 4
    block_end = block_start + length
    if data[block_end : block_end + 4] != b"\r\n\r\n":
        return "wrong length"
    block = data[block_start:block_end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and len(digest) == 45 and digest[5:].lower() != hashlib.sha1(block).hexdigest():
        return "wrong digest"
    kind, payload, size = fields.get("warc-type"), block, len(block)
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _length(_headers(http), len(payload)) if kind == "revisit" else len(payload)
        if size is None:
            return "unreadable length of the content"
    found = fields.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else hashlib.sha1(payload).hexdigest()
    name = lambda key: fields[key].strip("<>").removeprefix("urn:page:") if key in fields else None
    return block_end + 4, (kind, name("warc-record-id"), fields.get("warc-target-uri"), name("warc-refers-to"), size, found, payload)


def _plain_records(data: bytes) -> Iterator[tuple]:
    """As :func:`salvage`, for an archive that is not compressed."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        found = _record(data, at)
        if isinstance(found, str):
            if gap is None:
                gap, problem = at, found
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at, problem, None
            gap = None
        yield at, found[0], None, found[1]
        at = found[0]
    if gap is not None:
        yield gap, len(data), problem, None


def _unpacked(data: bytes, start: int) -> tuple[int | None, bytes]:
    """End of the gzip member at ``start``, None if it is damaged or cut off, and what could be unpacked of it."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not unpacker.eof:
            part = memoryview(data)[at : at + _SLICE]
            parts.append(unpacker.decompress(part))
            at += len(part)
    except zlib.error:
        return None, b"".join(parts)
    return at - len(unpacker.unused_data) if unpacker.eof else None, b"".join(parts)


def _packed_records(data: bytes) -> Iterator[tuple]:
    """As :func:`salvage`, for an archive of gzip members, each holding any number of records.

    Places are those of the whole member. From a damaged one, the records before the damage are read.
    """
    at = 0
    while at < len(data):
        end, content = _unpacked(data, at)
        whole = end is not None
        if not whole:
            following = _MEMBER.search(data, at + 1)
            end = following.start() if following else len(data)
        for _, _, problem, fields in _plain_records(content):
            if whole or not problem:
                yield at, end, problem, fields
        if not whole:
            yield at, end, "damaged or incomplete gzip member", None
        at = end


def salvage(data: bytes) -> Iterator[tuple]:
    """(start, end, problem, fields) of every record, and of every gap with its problem and no fields."""
    packed = data[:2] == b"\x1f\x8b" or (not _VERSION.search(data) and bool(_MEMBER.search(data)))
    return _packed_records(data) if packed else _plain_records(data)


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [column.split()[0] for column in _READ.split(", ")]
    for batch in batches:
        for path, data in zip(batch["path"], batch["content"]):
            rows, size = [], 0
            for start, end, problem, fields in salvage(data):
                rows.append((path, start, end, problem, *(fields or (None,) * 7)))
                size += end - start
                if size > _BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns, dtype=object)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns, dtype=object)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives in ``path``, and the gaps between them (rows with a ``problem``).

    Plain archives and archives of gzip members are told apart by their content. ``payload_bytes`` and
    ``payload_digest`` of a revisit are those of the content it refers to.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_read_batches, _READ)


def round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and return what reading them back gives.

    A null html is an empty page and a null url is left out. Rows that repeat the page with the largest
    id are responses like it. An empty table gives an empty result.
    """
    spark = pages.sparkSession
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    records = read_archives(spark, path).where("problem is null")
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long").alias(name)
    return records.select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the archives."""
    return round_trip(read(spark, folder, "pages"))
