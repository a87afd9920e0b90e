"""Web archives (WARC 1.1): writing pages as records and salvaging damaged archives.

Each record is a gzip member of its own, as archive tools expect. Executors build the members
and Spark's text writer stores them: every gzip member ends in a zero byte (the top byte of its
length), which serves as the line separator. So archives go to any storage Spark writes to and
are committed as a whole, and a lost executor leaves no broken file.

The reader checks every record. Where a check fails it looks for the next byte position that
starts a valid member or a version line, goes on from there, and reports the bytes in between as a
gap. A member may hold many records, as in archives compressed as a whole; the search for version
lines then goes on inside it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 1000

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("archive string, offset long, length long, inner_offset long, inner_length long, "
           "problem string, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary")


def _record_id(page_id: int | None) -> str:
    return f"urn:page:{'' if pd.isna(page_id) else int(page_id)}"


def record(kind: str, page_id: int | None, refers_to: int | None, url: str | None, digest: str,
           size: int, payload: bytes) -> bytes:
    """One record as a gzip member that ends in a zero byte."""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{_record_id(page_id)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "X-Payload-Length": str(size),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(payload)),
    }
    if kind == "revisit":
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{_record_id(refers_to)}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    member = zlib.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n",
                           level=6, wbits=31)
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 50_000) -> None:
    """Write one record per row of ``pages`` (columns page_id, url, html) to ``folder``.

    The payload is the html in UTF-8, and a null counts as empty. Of records with equal payloads
    of at least ``LEAST_SHARED`` bytes, the one with the largest page_id holds the payload and
    the others refer to it; a null page_id is the smallest. Rows that repeat a page_id with such
    a payload are all stored in full. Other columns are ignored. An empty table gives no records.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", body.alias("payload")).withColumn(
        "same", F.when(F.octet_length("payload") >= LEAST_SHARED, F.sha2("payload", 256)))
    shared = pages.where("same is not null").groupBy("same").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = pages.join(shared.select("same", "first"), "same", "left").select(
        "page_id", "url", "payload",
        F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("first"))

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = []
            for page, url, payload, first in batch.itertuples(index=False):
                digest = hashlib.sha1(payload).hexdigest()
                revisit = not pd.isna(first)
                members.append(record("revisit" if revisit else "response", page, first, url, digest,
                                      len(payload), b"" if revisit else payload)[:-1])
            yield pd.DataFrame({"member": members})

    (rows.mapInPandas(built, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder))


class Found(NamedTuple):
    """A record, or a gap where ``problem`` says what failed.

    In a gzip member, offset and length are those of the member in the archive, and the inner ones
    say where in its content the record or gap lies.
    """
    offset: int
    length: int
    problem: str | None = None
    fields: dict[str, str] | None = None
    payload: bytes | None = None
    inner_offset: int | None = None
    inner_length: int | None = None


def _has_digest(block: bytes, stated: str) -> bool:
    """Whether a SHA-1 stated in hex or base32, in any case, is the block's; other kinds aren't checked."""
    kind, _, value = stated.partition(":")
    if kind.lower() != "sha1":
        return True
    digest = hashlib.sha1(block).digest()
    return value.lower() == digest.hex() or value.upper() == base64.b32encode(digest).decode()


def _parsed(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and end of the record whose version line is at ``start``."""
    if not data.startswith(_VERSION, start):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        raise ValueError("header without end")
    lines = data[start:head].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = fields.get("content-length", "")
    if not size.isascii() or not size.isdigit():
        raise ValueError("no content length")
    block, end = data[head + 4:head + 4 + int(size)], head + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut short or has a wrong length")
    if not _has_digest(block, fields.get("warc-block-digest", "")):
        raise ValueError("wrong digest")
    return fields, block, end + 4


def _member(data: bytes, start: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``start``."""
    stream, content, at = zlib.decompressobj(wbits=31), [], start
    try:
        while not stream.eof and at < len(data):
            content.append(stream.decompress(data[at:at + 65536]))
            at = min(at + 65536, len(data))
    except zlib.error as e:
        raise ValueError(f"damaged gzip member ({e})") from None
    if not stream.eof:
        raise ValueError("gzip member is cut short")
    return b"".join(content), at - len(stream.unused_data)


def salvage(data: bytes, marks: tuple[bytes, ...] = (_MEMBER, _VERSION)) -> Iterator[Found]:
    """All valid records of an archive and the gaps between them, in order.

    ``marks`` are the bytes that records start with. A member without any valid record is a gap.
    """
    at, gap, problem = 0, None, None
    ahead = dict.fromkeys(marks, 0)  # where each mark comes next
    while at < len(data):
        try:
            if _MEMBER in marks and data.startswith(_MEMBER, at):
                content, end = _member(data, at)
                inner = list(salvage(content, (_VERSION,)))
                if inner and all(x.problem for x in inner):  # an empty member only pads
                    raise ValueError(inner[0].problem)
                found = [x._replace(offset=at, length=end - at, inner_offset=x.offset, inner_length=x.length)
                         for x in inner]
            else:
                fields, block, end = _parsed(data, at)
                found = [Found(at, end - at, None, fields, block)]
        except ValueError as e:
            if gap is None:
                gap, problem = at, str(e)
            for mark, place in ahead.items():
                if place <= at:
                    place = data.find(mark, at + 1)
                    ahead[mark] = place if place >= 0 else len(data)
            at = min(ahead.values())
            continue
        if gap is not None:
            yield Found(gap, at - gap, problem)
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap, problem)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and gaps of all archives in ``folder``, with their place in the file.

    A gap has a ``problem`` and no record columns. Each archive is read by one task and must
    fit its memory; the writer's limit of records per file keeps archives small.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        whole = dict.fromkeys(["inner_offset", "inner_length", "payload_bytes"], "Int64")
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for x in salvage(data):
                    field = (x.fields or {}).get
                    length = field("x-payload-length", field("content-length"))
                    rows.append((
                        path, x.offset, x.length, x.inner_offset, x.inner_length, x.problem, field("warc-type"),
                        (field("warc-record-id") or "").strip("<>") or None,
                        (field("warc-refers-to") or "").strip("<>") or None, field("warc-target-uri"),
                        (field("warc-payload-digest") or "").removeprefix("sha1:") or None,
                        int(length) if length and length.isdigit() else None, x.payload))
                    size += len(x.payload or b"")
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=names).astype(whole)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names).astype(whole)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(read, RECORDS)
