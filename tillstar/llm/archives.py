"""Web archives (WARC) of pages: a writer and a reader that salvages damage.

Each record is its own gzip member, so standard tools can read the archives and
a reader can start anew at any member. Pages with the same payload are stored
once: the one with the largest id as a response, the others as revisits that
refer to it.

The reader checks every member and record: checksum, headers, length and payload
digest. After a failed check it searches for the next valid member, or the next
version line in uncompressed archives, and goes on from there; the bytes between
are reported as a gap with the reason. A member may hold any number of records:
its content is read like an uncompressed archive, also up to the place where a
damaged member breaks off. Records and gaps inside a member have the member's bytes.

Cases: a NULL payload is stored as an empty one; rows with an equal id and
payload are each stored; a row without an id gets a record without a number; an
empty table gives an archive without records. An archive file is read whole by
one task, so the writer starts a new one every ``records_per_file`` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.words import map_rows

REVISIT_MIN_BYTES = 1000
RECORDS_PER_FILE = 5000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"(?:^|(?<=\n))WARC/1\.[0-9]\r\n")


def record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its page and no payload."""
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
        payload = b""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % size) + payload
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return b"WARC/1.1\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def member(content: bytes) -> bytes:
    """Content as gzip; the last byte is always zero.

    A member ends with the content's length, whose last byte is zero below 16
    MiB. After longer content an empty member follows.
    """
    packed = gzip.compress(content, 6, mtime=0)
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write a record per page as ``.gz`` archives into the new folder ``path``."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"),
                        F.octet_length(payload).cast("long").alias("size"))
    stored = (rows.where(F.col("size") >= REVISIT_MIN_BYTES).groupBy("sha1")
              .agg(F.max("id").alias("stored"), F.count("*").alias("copies"))
              .where("copies > 1").select("sha1", "stored"))
    refers = F.when(F.col("id") != F.col("stored"), F.col("stored")).alias("refers_to")
    rows = rows.join(stored, "sha1", "left").select("id", "url", "payload", "size", "sha1", refers)

    def pack(found: Iterator[tuple]) -> Iterable[tuple]:
        for page_id, url, content, size, sha1, refers_to in found:
            yield (member(record(page_id, url, content, size, sha1, refers_to, date))[:-1],)

    # Spark's text writer puts the separator, here the members' last byte, after each row.
    (map_rows(rows, rows.columns, "value binary", pack).select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def parse_record(data: bytes, start: int = 0) -> tuple[int, dict[str, str], bytes]:
    """End, headers and block of the record at ``start``; ValueError if it is damaged."""
    if not _VERSION.match(data, start):
        raise ValueError("no version line")
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        raise ValueError("headers do not end")
    headers = {}
    for line in data[start:head].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("malformed header")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no length")
    stop = head + 4 + int(headers["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[head + 4:stop]
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:"):
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:].upper():
            raise ValueError("wrong payload digest")
    return stop + 4, headers, block


def unpack_member(data: bytes, start: int) -> tuple[int, bytes, str]:
    """End, content and damage of the gzip member at ``start``, read in small pieces.

    A damaged member has the content that comes before the damage.
    """
    reader, parts, place = zlib.decompressobj(31), [], start
    while not reader.eof:
        piece = data[place:place + 16384]
        if not piece:
            return place, b"".join(parts), "cut short"
        before = reader.copy()
        try:
            parts.append(reader.decompress(piece))
        except zlib.error as error:
            try:
                for at in range(len(piece)):
                    parts.append(before.decompress(piece[at:at + 1]))
            except zlib.error:
                pass
            return place, b"".join(parts), str(error)
        place += len(piece)
    return place - len(reader.unused_data), b"".join(parts), ""


def find_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """Like ``salvage``, for uncompressed content."""
    place, gap, reason = 0, -1, ""
    while place < len(data):
        try:
            end, *found = parse_record(data, place)
        except ValueError as error:
            if gap < 0:
                gap, reason = place, str(error)
            after = _VERSION.search(data, place + 1)
            if not after:
                break
            place = after.start()
            continue
        if gap >= 0:
            yield gap, place, None, reason
            gap = -1
        yield place, end, *found
        place = end
    if gap >= 0:
        yield gap, len(data), None, reason


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """(start, end, headers, block) of every intact record of an archive.

    Gaps come between them as (start, end, None, reason). Works on archives of
    gzip members and on uncompressed ones.
    """
    if not (data.startswith(_MEMBER) or _MEMBER in data and not _VERSION.search(data)):
        yield from find_records(data)
        return
    place, gap, reason = 0, -1, ""
    saved: list[tuple] = []
    while 0 <= place < len(data):
        end, content, damage = unpack_member(data, place)
        if damage:
            if gap < 0:
                gap, reason = place, damage
            # What the damage cuts off or follows at once is not trusted.
            saved += [found for _, stop, *found in find_records(content) if found[0] and stop < len(content)]
            place = data.find(_MEMBER, place + 1)
            continue
        if gap >= 0:
            yield from ((gap, place, *found) for found in saved)
            yield gap, place, None, reason
            gap, saved = -1, []
        for _, _, *found in find_records(content):
            yield place, end, *found
        place = end
    if gap >= 0:
        yield from ((gap, len(data), *found) for found in saved)
        yield gap, len(data), None, reason


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives under ``path``.

    A gap has a ``gap_reason`` and no record; all rows have the file and the
    bytes they come from.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read(rows: Iterator[tuple]) -> Iterable[tuple]:
        for name, data in rows:
            for start, end, headers, found in salvage(data):
                if headers is None:
                    yield name, start, end, found, *[None] * 7
                    continue
                http, _, payload = found.partition(b"\r\n\r\n")
                size = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)", http)
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                yield (name, start, end, None, headers.get("warc-type"),
                       headers.get("warc-record-id"), headers.get("warc-target-uri"),
                       headers.get("warc-refers-to"), int(size[1]) if size else len(payload),
                       base64.b32decode(digest).hex() if digest else None, payload)

    return map_rows(files, ["path", "content"],
                    "file string, start long, end long, gap_reason string, record_type string, "
                    "record_id string, url string, refers_to string, payload_bytes long, "
                    "payload_digest string, payload binary", read)
