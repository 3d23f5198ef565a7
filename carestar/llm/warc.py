"""Web archives: write pages as WARC records and read the archives back in sequence.

Every record is a gzip member of its own. The reader inflates one member after the other
as bytes arrive, checks the record's framing against its content length and its digests
against its bytes, and never holds more than one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.storage import open_input, open_output, stored

#: An archive is closed after this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
#: Equal payloads of at least this many bytes are stored once.
SHARED_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGES = ("response", "resource", "revisit")
_OWN_ID = re.compile(r"<urn:page:(-?\d+)>")
_BYTES = {"sha1": 20, "sha256": 32, "sha512": 64, "md5": 16}  # length of each digest that is verified
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(record_id: str | None) -> int | None:
    """The page of an id that ``write_archives`` gave; NULL for others."""
    own = _OWN_ID.fullmatch(record_id or "")
    return int(own[1]) if own else None


def _split_digest(stated: str) -> tuple[str, str]:
    """Algorithm and hexadecimal value of a digest, which archives write in hexadecimal or base 32."""
    algorithm, _, value = stated.partition(":")
    algorithm, value = algorithm.lower().replace("-", ""), value.strip()
    if algorithm in _BYTES and len(value) != 2 * _BYTES[algorithm]:
        value = base64.b32decode(value.upper().rstrip("=") + "=" * (-len(value.rstrip("=")) % 8)).hex()
    return algorithm, value.lower()


def _agrees(stated: str | None, data: bytes) -> bool:
    """Whether a stated digest is that of the data; a missing or unknown one says nothing against it."""
    if not stated:
        return True
    algorithm, value = _split_digest(stated)
    return algorithm not in _BYTES or hashlib.new(algorithm, data).hexdigest() == value


def _sha1_hex(stated: str | None, payload: bytes | None) -> str | None:
    algorithm, value = _split_digest(stated or "")
    if algorithm == "sha1":
        return value
    return None if payload is None else hashlib.sha1(payload).hexdigest()


def format_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record: an HTTP response, or a revisit that names an equal payload's record.

    A revisit keeps the response's head, with the payload's length, but not the payload.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": _digest(payload),
    }
    if revisit:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": _PROFILE}
    else:
        block += payload
    head |= {"WARC-Block-Digest": _digest(block), "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _members(stream, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The content of each gzip member of a stream."""
    data = stream.read(chunk)
    while data:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(data))
            data = member.unused_data or stream.read(chunk)
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode(errors="replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC headers, HTTP headers, payload) of each record of an archive, in order.

    Records of every type are given; those without an HTTP message have no HTTP headers and
    their whole block as payload. A record that is cut off, longer or shorter than it says,
    or whose digest differs from its bytes raises ValueError. Digests may be missing.
    """
    for record in _members(stream):
        end = record.find(b"\r\n\r\n")
        head = _headers(record[:end]) if record.startswith(b"WARC/") and end > 0 else {}
        block = record[end + 4 : -4]
        name = head.get("warc-record-id")
        if len(block) != int(head.get("content-length", -1)) or record[-4:] != b"\r\n\r\n":
            raise ValueError(f"record {name} isn't as long as it says")
        if not _agrees(head.get("warc-block-digest"), block):
            raise ValueError(f"record {name} is damaged: its digest differs")
        http, payload = b"", block
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
        if head.get("warc-type") != "revisit" and not _agrees(head.get("warc-payload-digest"), payload):
            raise ValueError(f"record {name} is damaged: its payload's digest differs")
        yield head, _headers(http), payload


def _shared(pages: DataFrame, digest: Column, page: str, payload: str) -> DataFrame:
    """Digests of payloads that several pages have, with the page that keeps the payload."""
    long = pages.where(F.octet_length(payload) >= SHARED_BYTES).select(digest.alias("_digest"), page)
    groups = long.groupBy("_digest").agg(F.count("*").alias("_pages"), F.max(page).alias("_keeper"))
    return stored(groups.where("_pages > 1").drop("_pages"), "shared-payloads")


def write_archives(pages: DataFrame, folder: str, date: str, page: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write one record per row to gzipped archives in ``folder``; returns the stored list of them.

    Of pages with equal payloads of ``SHARED_BYTES`` or more, the one with the largest id
    is stored in full and the others refer to it; rows that repeat that id are stored in
    full too. A NULL payload is empty, a NULL id stays NULL. ``date`` stands in all
    records. A repeated task writes new archives, and only those in the list count.
    """
    rows = pages.select(page, url, F.coalesce(F.col(payload), F.lit("")).alias(payload))
    digest = F.sha1(F.encode(payload, "UTF-8"))
    known = rows.withColumn("_digest", F.when(F.octet_length(payload) >= SHARED_BYTES, digest))
    tagged = known.join(_shared(rows, digest, page, payload), "_digest", "left").select(
        page, url, payload, "_keeper", (F.col("_keeper").isNotNull() & ~F.col("_keeper").eqNullSafe(F.col(page))).alias("_revisit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, out, records, size = None, None, 0, 0
        for batch in batches:
            for number, address, html, keeper, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    file, records, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = open_output(file)
                member = zlib.compressobj(wbits=31)
                data = member.compress(format_record(number, address, html.encode(), keeper, revisit, date)) + member.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pylist([{"file": file, "records": records}])
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": file, "records": records}])

    return stored(tagged.mapInArrow(write, "file string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per page in the listed archives: records of type response, resource or revisit.

    Columns: page_id, url, payload_bytes and payload_digest (lower-case hex SHA-1), both of
    the full payload, record_type, refers_to, payload (NULL for a revisit), record_id and
    refers_to_id. Archives from elsewhere have ids of their own, so page_id and refers_to are
    NULL there, as are a revisit's bytes and digest where the archive doesn't state them.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, record_id string, refers_to_id string"
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "record_id", "refers_to_id"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch.column(0).to_pylist()):
            rows, size = [], 0
            with open_input(file) as stream:
                for head, http, payload in read_records(stream):
                    if head.get("warc-type") not in _PAGES:
                        continue
                    full = payload if head["warc-type"] != "revisit" else None
                    stated = http.get("content-length", "")
                    length = len(payload) if full is not None else int(stated) if stated.isdigit() else None
                    own, other = head.get("warc-record-id"), head.get("warc-refers-to")
                    rows.append((
                        _page(own), head.get("warc-target-uri"), length, _sha1_hex(head.get("warc-payload-digest"), full),
                        head["warc-type"], _page(other), full, own, other,
                    ))
                    size += len(payload)
                    if size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return archives.select("file").repartition(max(1, archives.count()), "file").mapInArrow(read, schema)
