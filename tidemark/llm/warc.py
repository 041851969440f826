"""Write pages as WARC archives and read such archives sequentially.

Each record is a gzip member of its own. A payload that several pages share is stored once, as
a ``response``; the other pages get a ``revisit`` record that refers to it. The reader inflates
a file piece by piece, frames records by their ``Content-Length`` and verifies their digests,
so neither side holds more than one record.

Archives are written and read by the tasks themselves through ``pyarrow.fs``, so the folder
can be on any store that it knows. A task writes under a name of its own; only the files of
tasks that ended well are listed, so a repeated task leaves no double records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.scratch import Scratch

FILE_BYTES = 1 << 30
PIECE = 1 << 16
PAGE = "urn:tidemark:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """A WARC record: its header fields (names in lower case) and its block."""

    fields: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One gzip member that holds the page as a response, or as a revisit of ``refers_to``."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page_id}>",
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else f"{PAGE}{page_id}",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{PAGE}{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def inflate(read) -> Iterator[tuple[bytes, bool]]:
    """Pieces of what ``read(n)`` gives inflated, and whether a gzip member ends with each."""
    member, data = zlib.decompressobj(31), b""
    fresh = True
    while data := data or read(PIECE):
        fresh = False
        out = member.decompress(data, PIECE)
        data = member.unused_data if member.eof else member.unconsumed_tail
        yield out, member.eof
        if member.eof:
            member, fresh = zlib.decompressobj(31), True
    if not fresh:
        raise ValueError("the archive ends inside a gzip member")


def read_records(read) -> Iterator[Record]:
    """The records of one archive, in order. Raises ``ValueError`` where a record is cut short,
    badly framed, or doesn't match its block digest."""
    held = bytearray()
    for piece, last in inflate(read):
        held += piece
        if not last:
            continue
        head, mark, rest = bytes(held).partition(b"\r\n\r\n")
        held.clear()
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields.get("content-length", -1))
        if not mark or not version.startswith("WARC/") or rest[size:] != b"\r\n\r\n" or size < 0:
            raise ValueError(f"a record is badly framed: {version[:40]!r}")
        block = rest[:size]
        if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"{fields.get('warc-record-id')} doesn't match its digest")
        yield Record(fields, block)


def write_archives(pages: DataFrame, folder: str, scratch: Scratch, date: str, least_shared: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into ``folder``, a URI.

    Returns the archives' ``path`` and ``records``. Of the pages with one payload of at least
    ``least_shared`` bytes, that with the largest ``page_id`` is the response. A null page is an
    empty payload; a row without ``page_id`` is always a response."""
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit(""))
    digests = scratch.keep(
        pages.where("page_id is not null").select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")), "digests"
    )
    newest = digests.where(F.col("size") >= least_shared).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(newest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    shared = revisits.select(F.col("page_id").alias("page"), "digest", "refers_to")
    rows = pages.join(shared, (F.col("page_id") == F.col("page")) & (F.sha1(payload) == F.col("digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, count, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                member = page_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return scratch.keep(rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """A row per record of the listed archives (column ``path``): ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``payload``, which is
    null for a revisit."""

    def number(field: str | None) -> int | None:
        tail = (field or "").strip("<>").removeprefix(PAGE)
        return int(tail) if tail.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream.read):
                        head, _, payload = record.block.partition(b"\r\n\r\n")
                        size = next(int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                        kind, seen = record.fields["warc-type"], record.fields["warc-payload-digest"].removeprefix("sha1:")
                        if kind == "response" and digest(payload) != seen:
                            raise ValueError(f"{record.fields['warc-record-id']} doesn't match its payload digest")
                        rows.append((number(record.fields["warc-record-id"]), record.fields["warc-target-uri"], size, seen, kind, number(record.fields.get("warc-refers-to")), payload if kind == "response" else None))
                        held += len(payload)
                        if held > 1 << 20 or len(rows) >= 5000:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    # a number given outright isn't lowered by Spark, to which a list of paths looks small
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")
