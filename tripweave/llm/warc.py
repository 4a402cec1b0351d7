"""Web archives (WARC 1.1): write pages, rewrite monolithic gzip files record by record, read by offset.

Crawlers often deliver an archive compressed as one gzip stream, so that a reader must inflate
everything before a record. ``normalise`` inflates such a file once, from start to end in bounded
memory, and writes every record as a gzip member of its own, plus a sidecar index (``.idx``, one
JSON line per record) with each member's offset and length. ``read_records`` then seeks to single
records, so any number of tasks can share one archive.

Files are read and written through ``pyarrow.fs``, by path or URI, so the folder can be on any file system it knows.
A task that runs again writes files of its own; only the files that finished tasks return count.
Archives without records, empty payloads and repeated payloads are all valid. A damaged stream raises an error.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.common import broadcast_ids, stored, table
from tripweave.session import run_folder

READ_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
CRLF = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(data: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, record_id: str, url: str, digest: str, payload: bytes, refers_to: str | None) -> bytes:
    """One response or revisit record. A revisit keeps the HTTP header of its payload, not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if kind == "revisit" else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + CRLF * 2 + block + CRLF * 2


def parse_header(data: bytes) -> dict[str, str]:
    """The named fields of a record's header (names in lower case)."""
    lines = data.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if k}


def write_monolithic(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` rows as archives of one gzip stream each; returns their paths.

    A task starts another archive after ``archive_bytes`` of records. Rows with ``refers_to`` become revisits.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = press = path = None
        size = records = 0

        def close() -> pa.RecordBatch:
            out.write(press.flush())
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if out is None:
                    path, press, size, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(6, wbits=31), 0, 0
                    system, at = _open(path)
                    out = system.open_output_stream(at, compression=None)
                payload = b"" if html.as_py() is None else html.as_buffer().to_pybytes()
                to = refers_to.as_py()
                data = record("response" if to is None else "revisit", f"urn:page:{page_id}", url.as_py() or "", payload_digest(payload),
                              payload, None if to is None else f"urn:page:{to}")
                out.write(press.compress(data))
                size, records = size + len(data), records + 1
                if size >= archive_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    system, at = _open(folder)
    system.create_dir(at, recursive=True)
    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long")


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """The plain bytes of a gzip file of one or more members."""
    press = zlib.decompressobj(wbits=31)
    fresh = True
    while data := source.read(READ_BYTES):
        while data:
            if press.eof:
                press, fresh = zlib.decompressobj(wbits=31), True
            out = press.decompress(data, READ_BYTES)
            fresh = False
            if out:
                yield out
            data = press.unused_data if press.eof else press.unconsumed_tail
    if not press.eof and not fresh:
        raise EOFError("the gzip stream ends before its trailer")


def _records(source: BinaryIO) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Each record's header fields and its bytes, header included, in pieces."""
    stream, held = _inflated(source), bytearray()

    def fill(n: int) -> bool:
        while len(held) < n:
            more = next(stream, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while fill(1):
        at, n = -1, 0
        while (at := held.find(CRLF * 2, max(0, n - 3))) < 0:
            n = len(held)
            if not fill(n + 1):
                raise EOFError("the archive ends inside a header")
        header = parse_header(bytes(held[:at]))
        left = at + 4 + int(header["content-length"]) + 4

        def pieces(left: int = left) -> Iterator[bytes]:
            while left:
                if not fill(1):
                    raise EOFError("the archive ends inside a record")
                part = bytes(held[:left])
                del held[: len(part)]
                left -= len(part)
                yield part

        body = pieces()
        yield header, body
        for _ in body:  # what the caller left unread
            pass


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``path`` with one gzip member per record; returns the paths of the sidecar indexes.

    An index line holds ``archive``, ``offset``, ``length`` and the record's id and type.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                system, at = _open(source)
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system_out, at_out = _open(target)
                offset = 0
                with (system.open_input_stream(at, compression=None) as data, system_out.open_output_stream(at_out, compression=None) as out,
                      system_out.open_output_stream(f"{at_out}.idx", compression=None) as index):
                    for header, pieces in _records(data):
                        press, length = zlib.compressobj(6, wbits=31), 0
                        for part in (*(press.compress(x) for x in pieces), press.flush()):
                            out.write(part)
                            length += len(part)
                        line = {"archive": target, "offset": offset, "length": length, "id": header["warc-record-id"], "type": header["warc-type"]}
                        index.write(json.dumps(line).encode() + b"\n")
                        offset += length
                yield pa.RecordBatch.from_pydict({"index": [f"{target}.idx"]})

    system, at = _open(folder)
    system.create_dir(at, recursive=True)
    return archives.select("path").mapInArrow(rewrite, "index string")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all sidecar indexes in a folder of archives."""
    return spark.read.schema("archive string, offset long, length long, id string, type string").option("pathGlobFilter", "*.idx").json(folder)


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records: ``record_id, record_type, url, refers_to, payload_bytes, payload_digest``, and the ``payload`` of responses.

    Payload size and digest of a response are computed from the payload; a revisit states those of the payload it stands for.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, opened = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if archive != opened:
                    if source is not None:
                        source.close()
                    system, at = _open(archive)
                    source, opened = system.open_input_file(at), archive
                source.seek(offset)
                head, _, block = zlib.decompress(source.read(length), wbits=31).partition(CRLF * 2)
                header = parse_header(head)
                http, _, payload = block[: int(header["content-length"])].partition(CRLF * 2)
                kind = header["warc-type"]
                stated = next(int(x.split(b":")[1]) for x in http.split(CRLF) if x.lower().startswith(b"content-length:"))
                rows.append({
                    "record_id": header["warc-record-id"].strip("<>"), "record_type": kind, "url": header["warc-target-uri"],
                    "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
                    "payload_bytes": stated if kind == "revisit" else len(payload),
                    "payload_digest": header["warc-payload-digest"].removeprefix("sha1:") if kind == "revisit" else payload_digest(payload),
                    "payload": None if kind == "revisit" else payload,
                })
                if len(rows) == 200:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)
        if source is not None:
            source.close()

    return index.select("archive", "offset", "length").mapInArrow(
        read, "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary")


SCHEMA = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in (
    "record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "payload")])


def repeats(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """``page_id, refers_to`` of pages whose payload a page with a larger id repeats, for payloads of at least ``smallest`` bytes."""
    html = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    keys = pages.where(F.octet_length(html) >= smallest).select("page_id", F.unhex(F.sha1(html)).alias("digest"))
    last = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(last, "digest").where("page_id <> refers_to").select("page_id", "refers_to")


def _page(record_id: Column) -> Column:
    return F.substring_index(record_id, ":", -1).cast("long")


def archive_pages(pages: DataFrame, folder: str, smallest: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as archives, normalise them and return their index rows."""
    again = stored(repeats(pages, smallest), "warc-repeats")
    marked = pages.select("page_id", "url", "html").join(broadcast_ids(again), "page_id", "left")
    whole = stored(write_monolithic(marked, f"{folder}/monolithic"), "warc-written")
    finished = stored(normalise(whole.repartition(max(1, whole.count())), f"{folder}/records"), "warc-indexes")
    # A task that ran twice left files of its own; only those that finished tasks returned count.
    return read_index(pages.sparkSession, f"{folder}/records").join(F.broadcast(finished.select(F.regexp_replace("index", r"\.idx$", "").alias("archive"))), "archive", "left_semi")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list what its record says once read back: size and digest of the payload, and what a revisit refers to."""
    records = read_records(archive_pages(table(spark, tables_dir, "pages"), run_folder(spark, "warc")))
    return records.select(_page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          _page(F.col("refers_to")).alias("refers_to"), "url")
