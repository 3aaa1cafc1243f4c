"""Writing pages to WARC archives and reading archives back, one record at a time.

Every record is a gzip member of its own, so a reader can stop or start at any
record.  The reader inflates a file piece by piece, takes each record's content
by its stated length and checks its digests; it holds one record at a time.
Of pages with equal content only one is stored, the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import tables
from ratewise.session import new_run_dir

#: Payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
READ_BYTES = 1 << 16
BATCH_BYTES = 1 << 22
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_text(value: str | None) -> str:
    """A value that is safe in a header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value or "")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit of the page it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Target-URI": header_text(url), "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Length": len(block)}
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as archives in a new folder and return the list of files (``file``, ``records``).

    ``folder`` is a URI that all executors reach.  Each try of a task writes a
    file of its own name; the returned list, kept beside the archives, names
    only the files of the tries that counted.
    """
    typed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    copies = tables.keep(typed.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                         .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "page-copies")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count, out = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store, path = fs.FileSystem.from_uri(name)
                store.create_dir(path.rsplit("/", 1)[0])
                out = store.open_output_stream(path, compression=None)
            for page_id, url, payload, stored in zip(*(c.to_pylist() for c in batch.columns)):
                out.write(record(page_id, url, payload, None if stored == page_id else stored, date))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    files = (typed.join(copies, "digest", "left").select("page_id", "url", "payload", "stored_id")
             .mapInArrow(save, "file string, records long"))
    return tables.keep(files, "archive-files")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of every record of an archive; damaged or cut-off records raise ValueError."""
    held, left, inflate = bytearray(), b"", None

    def more() -> bool:
        """Inflate the next piece of the current member into ``held``; false at the member's end."""
        nonlocal left, inflate
        while True:
            if not left:
                left = stream.read(READ_BYTES)
            if inflate is None:
                if not left:
                    return False
                inflate = zlib.decompressobj(31)
            if not left:
                raise ValueError("the archive ends inside a record")
            got = inflate.decompress(left, READ_BYTES * 16)
            left = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
            held.extend(got)
            if inflate.eof:
                inflate = None
                return bool(got)
            if got:
                return True

    while True:
        if not more():
            left = left or stream.read(READ_BYTES)
            if not left:
                return
            continue
        while (end := held.find(b"\r\n\r\n")) < 0:
            if inflate is None or not more():
                raise ValueError("a record has no end of headers")
        version, *lines = held[:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:20]!r}")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size, start = int(headers["content-length"]), end + 4
        while inflate is not None:
            more()
        if bytes(held[start + size:]) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is not as long as it says")
        block = bytes(held[start:start + size])
        check(headers, "warc-block-digest", block)
        held.clear()
        yield headers, block


def check(headers: dict[str, str], name: str, data: bytes) -> None:
    if headers.get(name, "").startswith("sha1:") and headers[name][5:] != digest(data):
        raise ValueError(f"{name} of record {headers.get('warc-record-id')} does not match its content")


def page(headers: dict[str, str], block: bytes) -> dict:
    """The fields of a page record; a revisit has no payload but knows its size and digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = headers["warc-type"]
    if kind == "response":
        check(headers, "warc-payload-digest", payload)
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {"page_id": number("warc-record-id"), "url": headers.get("warc-target-uri"), "record_type": kind,
            "payload": payload if kind == "response" else None,
            "payload_bytes": len(payload) if kind == "response" else int(length[1]),
            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"), "refers_to": number("warc-refers-to")}


PAGE_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                         ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def read(files: DataFrame) -> DataFrame:
    """Every page record of the archives named in the column ``file``, in the PAGE_FIELDS."""
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(name)
                rows, size = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for headers, block in records(stream):
                        rows.append(page(headers, block))
                        size += len(block) + 500
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, PAGE_FIELDS)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, PAGE_FIELDS)

    names = files.select("file")
    spread = names.repartition(max(1, files.count()))  # a file is read by one task
    return spread.mapInArrow(load, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                                   "payload_digest string, refers_to long")


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives under the shared work folder and report every record read back."""
    archives = write(tables.load(spark, tables_dir, "pages"), new_run_dir(spark, "warc"))
    return read(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
