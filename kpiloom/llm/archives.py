"""Web archives packaged as ZIP files: writing, and reading records by byte ranges.

A package holds stored (uncompressed) members: ``archive/data.warc.gz`` with one gzip member per WARC
record, and ``indexes/index.cdxj`` with the place of every record in it. Tasks write packages record by
record, so their size isn't bound by memory. The reader never unpacks or loads a package: from the end of
the file it parses the end record (with its ZIP64 extension), the central directory and the members' local
headers, then the index. The places of all records are dealt out, and each task reads its records by their
byte ranges, so one large package is read by many tasks.

Packages lie in a folder that all executors share. A task that runs again writes new files; only those of
finished tasks are listed.

Equal payloads of a thousand bytes or more are stored once: the page with the largest id becomes the
``response`` record, the others are ``revisit`` records that refer to it and keep only the HTTP header.

Defined results: a null html is an empty payload; a null url is written as "-"; pages repeated with
the same id and payload are all responses; a page without an id gets a response record unless another
page with its payload has one. An empty table gives no packages.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiloom.llm.shared import saved
from kpiloom.session import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Bytes after which a package is closed, and stretch of a package that one task reads.
PACKAGE_BYTES = 1 << 30
SHARE_BYTES = 32 << 20
# Payload bytes after which rows are passed on.
BATCH_BYTES = 4 << 20
MIN_REVISIT_BYTES = 1000

Read = Callable[[int, int], bytes]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "-")
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
            ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head.append(("Content-Length", str(len(block))))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """A record's header fields, HTTP header fields and payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields | {"http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), "payload": payload}


class Package:
    """A ZIP file of WARC records and their index, written from front to back."""

    def __init__(self, out: BinaryIO):
        self.zip = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, key: str, raw: bytes) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        packed = packer.compress(raw) + packer.flush()
        self.data.write(packed)
        self.index.append(json.dumps({"id": key, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> None:
        self.data.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Header values, those of 0xFFFFFFFF taken from the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def members(read: Read, size: int) -> dict[str, tuple[int, int]]:
    """First byte and length of every stored member of a ZIP file of ``size`` bytes."""
    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end record: not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        mark, _, at, _ = struct.unpack("<4sIQI", read(tail_at + end - 20, 20))
        if mark != b"PK\6\7":
            raise ValueError("the ZIP64 end record is missing")
        count, length, start = struct.unpack("<QQQ", read(at + 32, 24))
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, packed, full, names, extras, notes, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + names].decode()
        extra = directory[at + 46 + names:at + 46 + names + extras]
        full, packed, local = _wide(extra, [full, packed, local])
        at += 46 + names + extras + notes
        if method == 0:
            own_names, own_extras = struct.unpack("<HH", read(local + 26, 4))
            found[name] = (local + 30 + own_names + own_extras, full)
    return found


def index(read: Read, size: int) -> list[tuple[str, int, int]]:
    """Record id, first byte in the package and length of every record."""
    places = members(read, size)
    first = places[DATA][0]
    lines = read(*places[INDEX]).decode().splitlines()
    return [(e["id"], first + e["offset"], e["length"]) for e in map(json.loads, lines)]


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path there."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else path).lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def write(pages: DataFrame, folder: str | None = None, date: str = "2000-01-01T00:00:00Z",
          package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Archive the pages (page_id, url, html) into packages in ``folder``, by default a new one in the
    session's shared folder; returns their ``path`` and ``n_records``."""
    folder = folder or new_work_dir(pages.sparkSession, "packages")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    shared = saved(pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
                   .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "payloads")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        own = None

        def closed() -> pa.RecordBatch:
            own.close()
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(own.index)])], ["path", "n_records"])

        for batch in batches:
            for page_id, url, text, digest, keeper in zip(*(c.to_pylist() for c in batch.columns)):
                if own is None:
                    system.create_dir(root)
                    name = f"{uuid.uuid4().hex}.wacz"
                    out = system.open_output_stream(f"{root}/{name}")
                    own = Package(out)
                refers_to = None if keeper is None or keeper == page_id else keeper
                own.add(str(page_id), record(page_id, url, text.encode(), digest, refers_to, date))
                if own.size >= package_bytes:
                    yield closed()
                    own = None
        if own:
            yield closed()

    return saved(pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", "keeper")
                 .mapInArrow(packed, "path string, n_records long"), "archives")


def places(packages: DataFrame) -> DataFrame:
    """Where every record of the packages (``path``) lies: path, id, start and length in bytes."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _opened(path)
                with system.open_input_file(name) as file:
                    found = index(lambda start, length: file.read_at(length, start), file.size())
                for at in range(0, len(found), 10_000):
                    ids, starts, lengths = zip(*found[at:at + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(ids)), pa.array(ids), pa.array(starts), pa.array(lengths)],
                        ["path", "id", "start", "length"])

    return packages.select("path").mapInArrow(listed, "path string, id string, start long, length long")


def _urn(value: str | None) -> int | None:
    text = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(text) if text else None


def _row(r: dict) -> tuple:
    response = r["WARC-Type"] == "response"
    return (_urn(r["WARC-Record-ID"]), r["WARC-Target-URI"], r["WARC-Type"], _urn(r.get("WARC-Refers-To")),
            len(r["payload"]) if response else int(r["http"]["Content-Length"]),
            hashlib.sha1(r["payload"]).hexdigest() if response else r["WARC-Payload-Digest"].removeprefix("sha1:"),
            r["payload"])


def read(packages: DataFrame) -> DataFrame:
    """The records of packages given by their ``path`` (as ``write`` and Spark's binaryFile source have it):
    page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload."""
    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = file = None
        rows, held = [], 0
        for batch in batches:
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != current:
                    if file:
                        file.close()
                    system, name = _opened(path)
                    current, file = path, system.open_input_file(name)
                rows.append(_row(parse(zlib.decompress(file.read_at(length, start), 31))))
                held += len(rows[-1][-1])
                if held >= BATCH_BYTES or len(rows) == 1000:
                    yield _rows(rows)
                    rows, held = [], 0
        if file:
            file.close()
        if rows:
            yield _rows(rows)

    share = F.floor(F.col("start") / SHARE_BYTES)
    return (places(packages).repartition("path", share).sortWithinPartitions("path", "start")
            .select("path", "start", "length").mapInArrow(
                fetched, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                         "payload_digest string, payload binary"))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
