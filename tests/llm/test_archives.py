"""Web archives: exact round trip, revisits and the ZIP64 layout."""

from __future__ import annotations

import io
import random
import zipfile
import zlib
from hashlib import sha1

from kpiloom.llm import archives

PAGES = "page_id long, url string, html string"


def test_round_trip(spark):
    big, wide = "x" * 1000, "é" * 500
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "u", "x" * 999), (4, "u", "x" * 999), (5, "u", None), (6, "u", wide),
            (9, "u", wide), (7, "u", "a\r\n\r\nb"), (None, "u", big), (8, "u", "last"), (8, "u", "last")]
    got = archives.read(archives.write(spark.createDataFrame(rows, PAGES).repartition(3))).collect()
    top = {big: 2, wide: 9}
    want = []
    for i, _, html in rows:
        raw = (html or "").encode()
        refers = top.get(html) if i != top.get(html) else None
        want.append((i or -1, len(raw), sha1(raw).hexdigest(), "revisit" if refers else "response", refers or -1))
    assert sorted((r.page_id or -1, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or -1) for r in got) == sorted(want)
    assert archives.read(archives.write(spark.createDataFrame([], PAGES))).count() == 0


def test_records_are_read_by_byte_ranges(spark, tmp_path):
    noise = random.Random(5)
    pages = [(i, f"u{i}", noise.randbytes(3000).hex()) for i in range(400)]
    packages = archives.write(spark.createDataFrame(pages, PAGES).coalesce(1), str(tmp_path / "new"), package_bytes=300_000)
    assert packages.count() > 3 and packages.agg({"n_records": "sum"}).first()[0] == 400
    path = packages.first()["path"]
    fetched = []
    with open(path, "rb") as file:
        def read(start: int, length: int) -> bytes:
            fetched.append(length)
            file.seek(start)
            return file.read(length)
        size = file.seek(0, 2)
        key, start, length = archives.index(read, size)[7]
        record = archives.parse(zlib.decompress(read(start, length), 31))
    assert record["payload"].decode() == pages[int(key)][2]
    assert sum(fetched) < size / 2
    # Packages found in a folder are read like those just written.
    found = spark.read.format("binaryFile").load(str(tmp_path / "new")).select("path")
    assert {(r.page_id, r.payload.decode()) for r in archives.read(found).collect()} == {(i, t) for i, _, t in pages}


def test_members_of_a_zip64_file():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        with file.open("a.bin", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        for i in range(66_000):  # more than a plain end record can count
            file.writestr(f"{i}", b"")
    raw = out.getvalue()
    start, size = archives.members(lambda a, n: raw[a:a + n], len(raw))["a.bin"]
    assert raw[start:start + size] == b"stored bytes"
