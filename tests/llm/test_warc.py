"""Web archives: exact round trips of pages that the tests make up."""

import hashlib
import io
import os
import random

import zstandard

from snapwright.llm import warc


def made_up_pages():
    draw = random.Random(2)
    long = ["<p>" + "é" * 60 + "</p>", "x" * 100, "\r\n\r\n" * 40, "WARC/1.1\r\n" * 30]
    pages = [(i, f"https://example.org/{i}", draw.choice([*long, None, "", "x" * 99, f"page {i}" * 50])) for i in range(400)]
    return [*pages, (900, None, "y" * 3_000_000), (901, "two\nlines", "y" * 3_000_000)]


def test_round_trip(spark, tmp_path):
    pages = made_up_pages()
    folder = f"file://{tmp_path}/archives"
    frame = spark.createDataFrame([(*p, "x") for p in reversed(pages)], "page_id long, url string, html string, digest string").repartition(3)
    index = warc.write_archives(frame, folder)
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert len(got) == len(pages) == index.count()
    first = {}
    for i, url, html in pages:
        payload = (html or "").encode()
        row = got[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        owner = first.setdefault(payload, i) if len(payload) >= 100 else i
        assert (row.record_type, row.refers_to) == (("response", None) if owner == i else ("revisit", owner))
        assert row.payload == (payload if owner == i else None)
        assert row.url == "".join((url or "").splitlines())
    part = index.where("page_id in (3, 900)")
    assert {r.page_id for r in warc.read_archives(part, folder).collect()} == {3, 900}


def test_files_are_plain_zstandard_too(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "some text"), (2, "v", "more")], "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/archives")
    (name,) = [n for n in os.listdir(f"{tmp_path}/archives") if n.endswith(".zst")]
    with open(f"{tmp_path}/archives/{name}", "rb") as file:
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 2


def test_empty_table(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archives")
    assert warc.read_archives(index, f"{tmp_path}/archives").collect() == []
