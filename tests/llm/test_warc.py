"""Archives written, normalised and read back."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.files import open_file
from reviewlens.llm.warc import inflated, normalise_archives, read_archives, split_records, with_revisits, write_archives


def test_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n\r\n", "x" * 300_000, "<p>a</p>", "alone"]
    rows = [(10 * i, None if i == 3 else f"http://example.com/{i}\r\nX: 1", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as file", "1 as offset").repartition(3)
    written = write_archives(pages)
    index = normalise_archives(with_revisits(written))
    by = {}
    for i, _, h in rows:
        by.setdefault(h or "", []).append(i)
    expected = set()
    for i, _, h in rows:
        raw, last = (h or "").encode(), max(by[h or ""])
        expected.add((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if i == last else "revisit", None if i == last else last))
    assert {tuple(r) for r in read_archives(index).collect()} == expected
    # With a least size, the two empty pages are both responses.
    small = read_archives(normalise_archives(with_revisits(written, least_bytes=1))).where("payload_bytes = 0").collect()
    assert len(small) == 2 and all(r.record_type == "response" for r in small)
    for (name,) in index.select("file").distinct().collect():  # any gzip reader takes the whole file
        with open_file(name) as file:
            raw = file.read()
        assert len(list(split_records(iter([gzip.decompress(raw)])))) == index.where(F.col("file") == name).count()
    assert read_archives(normalise_archives(with_revisits(write_archives(pages.limit(0))))).collect() == []


def test_cut_streams_are_found():
    with pytest.raises(ValueError):
        list(inflated(io.BytesIO(gzip.compress(b"x" * 100_000)[:-20])))
    with pytest.raises(ValueError):
        list(split_records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"])))
