"""WARC archives with one gzip member for each record.

Crawlers and proxies often leave archives that are one single gzip stream, in
which no record can be reached without inflating all before it. The normaliser
inflates such a stream once, writes every record again as a gzip member of its
own, and keeps an index of where each begins. Records whose payload another
record holds become revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.files import dealt_by_bytes, make_folder, open_file, task_file
from reviewlens.session import run_folder

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, number: int, url: str | None, date: str, digest: str, http: bytes, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC 1.1 record. ``http`` holds the response's status line and headers."""
    url = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{number}")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{number}>", f"WARC-Target-URI: {url}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def inflated(file, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    inflate = zlib.decompressobj(31)
    while data := file.read(size):
        while data:
            if inflate.eof:
                inflate = zlib.decompressobj(31)
            yield inflate.decompress(data, 4 * size)
            data = inflate.unconsumed_tail or inflate.unused_data
    if not inflate.eof:
        raise ValueError("the gzip stream ends too early")


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record in an inflated WARC stream."""
    held = bytearray()

    def more() -> bool:
        piece = next(pieces, None)
        held.extend(piece or b"")
        return piece is not None

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 and more():
            pass
        if end < 0:
            if held.strip():
                raise ValueError("the archive ends within a record")
            return
        headers = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(headers["Content-Length"])
        while len(held) < stop + 4:
            if not more():
                raise ValueError("the archive ends within a record")
        yield headers, bytes(held[end + 4:stop])
        del held[:stop + 4]


def page_number(text: str) -> int:
    return int(text.rpartition(":")[2].rstrip(">"))


def write_archives(pages: DataFrame, folder: str | None = None, date: str | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write each partition's pages as response records of one gzip stream.
    Returns (page_id, file, payload_bytes, payload_digest). Null html is empty."""
    folder = make_folder(folder or run_folder(pages.sparkSession, "warc"))
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        name = None
        for batch in batches:
            if name is None:
                name, deflate = task_file(folder, ".warc.gz"), zlib.compressobj(1, wbits=31)
                file = open_file(name, "wb")
            found = []
            for number, url, html in zip(*(batch.column(i) for i in range(3))):
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                found.append((name, len(payload), payload_digest(payload)))
                file.write(deflate.compress(record("response", number.as_py(), url.as_py(), date, found[-1][2], http, payload)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x) for x in zip(*found))], names=["page_id", "file", "payload_bytes", "payload_digest"]) \
                if found else pa.RecordBatch.from_pylist([], SCHEMA)
        if name is not None:
            file.write(deflate.flush())
            file.close()

    SCHEMA = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return stored(pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
                  .mapInArrow(write, "page_id long, file string, payload_bytes long, payload_digest string"), "warc-pages")


def with_revisits(written: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add refers_to: of the pages with equal payloads of ``least_bytes`` or more,
    the largest page_id, for all but that page itself; else null."""
    key = ["payload_digest", "payload_bytes"]
    first = written.where(F.col("payload_bytes") >= least_bytes).groupBy(*key).agg(F.max("page_id").alias("largest"), F.min("page_id").alias("smallest")) \
        .where("largest > smallest").drop("smallest")
    return written.join(first, key, "left") \
        .select("page_id", "file", F.when(F.col("largest") != F.col("page_id"), F.col("largest")).alias("refers_to"))


def normalise_archives(plan: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite each archive named in ``plan`` with one gzip member for each record.

    ``plan`` has a row (page_id, file, refers_to) for each record; one with a
    refers_to becomes a revisit, which keeps the HTTP headers and drops the
    payload. Returns the offset index: page_id, file, offset, size. An archive is
    inflated once, as a stream.
    """
    folder = make_folder(folder or run_folder(plan.sparkSession, "warc-members"))

    def rewrite(key, table):
        refers = {n: r for n, r in zip(table["page_id"].to_pylist(), table["refers_to"].to_pylist()) if r is not None}
        name, at, index = task_file(folder, ".warc.gz"), 0, []
        with open_file(key[0].as_py()) as source, open_file(name, "wb") as target:
            for headers, block in split_records(inflated(source)):
                number = page_number(headers["WARC-Record-ID"])
                other = refers.get(number)
                cut = block.index(b"\r\n\r\n") + 4
                raw = record("response" if other is None else "revisit", number, headers["WARC-Target-URI"], headers["WARC-Date"],
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"), block[:cut], block[cut:] if other is None else b"", other)
                member = zlib.compress(raw, 4, wbits=31)
                target.write(member)
                index.append((number, name, at, len(member)))
                at += len(member)
        columns = list(zip(*index)) or [[]] * 4
        return pa.table(dict(zip(("page_id", "file", "offset", "size"), columns)), pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64())]))

    # A task for each archive: the plan's rows are small, the archives are not.
    archives = plan.select(F.count_distinct("file")).first()[0]
    return stored(plan.repartition(max(archives, 1), "file").groupBy("file").applyInArrow(rewrite, "page_id long, file string, offset long, size long"), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Each record of the offset index, read from its archive: page_id,
    payload_bytes, payload_digest, record_type, refers_to. A response's digest is
    taken from its payload and must equal the header's."""
    def read(batches):
        for batch in batches:
            names, starts, sizes = batch.column("file").to_pylist(), batch.column("offset").to_numpy(), batch.column("size").to_numpy()
            found, last, file = [None] * len(names), None, None
            for i in np.lexsort((starts, names)).tolist():
                if names[i] != last:
                    last, file = names[i], open_file(names[i])
                file.seek(int(starts[i]))
                (headers, block), = split_records(inflated(io.BytesIO(file.read(int(sizes[i])))))
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if headers["WARC-Type"] == "response" and (size, digest) != (len(payload), payload_digest(payload)):
                    raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
                other = headers.get("WARC-Refers-To")
                found[i] = (page_number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], other and page_number(other))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return dealt_by_bytes(index).mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
