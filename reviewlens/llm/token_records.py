"""Token ids as length-delimited binary records with a separate offset index.

A record is: payload length (8 bytes, little-endian), masked CRC-32C of those 8
bytes (4), payload, masked CRC-32C of the payload (4). This is the TFRecord
framing, so common training loaders read the files. The payload holds the
token ids of one document, 2 bytes each if the vocabulary allows it, else 4.
The index (doc_id, file, offset, n_tokens, start) lets a loader fetch records
in any order.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.files import dealt_by_bytes, make_folder, open_file, task_file
from reviewlens.llm.segments import SegmentCache
from reviewlens.llm.words import text_chunks
from reviewlens.session import run_folder

_BLOCK = 512  # bytes whose checksums are taken at once


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of each byte value by its place in a block, and what each byte of a
    checksum becomes when a block follows it."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & 1, np.uint32(0x82F63B78), np.uint32(0))
    step = lambda x: (x >> np.uint32(8)) ^ table[x & np.uint32(255)]
    by_place = [table]
    for _ in range(_BLOCK - 1):
        by_place.append(step(by_place[-1]))
    shifted = np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(_BLOCK):
        shifted = step(shifted)
    return np.array(by_place[::-1]), shifted


_BY_PLACE, _SHIFTED = _crc_tables()


def masked_crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each piece of ``data``, every one at least 4 bytes long
    or empty."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // _BLOCK)
    last = np.cumsum(blocks)
    # Each piece fills whole blocks, with zeros in front, which change no checksum.
    laid = np.zeros(int(blocks.sum()) * _BLOCK, np.uint8)
    for start, size, end in zip(offsets.tolist(), sizes.tolist(), (last * _BLOCK).tolist()):
        laid[end - size:end] = data[start:start + size]
    full = sizes > 0
    laid[((last * _BLOCK - sizes)[full, None] + np.arange(4)).ravel()] ^= 0xFF  # stands for the initial value
    sums = np.zeros(int(blocks.sum()), np.uint32)
    for table, column in zip(_BY_PLACE, np.ascontiguousarray(laid.reshape(-1, _BLOCK).T)):
        sums ^= table[column]
    crc = np.zeros(len(sizes), np.uint32)
    for i in range(int(blocks.max(initial=0))):
        rows = np.flatnonzero(blocks > i)
        old = crc[rows]
        crc[rows] = sums[last[rows] - blocks[rows] + i]
        for j in range(4 if i else 0):
            crc[rows] ^= _SHIFTED[j][(old >> np.uint32(8 * j)) & np.uint32(255)]
    crc = np.where(full, ~crc, np.uint32(0))
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(payload: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The records of the payload's pieces, and the offset of each record."""
    sizes = np.diff(offsets)
    heads = sizes.astype("<u8").view(np.uint8)
    head_sums = masked_crc32c(heads, np.arange(len(sizes) + 1) * 8).astype("<u4").tobytes()
    sums, heads, whole = masked_crc32c(payload, offsets).astype("<u4").tobytes(), heads.tobytes(), memoryview(np.ascontiguousarray(payload))
    at = offsets.tolist()
    parts = [p for i in range(len(sizes)) for p in (heads[8 * i:8 * i + 8], head_sums[4 * i:4 * i + 4], whole[at[i]:at[i + 1]], sums[4 * i:4 * i + 4])]
    return b"".join(parts), np.concatenate([[0], np.cumsum(sizes + 16)])


def unframe(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Payload bytes and their offsets of records that start at ``places`` (the
    end of the last included). Raises ValueError if a length or checksum is wrong."""
    at = places.tolist()
    offsets = np.concatenate([[0], np.cumsum(np.diff(places) - 16)])
    payload = np.concatenate([np.zeros(0, np.uint8), *(data[a + 12:b - 4] for a, b in zip(at[:-1], at[1:]))])
    if frame(payload, offsets)[0] != data.tobytes():
        raise ValueError("a record's length or checksum is wrong")
    return payload, offsets


# A space before a further white space or the end belongs to a longer run, which byte-level BPE encodes as a whole.
_RUN = re.compile(r" (?=\s|\Z)")
_CUT = re.compile(r"(?<=\S) (?=\S)")
_loaded: dict[str, tuple[SegmentCache, int]] = {}


# How byte-level BPE cuts a text into words before it merges bytes, and its sign for each byte.
_WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SIGNS = np.zeros(256, "<u4")
_SIGNS[_PRINTED] = _PRINTED
_SIGNS[_SIGNS == 0] = 256 + np.arange(256 - len(_PRINTED))


class _WordCache(SegmentCache):
    """Encodes segments with a tokenizer's own model, each distinct word once and
    thousands of words in one call.

    A segment's key is its text without the space before it. Only a text's first
    segment has no such space; its key is its text after a space.
    """

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        super().__init__(self._words, 1_200_000)
        self.tokenizer, self.bare = tokenizer, Tokenizer(tokenizer.model)
        self.bare.pre_tokenizer = CharDelimiterSplit(" ")
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # bytes that each id stands for
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _words(self, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of keys that are one word each."""
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for i in range(0, len(keys), 5000):
            raw = np.frombuffer("\0".join([key[1:] if key[:1] == " " else " " + key for key in keys[i:i + 5000]]).encode(), np.uint8)
            signs = _SIGNS[raw]
            gaps = np.flatnonzero(raw == 0)
            signs[gaps] = 0x20  # where one word ends; no sign is a space
            found = np.array(self.bare.encode_batch_fast([signs.tobytes().decode("utf-32-le")], add_special_tokens=False)[0].ids, np.int32)
            word_ends = np.append(gaps - np.arange(len(gaps)), len(raw) - len(gaps))
            ids.append(found)
            lengths.append(np.diff(np.searchsorted(np.cumsum(self.sizes[found]), word_ends, "right"), prepend=0))
        return np.concatenate(ids), np.concatenate(lengths)

    def _add(self, keys: list[str]) -> None:
        words, cut, counts, parts = [], [], [], []
        joined = "\n".join(keys)
        special = [t for t in [*self.special, "\0"] if t in joined]
        for key in keys:
            if key.isalpha():
                words.append(key)
                continue
            text = key[1:] if key[:1] == " " else " " + key
            if special and any(t in text for t in special):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                self._store([key], np.array(ids, np.int32), np.array([len(ids)]))
                continue
            found = _WORDS.findall(text)
            if len(found) == 1:
                words.append(key)
            else:
                cut.append(key)
                counts.append(len(found))
                parts += found
        self._store(words, *self._words(words))
        if cut:
            ids, lengths = self._find([p[1:] if p[0] == " " and p[1:2] != " " else " " + p for p in parts])
            self._store(cut, ids, np.diff(np.append(0, np.cumsum(lengths))[np.cumsum(counts)], prepend=0))


def _tokenizer(path: str) -> tuple[SegmentCache, int]:
    if path not in _loaded:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        tokenizer = Tokenizer.from_file(path)
        _loaded[path] = _WordCache(tokenizer), tokenizer.get_vocab_size()
    return _loaded[path]


def token_ids(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, and each text's number of ids.

    Byte-level BPE never joins a character with a space after it, so a text is
    cut at single spaces and equal words are encoded once.
    """
    cache, _ = _tokenizer(path)
    segments, counts = [], []
    for text in texts:
        parts = (_CUT.split(text) if _RUN.search(text) else text.split(" ")) if text else []
        if parts:
            parts[0] = " " + parts[0]
        segments += parts
        counts.append(len(parts))
    ids, lengths = cache(segments)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


def _writer(folder: str, path: str, end_id: int):
    def write(batches):
        name, at, rows = None, 0, []
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                if name is None:
                    name = task_file(folder, ".tokens")
                    file = open_file(name, "wb")
                ids, counts = token_ids(batch.column(1).slice(row, len(offsets) - 1).fill_null("").to_pylist(), path)
                width = 2 if max(_tokenizer(path)[1], end_id + 1) <= 1 << 16 else 4
                ends = np.cumsum(counts + 1)
                out = np.full(int(ends[-1]), end_id, f"<u{width}")
                own = np.ones(len(out), bool)
                own[ends - 1] = False
                out[own] = ids
                raw, places = frame(out.view(np.uint8), np.concatenate([[0], ends]) * width)
                file.write(raw)
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array([name] * n), pa.array(places[:-1] + at), pa.array(np.diff(places)), pa.array(counts + 1), pa.array([width] * n, pa.int32())],
                    names=["doc_id", "file", "offset", "size", "n_tokens", "id_bytes"])
                at += len(raw)
        if name is not None:
            file.close()
    return write


def write_token_records(docs: DataFrame, tokenizer_path: str, end_id: int = 0, folder: str | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write each text's ids and ``end_id`` as a record, in ascending id order,
    and return the offset index: doc_id, file, offset, size (of the record),
    n_tokens, id_bytes, start (ids of all documents before this one).

    A null or empty text gives a record that holds ``end_id`` alone. Ids of
    documents must be unique. ``tokenizer_path`` names a byte-level BPE file of
    the tokenizers library that every machine can read.
    """
    folder = make_folder(folder or run_folder(docs.sparkSession, "token-records"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.mapInArrow(_writer(folder, tokenizer_path, end_id),
                                      "doc_id long, file string, offset long, size long, n_tokens long, id_bytes int"), "token-index")
    # One row for each file, so the window over all of them stays small.
    before = index.groupBy("file").agg(F.sum("n_tokens").alias("n")) \
        .select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("offset")) - F.col("n_tokens")
    return index.withColumn("inside", inside).join(before, "file") \
        .select("doc_id", "file", "offset", "size", "n_tokens", "id_bytes", (F.col("before") + F.col("inside")).alias("start"))


def read_records(table: pa.Table, limit: int = 1 << 23):
    """(row numbers, ids, id offsets) of the index rows of ``table``; neighbouring
    records are read at once, about ``limit`` bytes at a time."""
    table = table.append_column("row", pa.array(np.arange(len(table)))).sort_by([("file", "ascending"), ("offset", "ascending")])
    names, rows = table["file"].to_pylist(), table["row"].to_numpy()
    starts, sizes, widths = (table[c].to_numpy() for c in ("offset", "size", "id_bytes"))
    i = 0
    while i < len(names):
        j = i + 1
        while j < len(names) and names[j] == names[i] and starts[j] == starts[j - 1] + sizes[j - 1] and starts[j] - starts[i] < limit:
            j += 1
        with open_file(names[i]) as file:
            file.seek(int(starts[i]))
            data = np.frombuffer(file.read(int(starts[j - 1] + sizes[j - 1] - starts[i])), np.uint8)
        payload, offsets = unframe(data, np.append(starts[i:j], starts[j - 1] + sizes[j - 1]) - starts[i])
        yield rows[i:j], payload.view(f"<u{widths[i]}"), offsets // widths[i]
        i = j


def _checksums(batches):
    for batch in batches:
        sums = np.zeros(len(batch), np.int64)
        counts = np.zeros(len(batch), np.int64)
        for rows, ids, offsets in read_records(pa.Table.from_batches([batch])):
            raw = memoryview(ids.astype("<u4").view(np.uint8))
            sums[rows] = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            counts[rows] = np.diff(offsets)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(counts), pa.array(sums)],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def record_checksums(index: DataFrame) -> DataFrame:
    """Read back every record of ``index``: doc_id, start, n_tokens and the CRC-32
    of its ids as little-endian 32-bit integers."""
    return dealt_by_bytes(index).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
