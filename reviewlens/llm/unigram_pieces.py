"""SentencePiece encoding and decoding with a unigram model.

A text gets a white-space marker in place of each space and one in front.
Each stretch from a marker to the next is cut into the pieces with the highest
sum of log scores: a double-array trie finds all pieces at all positions, and a
Viterbi pass picks the best path. Both run over all new stretches of a batch at
once. Characters that no piece covers become byte pieces.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.segments import SegmentCache
from reviewlens.llm.words import ragged, text_chunks

MARKER = "▁"


def double_array(pieces: list[bytes], values: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, value) of a trie: the child of state s by byte b is
    base[s] + b, if check there is s. value is -1 where no piece ends."""
    children: list[dict[int, int]] = [{}]
    ends = {}
    for piece, value in zip(pieces, values):
        node = 0
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        ends[node] = value
    size = 2 * len(children) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[0] = False
    state = {0: 0}
    lowest = 1
    for node in range(len(children)):
        at = state[node]
        value[at] = ends.get(node, -1)
        if not children[node]:
            continue
        codes = np.array(sorted(children[node]))
        while not free[lowest]:
            lowest += 1
        spots = np.flatnonzero(free[lowest:size - 512]) + lowest - codes[0]
        spots = spots[spots >= 0]
        for i in range(0, len(spots), 256):
            fits = free[spots[i:i + 256, None] + codes].all(axis=1)
            if fits.any():
                start = int(spots[i + int(fits.argmax())])
                break
        base[at] = start
        for code in codes.tolist():
            state[children[node][code]] = start + code
            check[start + code] = at
            free[start + code] = False
    last = int(np.flatnonzero(~free)[-1]) + 257
    return base[:last], check[:last], value[:last]


@dataclass
class UnigramModel:
    """Pieces with log scores. ``byte_ids`` holds the ids of the 256 byte pieces."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    ordinary: np.ndarray  # ids of pieces that encoding may choose

    def __post_init__(self):
        raw = [p.encode() for p in self.pieces]
        self.base, self.check, self.value = double_array([raw[i] for i in self.ordinary], self.ordinary.tolist())
        self.unknown = float(self.scores[self.ordinary].min()) - 10  # score of a character without a piece
        texts = [p.replace(MARKER, " ").encode() for p in self.pieces]
        usable = set(self.ordinary.tolist())
        texts = [t if i in usable else b"" for i, t in enumerate(texts)]
        for byte, i in enumerate(self.byte_ids.tolist()):
            texts[i] = bytes([byte])
        self.piece_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.piece_ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        self._cache = None

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """The pieces of a SentencePiece model file with byte fallback.

        A unigram model keeps its scores. A BPE model has merge ranks instead;
        they become log probabilities by Zipf's law, log(1 / (rank + 2.7)) less
        a constant that makes the probabilities add up to 1.
        """
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = np.array([p.type for p in model.pieces])
        scores = np.array([p.score for p in model.pieces])
        ordinary = np.flatnonzero(kinds == 1)
        if model.trainer_spec.model_type == 2:
            ranks = np.zeros(len(kinds))
            ranks[ordinary[np.argsort(-scores[ordinary], kind="stable")]] = np.arange(len(ordinary))
            weights = 1 / (ranks + 2.7)
            scores = np.log(weights / weights[ordinary].sum()).astype(np.float32).astype(float)
        pieces = [p.piece for p in model.pieces]
        places = {int(p[3:5], 16): i for i, p in enumerate(pieces) if kinds[i] == 6}
        return cls(pieces, scores, np.array([places[b] for b in range(256)]), ordinary)

    def __getstate__(self):
        return self.__dict__ | {"_cache": None}

    def _best_paths(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all segments one after the other, and how many each has. A
        segment's leading space is implied."""
        raw = [(" " + s).replace(" ", MARKER).encode() for s in segments]
        sizes = np.array([len(r) for r in raw])
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(raw)), sizes)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.append(chars[1:], len(data))
        # All pieces at all characters: (start, end, id), by one trie step after the other.
        start, at, state, stop = chars, chars, np.zeros(len(chars), np.int32), ends[owner[chars]]
        found = []
        while len(at):
            child = self.base[state] + data[at]
            ok = self.check[child] == state
            start, at, state, stop = start[ok], at[ok] + 1, child[ok], stop[ok]
            hit = self.value[state] >= 0
            found.append((start[hit], at[hit], self.value[state[hit]]))
            more = at < stop
            start, at, state, stop = start[more], at[more], state[more], stop[more]
        edges = [np.concatenate(x) for x in zip(*found)]
        alone = np.zeros(len(data) + 1, bool)
        one = edges[1] == after[np.searchsorted(chars, edges[0])]
        alone[edges[0][one]] = True
        lost = ~alone[chars]
        start = np.concatenate([edges[0], chars[lost]])
        end = np.concatenate([edges[1], after[lost]])
        piece = np.concatenate([edges[2], np.full(int(lost.sum()), -1, np.int32)])
        score = np.where(piece >= 0, self.scores[piece], self.unknown)
        weight = np.where(piece >= 0, 1, end - start)  # ids that the edge gives
        # Viterbi: edges by their end within the segment; each segment has one more node than bytes.
        segment = owner[start]
        first = (ends - sizes)[segment]
        reach = end - first
        order = np.argsort(reach.astype(np.uint16) if reach.max(initial=0) < 1 << 16 else reach, kind="stable")
        a, b, score, weight, reach = (x[order] for x in (start + segment, end + segment, score, weight, reach))
        nodes = len(data) + len(raw)
        best, back, count = np.full(nodes, -np.inf), np.full(nodes, -1), np.zeros(nodes, np.int64)
        best[ends - sizes + np.arange(len(raw))] = 0
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(reach)) + 1, [len(reach)]])
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            total = best[a[i:j]] + score[i:j]
            np.maximum.at(best, b[i:j], total)
            won = np.flatnonzero(total == best[b[i:j]]) + i
            back[b[won]] = won
            count[b[won]] = count[a[won]] + weight[won]
        node = ends + np.arange(len(raw))
        lengths = count[node]
        out = np.zeros(int(lengths.sum()), np.int32)
        base = np.cumsum(lengths) - lengths
        edge = back[node]
        while len(edge):
            place, ids, width = base + count[b[edge]] - weight[edge], piece[order[edge]], weight[edge]
            known = ids >= 0
            out[place[known]] = ids[known]
            out[ragged(place[~known], width[~known])] = self.byte_ids[data[ragged(start[order[edge[~known]]], width[~known])]]
            edge = back[a[edge]]
            more = edge >= 0
            edge, base = edge[more], base[more]
        return out, lengths

    def _paths(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self._best_paths(segments[i:i + 20_000]) for i in range(0, len(segments), 20_000)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and each text's number of ids.
        An empty text has none."""
        if self._cache is None:
            self._cache = SegmentCache(self._paths)
        segments, counts = [], []
        for text in texts:
            # No piece has a marker after another character, so a text may be cut before each run of spaces.
            parts = ([s[1:] for s in re.findall(" +[^ ]*", " " + text)] if "  " in text or text[0] == " " else text.split(" ")) if text else []
            segments += parts
            counts.append(len(parts))
        ids, lengths = self._cache(segments)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts and the offset of each; markers become spaces, and
        the one in front of a text goes."""
        starts = self.piece_ends[ids]
        sizes = self.piece_ends[ids + 1] - starts
        data = self.piece_bytes[ragged(starts, sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])]
        keep = np.ones(len(data), bool)
        keep[ends[:-1][lengths > 0]] = False
        return data[keep], ends - np.concatenate([[0], np.cumsum(lengths > 0)])


def encode_pieces(docs: DataFrame, model: UnigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_pieces, ids, ids_crc32 (of the ids as little-endian 32-bit
    integers), round_trip (decoding gives the text again) per row of ``docs``.

    Null and empty texts have no pieces. Only a text that holds the marker
    character itself doesn't decode to the same text: it comes back as a space.
    """
    def encode(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                ids, lengths = model.encode(batch.column(1).slice(row, n).fill_null("").to_pylist())
                back, at = model.decode(ids, lengths)
                at, ends = at.tolist(), np.concatenate([[0], np.cumsum(lengths)])
                whole, got, raw = memoryview(data), memoryview(back), memoryview(ids.astype("<u4").view(np.uint8))
                spans = offsets.tolist()
                cuts = (4 * ends).tolist()
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), pa.array(lengths), pa.ListArray.from_arrays(ends.astype(np.int32), ids),
                    pa.array([zlib.crc32(raw[cuts[i]:cuts[i + 1]]) for i in range(n)], pa.int64()),
                    pa.array([whole[spans[i]:spans[i + 1]] == got[at[i]:at[i + 1]] for i in range(n)])],
                    names=["doc_id", "n_pieces", "ids", "ids_crc32", "round_trip"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, ids_crc32 long, round_trip boolean")
