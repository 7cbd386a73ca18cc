"""Exact byte-pair encoding by backtracking, for vocabularies that mark word ends.

An Aho-Corasick automaton finds every token at every place of a word. The word is
then read from its end: the longest token that ends there is taken if it is
compatible with the token after it, else the next shorter one; where none is left,
the last choice is undone. Two tokens are compatible if merging would never join
parts of both. A sequence of compatible neighbours is the one that merging gives,
so no place is ever entered twice and the work grows with the length of the word.
"""

from __future__ import annotations

import json
import re
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.segments import SegmentCache
from reviewlens.llm.words import text_chunks

_END = "\0"  # stands for the vocabulary's word-end mark; no token holds it otherwise
_KNOWN = 400_000  # words and token pairs remembered by a worker
_SPACE = re.compile("[ \t-\r]+")
_OTHER_SPACE = re.compile("[\x1c-\x1f]")  # spaces for Python, but not for the tokenizer
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}  # byte signs that aren't the byte's own character


class MergeEncoder:
    """Encodes and decodes as the tokenizers library does with the file at
    ``path``: a BPE model over byte signs with an ``end_of_word_suffix``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, mark = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        # How each token is made, and the rank at which a pair of tokens is joined.
        self.parts, self.ranks = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            self.ranks[pair] = rank
            self.parts[ids[left + right]] = (*pair, rank)
        self.sizes = [0] * self.tokenizer.get_vocab_size()
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            text = token.removesuffix(mark) + _END if token.endswith(mark) else token
            self.sizes[i] = len(text)
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        # The longest token that ends where another one does, but starts later.
        self.shorter = [-1] * len(self.sizes)
        for token, i in ids.items():
            text = token.removesuffix(mark) + _END if token.endswith(mark) else token
            self.shorter[i] = max(((self.sizes[t], t) for last, t in self.automaton.iter(text) if last == len(text) - 1 and t != i), default=(0, -1))[1]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(len(self.sizes))], pa.large_string())
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        self.cache = SegmentCache(self._segments)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging keeps the two tokens apart. Each token at the right edge
        of ``left`` exists until a merge inside ``left`` uses it up, likewise at the
        left edge of ``right``; no merge may join two of them before that. Of
        equal merges, the one further left comes first."""
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        apart, a, a_until = True, left, inf
        while apart and a is not None:
            b, b_until = right, inf
            while b is not None:
                rank = self.ranks.get((a, b), inf)
                if rank < a_until and rank <= b_until:
                    apart = False
                    break
                b, _, b_until = self.parts.get(b, (None, None, inf))
            _, a, a_until = self.parts.get(a, (None, None, inf))
        if len(self.compatible) >= _KNOWN:
            self.compatible.clear()
        self.compatible[left, right] = apart
        return apart

    def merge(self, word: str) -> list[int]:
        """Token ids of one word, given in byte signs."""
        text = word + _END
        found = list(self.automaton.iter(text))
        found.reverse()  # of the tokens with the same end, the longest comes last and stays
        untried = dict(found)
        at, path, last = len(text) - 1, [], None
        while at >= 0:
            token = untried[at]
            while token >= 0 and last is not None and not self.fits(token, last):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                untried[at] = self.shorter[token]
                at -= self.sizes[token]
                last = token
            else:
                untried[at] = -1
                at += self.sizes[path.pop()]
                last = path[-1] if path else None
        return path[::-1]

    def _cut(self, segment: str) -> list[str]:
        """The words of a text without added tokens, in byte signs."""
        if segment.isprintable() and max(segment) < "\u0250":  # composed already, and lower case has no special rules
            lower = segment.lower()
            words = [lower] if lower.isalpha() else self.word_pattern.findall(lower)
            return words if lower.isascii() else [word.encode().decode("latin-1").translate(_SIGNS) for word in words]
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(segment))]

    def _segment(self, segment: str) -> list[int]:
        ids = []
        for part in filter(None, self.added_pattern.split(segment)) if "<" in segment and self.added_pattern else [segment]:
            if part in self.added:
                ids.append(self.added[part])
                continue
            for word in self._cut(part):
                own = self.words.get(word)
                if own is None:
                    own = self.words[word] = self.merge(word)
                ids += own
        return ids

    def _segments(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.words) >= _KNOWN:
            self.words.clear()
        found = list(map(self._segment, segments))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())), lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and each text's number of ids.

        White space belongs to no word, so texts are cut there and equal
        stretches are encoded once."""
        segments, counts = [], []
        for text in texts:
            parts = list(filter(None, _SPACE.split(text))) if _OTHER_SPACE.search(text) else text.split()
            segments += parts
            counts.append(len(parts))
        ids, lengths = self.cache(segments)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The tokens of each text joined by spaces, special ones included. The
        vocabulary is a table of offsets into the bytes of all tokens."""
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return pc.binary_join(pa.LargeListArray.from_arrays(ends, self.tokens.take(pa.array(ids))), pa.scalar(" ", pa.large_string()))


_loaded: dict[str, MergeEncoder] = {}


def encode_merges(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ids and decoded (the text that the ids decode to) per row of ``docs``.

    A null text counts as empty; empty and blank texts have no ids and decode to
    an empty text. Repeated rows give repeated results, an empty table an empty
    one, and other columns of ``docs`` play no part. Every machine must be able to
    read ``path``, a file of the tokenizers library.
    """
    def encode(batches):
        if path not in _loaded:
            _loaded[path] = MergeEncoder(path)
        encoder = _loaded[path]
        for batch in batches:
            for row, _, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                ids, lengths = encoder.encode(batch.column(1).slice(row, n).fill_null("").to_pylist())
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.ListArray.from_arrays(ends, pa.array(ids)), encoder.decode(ids, lengths).cast(pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, decoded string")
