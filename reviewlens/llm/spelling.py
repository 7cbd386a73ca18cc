"""Spelling variants: rare words grouped under a much more common word one edit away.

A word and a variant with one inserted, deleted or replaced character share the
word's first half or its second half. An FM-index over the delimited vocabulary
therefore matches one half exactly and extends across the other, allowing one
error; it is built in both reading directions, one for each half. A state of the
search is an interval of suffix ranks, and all words of a block advance at once.

Words meet only where they share their first or their last three characters. A
frequent beginning or ending is cut into pieces, each pair of which is a group of
its own, so no task holds more than two pieces.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.words import ragged

letter_runs = re.compile("[a-zÀ-ÿ]+").findall
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lower_letters(text: str) -> str:
    """``text`` with a-z for A-Z; other letters stay."""
    return text.encode().translate(_LOWER).decode()


class SuffixRanks:
    """An FM-index of distinct words that reads them from their first character on.

    The words are stored backwards, each between delimiters, since an FM-index
    extends a match to the left. An interval [low, high) of suffix ranks stands
    for all places where the characters read so far occur after a delimiter.
    """

    def __init__(self, words: list[str]):
        text = "\0" + "\0".join(word[::-1] for word in words) + "\0"
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.alphabet, data = np.unique(codes, return_inverse=True)
        n = len(data)
        # Suffix ranks by doubling the length that is compared; the text counts as a ring.
        rank, width = data.astype(np.int64), 1
        while True:
            keys = rank * n + np.roll(rank, -width)
            order = np.argsort(keys, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
            rank = np.empty(n, np.int64)
            rank[order] = new
            if new[-1] == n - 1 or width >= n:
                break
            width *= 2
        self.n = n
        self.before = data[order - 1]  # the character before each suffix, by rank
        self.steps = np.sort(self.before * n + np.arange(n))
        ends = np.flatnonzero(data == 0)
        self.word_at = np.full(n, -1)  # of the delimiter that ends a stored word, by rank
        self.word_at[rank[ends[:-1]]] = np.arange(len(words))

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Characters of all words one after the other (-1 if the index lacks
        one), and where each word starts."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        places = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[places] == codes, places, -1), np.concatenate([[0], np.cumsum([len(w) for w in words])])

    def extend(self, low: np.ndarray, high: np.ndarray, character: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more character; empty ones where it doesn't occur."""
        return np.searchsorted(self.steps, character * self.n + low), np.searchsorted(self.steps, character * self.n + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character but the delimiter by which an interval can be extended:
        the interval's number and the character."""
        wide = high - low > len(self.alphabet)
        narrow = np.flatnonzero(~wide)
        sizes = (high - low)[narrow]
        owner, character = np.repeat(narrow, sizes), self.before[ragged(low[narrow], sizes)]
        rest = np.flatnonzero(wide)
        owner = np.concatenate([owner, np.repeat(rest, len(self.alphabet))])
        character = np.concatenate([character, np.tile(np.arange(len(self.alphabet)), len(rest))])
        pairs = np.unique(owner * len(self.alphabet) + character)
        owner, character = pairs // len(self.alphabet), pairs % len(self.alphabet)
        return owner[character > 0], character[character > 0]


def near_words(indexed: list[str], queries: list[str], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query number, indexed number) of the pairs that differ by one inserted,
    deleted or replaced character after the query's first ``halves`` ones. A pair
    may come more than once."""
    index = SuffixRanks(indexed)
    codes, starts = index.codes(queries)
    ends = starts[1:]
    # States without an error, then those with one: query, next character, interval.
    query, at = np.arange(len(queries)), starts[:-1]
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(indexed) + 1)
    changed = [np.zeros(0, np.int64)] * 4
    found = []

    def advance(query, at, low, high):
        ok = codes[at] >= 0
        query, at, low, high = query[ok], at[ok], low[ok], high[ok]
        low, high = index.extend(low, high, codes[at])
        ok = low < high
        return query[ok], at[ok] + 1, low[ok], high[ok]

    while len(query) or len(changed[0]):
        free = np.flatnonzero(at - starts[query] >= halves[query])
        owner, character = index.branches(low[free], high[free])
        owner = free[owner]
        more = index.extend(low[owner], high[owner], character)
        inside = at[owner] < ends[query[owner]]
        replaced = inside & (codes[np.minimum(at[owner], len(codes) - 1)] != character)
        deleted = free[at[free] < ends[query[free]]]
        changed = [np.concatenate(x) for x in zip(
            changed, (query[owner], at[owner], *more),  # one character more than the query
            (query[owner[replaced]], at[owner[replaced]] + 1, more[0][replaced], more[1][replaced]),
            (query[deleted], at[deleted] + 1, low[deleted], high[deleted]))]
        done = changed[1] == ends[changed[0]]
        first, last = index.extend(changed[2][done], changed[3][done], np.zeros(int(done.sum()), np.int64))
        hit = first < last
        found.append((changed[0][done][hit], index.word_at[first[hit]]))
        changed = advance(*(x[~done] for x in changed))
        going = at < ends[query]
        query, at, low, high = advance(query[going], at[going], low[going], high[going])
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Near pairs of one group: its queries against its indexed words."""
    backwards = bool(group["side"].iloc[0])
    indexed, queries = group[group["indexed"]], group[~group["indexed"]]
    if not len(indexed) or not len(queries):
        return pd.DataFrame({"word": [], "near": [], "near_n": []}).astype({"word": str, "near": str, "near_n": "int64"})
    read = (lambda words: [w[::-1] for w in words]) if backwards else list
    lengths = queries["word"].str.len().to_numpy()
    a, b = near_words(read(indexed["word"]), read(queries["word"]), lengths - lengths // 2 if backwards else lengths // 2)
    return pd.DataFrame({"word": queries["word"].to_numpy()[a], "near": indexed["word"].to_numpy()[b], "near_n": indexed["n"].to_numpy()[b]})


def near_pairs(words: DataFrame, piece: int) -> DataFrame:
    """(word, near, near_n) of all pairs of ``words`` (word, n) with one edit
    between them, in both orders. Words are distinct and have at least 6
    characters, so that each half has the 3 by which they are grouped."""
    buckets = -(-words.count() // piece) or 1
    sides = words.select("word", "n", F.inline(F.array(*(F.struct(F.lit(side).alias("side"), key.alias("key"))
                                                         for side, key in enumerate((F.substring("word", 1, 3), F.expr("right(word, 3)")))))))
    sizes = sides.groupBy("side", "key").agg(F.ceil(F.count("*") / piece).alias("pieces"))
    # A key of one piece shares a bucket with others; a frequent one has a group for each pair of its pieces.
    placed = sides.join(sizes, ["side", "key"]).select(
        "word", "n", "side", F.when(F.col("pieces") == 1, F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("string")).otherwise(F.concat(F.lit("="), "key")).alias("bucket"),
        F.pmod(F.xxhash64("word"), "pieces").alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("other"))
    return placed.select("word", "n", "side", "bucket", F.inline(F.expr(
        "array(struct(own AS i, other AS j, true AS indexed), struct(other AS i, own AS j, false AS indexed))"))) \
        .groupBy("side", "bucket", "i", "j").applyInPandas(_pairs, "word string, near string, near_n long").distinct()


def word_counts(docs: DataFrame, text_col: str = "text", most: int = 200_000) -> DataFrame:
    """(word, n) of the runs of Latin letters in all texts. A-Z count as a-z,
    other capitals stand for themselves. A task counts up to ``most`` distinct
    words before it hands them on."""
    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(letter_runs(lower_letters(text.as_py() or "")))
                if len(counts) >= most:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, text_col: str = "text", piece: int = 50_000) -> DataFrame:
    """word, form, root, n, n_near, form_n of each word of ``docs`` with at least
    ``least_length`` (6 or more) characters and ``least_count`` occurrences.

    Two words are near if one inserted, deleted or replaced character makes one
    of the other. A word's form is its most frequent near word (ties: the first in
    code-point order), if that is at least ``ratio`` (2 or more) times as frequent;
    root is where following forms ends, the word itself if it has none. n_near
    counts the near words, form_n is the form's n.

    A task indexes at most about ``piece`` words. Null and empty texts have no words, repeated rows count each time, an empty
    table gives an empty result, and other columns play no part.
    """
    if least_length < 6 or ratio < 2:
        raise ValueError("words need at least 6 characters, and forms twice the occurrences")
    words = stored(word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = near_pairs(words, piece).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    linked = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "forms")
    # Each round doubles the steps that a root is ahead; n grows with every step, so few are needed.
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
