"""Word lookups and sentiment over whole Arrow batches of texts and token arrays.

All tokens of a batch lie in one array. Each is looked up once in a hashed word
table, and the rules are applied to all tokens at once with numpy. Texts come with
their tokens already set apart by spaces (``functions.text``), since strings reach
Python much faster than arrays of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def places(words, tokens: pa.Array) -> np.ndarray:
    """Each token's place in ``words``, or their number if it isn't there."""
    words = pa.array(words, tokens.type)
    return pc.fill_null(pc.index_in(tokens, value_set=words), len(words)).to_numpy(zero_copy_only=False)


def starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row of each element, its place there, and all elements in one array."""
    lengths = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lists)), lengths)
    return rows, np.arange(len(rows)) - starts(lengths)[rows], lists.flatten()


def _ascii_table(replaced: dict[str, str], other: str) -> bytes:
    """What each byte becomes: letters lower-case, digits and parts of other characters
    themselves, all else as ``replaced`` says or ``other``."""
    return bytes(b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else replaced.get(chr(b), other)) for b in range(256))


WORDS = _ascii_table({}, " ")
SENTENCES = _ascii_table(dict.fromkeys(".!?\n", "\n") | dict.fromkeys(" \t\v\f\r", " "), "-")


def recoded(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` with each byte replaced by that of ``table``, all in one pass."""
    valid, offsets, data = texts.buffers()
    changed = data and pa.py_buffer(data.to_pybytes().translate(table))
    return pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, changed], offset=texts.offset)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The text of each word, and all words, of texts whose words are set apart by spaces."""
    rows, _, words = flat(pc.split_pattern(texts, " "))
    there = pc.not_equal(pc.binary_length(words), 0)
    return rows[there.to_numpy(zero_copy_only=False)], words.filter(there)


def with_lemmas(tokens: pa.Array, lemmas: dict[str, str]) -> pa.Array:
    found = places(list(lemmas), tokens)
    values = pa.array([*lemmas.values(), None], tokens.type).take(pa.array(found))
    return pc.coalesce(values, tokens)


def normalised(text: Column, dropped: list[str], lemmas: dict[str, str]) -> Column:
    """The words of ``text`` (see ``spaced_tokens``) without the ``dropped`` ones, each
    replaced by its lemma."""
    def run(texts: pa.Array) -> pa.Array:
        rows, words = split_words(recoded(texts, WORDS))
        kept = places(dropped, words) == len(dropped)
        return pa.ListArray.from_arrays(starts(np.bincount(rows[kept], minlength=len(texts))), with_lemmas(words.filter(pa.array(kept)), lemmas))

    return F.arrow_udf(run, "array<string>")(text)


SUMS = "s double, pos double, neg double, neu double"


def _summing(valences: dict[str, float], boosts: dict[str, float], negations: dict[str, float], contrasts: dict[str, float],
             scales: tuple, before_contrast: float, stress: float = 0.0):
    """A function from the row of each token, the tokens of all rows and the number of rows
    to the rows' structs (s, pos, neg, neu) by the rules of ``sentiment``. It may also
    get a function that tells which of some tokens' valences grow by ``stress``."""
    words = sorted({*valences, *boosts, *negations, *contrasts})
    table = lambda found, default: np.array([found.get(w, default) for w in words] + [default], np.float64)
    value, boost, negation = table(valences, 0.0), table(boosts, 0.0), table(negations, 1.0)
    contrast, after_contrast = table(dict.fromkeys(contrasts, 1.0), 0.0) > 0, max(contrasts.values(), default=1.0)

    def sums(rows, tokens, n, stressed=None):
        at = np.arange(len(rows)) - starts(np.bincount(rows, minlength=n))[rows]
        found = places(words, tokens)

        def earlier(x: np.ndarray, distance: int, default: float) -> np.ndarray:
            return np.where(at < distance, default, np.concatenate([np.full(distance, default), x])[:len(x)])

        v = value[found]
        if stressed is not None:
            felt = np.flatnonzero(v)
            felt = felt[stressed(felt)]
            v[felt] += np.sign(v[felt]) * stress
        b, g = ([earlier(x[found], d, default) for d in (1, 2, 3)] for x, default in ((boost, 0.0), (negation, 1.0)))
        v = (v + np.sign(v) * (b[0] * scales[0] + b[1] * scales[1] + b[2] * scales[2])) * (g[0] * g[1] * g[2])
        first, turns = np.full(n, -1), np.flatnonzero(contrast[found])[::-1]
        first[rows[turns]] = at[turns]
        first = first[rows]
        v = v * np.where((first < 0) | (at == first), 1.0, np.where(at < first, before_contrast, after_contrast))
        total = lambda x: pa.array(np.bincount(rows, x, n).astype(np.float64))
        return pa.StructArray.from_arrays([total(v), total(np.where(v > 0, v + 1, 0.0)), total(np.where(v < 0, 1 - v, 0.0)), total(v == 0)],
                                          names=["s", "pos", "neg", "neu"])

    return sums


def valence_sums(tokens: Column, rules: tuple) -> Column:
    """struct(s, pos, neg, neu) of each token array by the ``rules`` of ``sentiment``."""
    sums = _summing(*rules)

    def run(lists: pa.Array) -> pa.Array:
        rows, _, found = flat(lists)
        return sums(rows, found, len(lists))

    return F.arrow_udf(run, SUMS)(tokens)


def written_sums(written: Column, mixed: Column, rules: tuple, stress: float) -> Column:
    """The same for texts whose words are set apart by spaces. If a text is ``mixed``, the
    valences of its words in capitals grow by ``stress``."""
    sums = _summing(*rules, stress)

    def run(texts: pa.Array, lowered: pa.Array, mixed: pa.Array) -> pa.Array:
        rows, words = split_words(texts)
        marked = pc.fill_null(mixed, False).to_numpy(zero_copy_only=False)

        def in_capitals(at: np.ndarray) -> np.ndarray:
            return marked[rows[at]] & pc.match_substring_regex(words.take(pa.array(at)), r"^[\p{Lu}']+$").to_numpy(zero_copy_only=False)

        return sums(rows, split_words(lowered)[1], len(texts), in_capitals)

    return F.arrow_udf(run, SUMS)(written, F.lower(written), mixed)


def aspect_sums(found: Column, aspects: tuple[str, ...], rules: tuple) -> Column:
    """For each of ``aspects`` the struct of ``valence_sums`` over the phrases of its
    ``mentions``, joined in order."""
    sums = _summing(*rules)

    def run(lists: pa.Array) -> pa.Array:
        rows, _, each = flat(lists)
        mention, _, words = flat(pc.struct_field(each, "phrase"))
        rows, aspect = rows[mention], places(aspects, pc.struct_field(each, "aspect"))[mention]
        return pa.StructArray.from_arrays([sums(rows[aspect == i], words.filter(pa.array(aspect == i)), len(lists)) for i in range(len(aspects))],
                                          names=list(aspects))

    return F.arrow_udf(run, ", ".join(f"{a} struct<{SUMS.replace(' ', ':').replace(',:', ',')}>" for a in aspects))(found)


MENTIONS = "array<struct<sentence_idx:int,token_idx:int,aspect:string,term:string,phrase:array<string>>>"


def mentions(sentences: Column, lemmas: dict[str, str], aspects: dict[str, str], opinions: list[str], window: int) -> Column:
    """Aspect terms in a text whose ``sentences`` are lines (see ``sentence_lines``), each with the opinion words
    at most ``window`` tokens away in its sentence. Hyphens and spaces part the words;
    a line of spaces only is no sentence."""
    terms = [t for t, aspect in aspects.items() if aspect is not None]

    def run(lists: pa.Array) -> pa.Array:
        text, _, lines = flat(pc.split_pattern(recoded(lists, SENTENCES), "\n"))
        real = pc.not_equal(pc.binary_length(pc.utf8_trim(lines, " ")), 0)
        text, lines = text[real.to_numpy(zero_copy_only=False)], lines.filter(real)
        number = np.arange(len(text)) - starts(np.bincount(text, minlength=len(lists)))[text]
        sentence, words = split_words(recoded(lines, WORDS))
        rows = text[sentence]
        lemma = with_lemmas(words, lemmas)
        aspect = places(terms, lemma)
        hits = np.flatnonzero(aspect < len(terms))
        near = hits[:, None] + np.arange(-window, window + 1)
        inside = (near >= 0) & (near < len(words))
        near = np.where(inside, near, hits[:, None])
        said = inside & (sentence[near] == sentence[hits][:, None]) & ((near == hits[:, None]) | (places(opinions, words) < len(opinions))[near])
        counts = np.bincount(rows, minlength=len(lists))
        columns = {"sentence_idx": pa.array(number[sentence[hits]].astype(np.int32)), "token_idx": pa.array((hits - starts(counts)[rows[hits]]).astype(np.int32)),
                   "aspect": pa.array([aspects[t] for t in terms], pa.string()).take(pa.array(aspect[hits])), "term": lemma.take(pa.array(hits)),
                   "phrase": pa.ListArray.from_arrays(starts(said.sum(axis=1)), words.take(pa.array(near[said])))}
        found = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
        return pa.ListArray.from_arrays(starts(np.bincount(rows[hits], minlength=len(lists))), found)

    return F.arrow_udf(run, MENTIONS)(sentences)
