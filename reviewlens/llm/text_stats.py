"""Counts per text that quality rules and quality models share."""

from __future__ import annotations

import numpy as np

from reviewlens.llm.words import mix, span_hashes, window_hashes, word_spans

_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per key: does it occur twice or more in its row; is there an earlier one?"""
    keys = mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return often, later


def text_stats(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """For each row of a chunk: n_words; word_chars (code points in words);
    n_symbols (characters of #*$%&|<>); n_dup_lines (lines with a word that
    equal an earlier line); n_repeat_words (words in three-word windows that
    the row holds twice or more); n_lines (lines with a word)."""
    starts, ends, first = word_spans(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    windows = window_hashes(span_hashes(data, starts, ends), 3)
    whole = row[2:] == row[:len(windows)]
    often = np.zeros(len(starts) + 2, bool)
    found = np.flatnonzero(whole)
    found = found[_repeated(windows[found], row[found])[0]]
    for i in range(3):
        often[found + i] = True
    line_starts, line_ends, first_line = word_spans(data, offsets, _NEWLINE)
    line_row = np.repeat(np.arange(len(offsets) - 1), np.diff(first_line))
    full = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends, line_row = line_starts[full], line_ends[full], line_row[full]
    later = _repeated(span_hashes(data, line_starts, line_ends), line_row)[1]
    n = len(offsets) - 1
    return {"n_words": np.diff(first), "word_chars": _sums(chars[ends] - chars[starts], first), "n_symbols": _sums(_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(line_row[later], minlength=n), "n_repeat_words": _sums(often[:len(starts)], first),
            "n_lines": np.bincount(line_row, minlength=n)}
