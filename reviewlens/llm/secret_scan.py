"""Secrets in texts: fixed patterns, and a character network for the rest.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings; what they find always counts. Every other long run of key
characters is a candidate. A convolutional network over its characters and the
text around it decides, with a threshold that keeps a given share of known
findings. It slides over the whole candidate and its highest score counts,
so a key at the end of a long address is seen too.

The network learns from what the patterns find, and from the same and ordinary places
with a random key in each. Its examples of harmless strings are ordinary words, apart and
joined as in names and paths. Candidates themselves are never examples: an unknown
key among them would teach it to reject such keys. Half of the training windows hide
the text before the value, so that a key needs no word that announces it.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import warnings
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.words import text_chunks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST = 16  # characters of a candidate
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
KINDS = ("assign", "access", "hex", "learned")
BEFORE, WIDTH, STEP = 24, 72, 16  # characters before a window's place, in all, and between two places

Span = tuple[int, int, int]  # start, number of the kind, end


def find_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Findings of the patterns in order, and the (start, end) of other candidates."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if ":" in text or "=" in text else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    runs = [m.span() for m in RUN.finditer(text)]
    found += [(m.start(), 2, m.end()) for a, b in runs if b - a >= 32 for m in HEX.finditer(text, a, b)]
    if not found:
        return found, runs
    found.sort()
    others, at = [], 0
    for a, _, b in [*found, (len(text), 0, 0)]:  # what lies between findings, so the rest of a run stays a candidate
        others += [m.span() for m in RUN.finditer(text, at, max(at, a))]
        at = max(at, b)
    return found, others


def window(text: str, start: int) -> str:
    """The characters around a candidate, with spaces beyond the text's ends."""
    first = start - BEFORE
    return (" " * -first + text[max(first, 0):first + WIDTH]).ljust(WIDTH)


def windows_over(text: str, start: int, end: int) -> list[str]:
    """Windows over a whole candidate and the text on both sides. Those that start
    inside hide what lies before, as half of the training windows do."""
    inner = range(start + STEP, end - SHORTEST + 1, STEP)
    return [window(text, start), *((" " * BEFORE + text[a:a + WIDTH - BEFORE]).ljust(WIDTH) for a in inner)]


def _codes(windows: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(-1, WIDTH)
    return np.where((codes >= 32) & (codes < 127), codes - 31, 0).astype(np.int64)


@dataclass
class SecretNetwork:
    """Character vectors, one convolution, the highest response of each filter,
    and a calibrated logistic output."""

    vectors: np.ndarray
    filters: np.ndarray
    shifts: np.ndarray
    output: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5
    span: int = 5

    def responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.vectors[codes]
        x = np.concatenate([x[:, i:codes.shape[1] - self.span + 1 + i] for i in range(self.span)], axis=2)
        return x, x @ self.filters + self.shifts

    def raw(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.responses(codes[i:i + 512])[1].max(axis=1), 0) @ self.output[:-1] + self.output[-1] for i in range(0, len(codes), 512)]
        return np.concatenate(parts or [np.zeros(0)])

    def score(self, windows: list[str]) -> np.ndarray:
        """Calibrated probability that each window's candidate is a secret."""
        a, b = self.calibration
        return 1 / (1 + np.exp(-np.clip(a * self.raw(_codes(windows)) + b, -30, 30)))


def train_network(windows: list[str], labels: np.ndarray, recall: float = 0.99, filters: int = 24, epochs: int = 8, seed: int = 0) -> SecretNetwork:
    """Fit on three quarters of the labelled windows, and calibrate on the rest:
    the threshold is a probability of one half, or lower where that is needed to
    find a share ``recall`` of the secrets there. Fewer than eight examples of a kind
    serve for both. Without examples of both kinds, nothing is ever accepted."""
    rnd, size, span = np.random.default_rng(seed), 12, 5
    net = SecretNetwork(rnd.normal(0, 0.5, (96, size)).astype(np.float32), rnd.normal(0, (2 / (span * size)) ** 0.5, (span * size, filters)).astype(np.float32),
                        np.zeros(filters, np.float32), np.append(rnd.normal(0, 0.2, filters), 0).astype(np.float32), threshold=2.0)
    if not 0 < labels.sum() < len(labels):
        return net
    codes = _codes(windows)
    hidden = codes.copy()
    hidden[:, :BEFORE] = _codes([" " * WIDTH])[0, :BEFORE]
    kinds = [rnd.permutation(np.flatnonzero(labels == i)) for i in (1, 0)]
    good, bad = (k[len(k) // 4:] if len(k) >= 8 else k for k in kinds)
    rest = np.concatenate([k[:len(k) // 4] if len(k) >= 8 else k for k in kinds])
    weights = [net.vectors, net.filters, net.shifts, net.output]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, epochs * max(75, (len(good) + len(bad)) // 128) + 1):
        rows = np.concatenate([rnd.choice(good, 64), rnd.choice(bad, 64)])
        own = np.where(rnd.random((128, 1)) < 0.5, hidden[rows], codes[rows])
        x, r = net.responses(own)
        best = r.argmax(axis=1)
        top = np.take_along_axis(r, best[:, None], 1)[:, 0]
        h = np.maximum(top, 0)
        slope = (1 / (1 + np.exp(-np.clip(h @ net.output[:-1] + net.output[-1], -30, 30))) - labels[rows]) / 128
        back = np.outer(slope, net.output[:-1]) * (top > 0)
        picked = x[np.arange(128)[:, None], best]  # rows, filters, inputs
        to_inputs = (back[:, :, None] * net.filters.T[None]).reshape(128, filters, span, size)
        g_vectors = np.zeros_like(net.vectors)
        np.add.at(g_vectors, own[np.arange(128)[:, None, None], best[:, :, None] + np.arange(span)], to_inputs)
        grads = [g_vectors, np.einsum("nf,nfi->if", back, picked), back.sum(axis=0), np.append(h.T @ slope, slope.sum())]
        for w, m, g in zip(weights, moments, grads):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.001 * (g * g - m[1])
            w -= 0.004 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    both, truth = np.concatenate([net.raw(codes[rest]), net.raw(hidden[rest])]), np.tile(labels[rest], 2)
    a, b = 1.0, 0.0
    for _ in range(300):  # logistic calibration, with softened targets
        p = 1 / (1 + np.exp(-np.clip(a * both + b, -30, 30)))
        off = p - np.where(truth == 1, 0.995, 0.005)
        a, b = a - 0.02 * float((off * both).mean()), b - 0.02 * float(off.mean())
    net.calibration = a, b
    known = np.sort(1 / (1 + np.exp(-np.clip(a * both[truth == 1] + b, -30, 30))))
    net.threshold = min(0.5, float(known[int((1 - recall) * len(known))])) if len(known) else 2.0
    return net


_ALPHABETS = ("0123456789abcdef", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits,
              string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "_-")


def _with_new_key(context: str) -> str:
    """A window with a random key in its candidate's place."""
    rnd = random.Random(context)
    key = "".join(rnd.choices(rnd.choice(_ALPHABETS), k=rnd.randint(SHORTEST, WIDTH - BEFORE)))
    return (context[:BEFORE] + key + " " + context[BEFORE + len(key) + 1:])[:WIDTH]


def _ordinary(text: str, found: list[Span]) -> list[str]:
    """Two windows of ordinary text: as it stands, and with its words joined as in
    a long name or path. None if a finding lies there."""
    code = zlib.crc32(text.encode())
    at = text.find(" ", code % max(1, len(text))) + 1
    if not at or any(a < at + 2 * WIDTH and at - BEFORE < b for a, _, b in found):
        return []
    words = re.findall("[A-Za-z0-9]+", text[at:at + 2 * WIDTH])
    if code >> 10 & 1:  # a number among the words, as in dated names
        words.insert(1, str(code % 10 ** (1 + code % 8)))
    joined = ("", "-", "/", "_", ".", "=")[code % 6].join(map((str, str.lower, str.title, str.upper)[code >> 8 & 3], words))
    length = SHORTEST + (code >> 12) % (WIDTH - BEFORE)
    return [window(text, at), window(text[:at] + joined[:length] + " " + text[at + length:], at)]


def labelled_findings(docs: DataFrame, findings: int = 8_000, text_col: str = "text") -> DataFrame:
    """(window, label) from all documents: label 1 for what the patterns find and for
    random keys in findings' and ordinary places, 0 for ordinary text; at most ``findings`` of each label,
    chosen by a hash of the window."""
    def label(batches):
        held: list[set] = [set(), set()]  # ordinary text, findings
        least = lambda rows: sorted(rows)[:findings]
        for batch in batches:
            for _, texts in _texts(batch.column(0)):
                for text in texts:
                    found, _ = find_spans(text)
                    # A finding's window starts at its value, as a candidate's does.
                    starts = [(m.start() if kind == 0 and (m := re.search(r"[A-Za-z0-9+/_.=-]{8,}$", text[a:b])) else 0) + a for a, kind, b in found]
                    known = [window(text, s) for s in starts]
                    ordinary = _ordinary(text, found)
                    for kind, own in enumerate((ordinary, known + list(map(_with_new_key, known + ordinary)))):
                        held[kind].update((zlib.crc32(w.encode()), w) for w in own)
                        if len(held[kind]) > 2 * findings:
                            held[kind] = set(least(held[kind]))
        for kind, own in enumerate(held):
            rows = least(own)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(rows), pa.int32()), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                             names=["kind", "place", "window"])

    rows = stored(docs.select(text_col).mapInArrow(label, "kind int, place long, window string").distinct(), "findings")
    pick = lambda kind: rows.where(F.col("kind") == kind).orderBy("place", "window").limit(findings).select("window", F.lit(int(kind == 1)).alias("label"))
    return pick(0).unionByName(pick(1))


def train_on_findings(labelled: DataFrame, recall: float = 0.99) -> SecretNetwork:
    """Train on a bounded table (window, label) of labelled findings. Warns if there
    is no known secret to learn from; then only the patterns find any."""
    rows = sorted(map(tuple, labelled.select("window", "label").collect()))
    if not any(label for _, label in rows):
        warnings.warn("no known secret to learn from: only the fixed patterns are searched")
    return train_network([w for w, _ in rows], np.array([l for _, l in rows], int), recall)


def _all_spans(texts: list[str], net: SecretNetwork) -> list[list[Span]]:
    spans, places, windows = [], [], []
    for i, text in enumerate(texts):
        found, others = find_spans(text)
        spans.append(found)
        for a, b in others:
            places.append((i, a, b, len(windows)))
            windows += windows_over(text, a, b)
    best = np.maximum.reduceat(net.score(windows), [first for *_, first in places]) if places else ()
    for (i, a, b, _), score in zip(places, best):
        if score >= net.threshold:
            spans[i].append((a, 3, b))
    return [sorted(s) for s in spans]


def _texts(column: pa.Array):
    """(first row, texts) of a column, some megabytes at a time."""
    for row, _, offsets in text_chunks(column, 1 << 23):
        yield row, column.slice(row, len(offsets) - 1).fill_null("").to_pylist()


def scan_secrets(docs: DataFrame, net: SecretNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_assign, n_access, n_hex, base_sha256, spans per row of ``docs``.

    spans lists kind:start:end (code points, end exclusive) of all findings by
    start; base_sha256 is the SHA-256 of the same list without those that only
    the network accepts. Null and empty texts have no findings.
    """
    def scan(batches):
        for batch in batches:
            for row, texts in _texts(batch.column(1)):
                spans = _all_spans(texts, net)
                line = lambda own: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in own)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), *(pa.array([sum(k == i for _, k, _ in s) for s in spans], pa.int64()) for i in range(3)),
                    pa.array([hashlib.sha256(line([x for x in s if x[1] < 3]).encode()).hexdigest() for s in spans]), pa.array(map(line, spans), pa.string())],
                    names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, net: SecretNetwork, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every finding; null texts stay null."""
    place = docs.columns.index(text_col)

    def clean(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for a, _, b in spans:
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def redact(batches):
        for batch in batches:
            for row, texts in _texts(batch.column(place)):
                part = batch.slice(row, len(texts))
                whole = part.column(place).is_valid().to_pylist()
                new = pa.array([clean(t, s) if ok else None for t, s, ok in zip(texts, _all_spans(texts, net), whole)], pa.string())
                yield pa.RecordBatch.from_arrays([new if i == place else c for i, c in enumerate(part.columns)], names=part.schema.names)

    return docs.mapInArrow(redact, docs.schema)
