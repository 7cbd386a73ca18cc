"""Quality rules, with perplexity bands of a word model for each language.

The model is an interpolated modified Kneser-Ney model of word pairs. Spark
counts the pairs of all texts and works out their losses: the negative log
probability of a word after the word before it, with that very occurrence taken
out of the counts. A text therefore never makes its own words look usual.

Losses are looked up in sorted arrays of pair codes. Pairs that make up a
``COMMON``-th of all words or more go to every task; there can't be more than
``COMMON`` of them. The others are split by ranges of their codes, and the texts'
rare pairs are sent to the ranges.

A document is rejected by a rule on its words, or if its mean loss lies outside
its language's band. The bands come from all documents that pass the rules.

Equal and nearly equal texts of a language count once, in the model and in the
bands, so a text with very many copies can't make its own perplexity the norm.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import stored
from reviewlens.llm.jaccard_join import BANDS, band_keys
from reviewlens.llm.text_stats import text_stats
from reviewlens.llm.words import mix, shingle_sets, span_hashes, text_chunks, word_spans

COMMON = 400_000
RANGE = 2_000_000  # rare pairs of texts that one task looks up
UNIT = 1000  # losses are whole numbers of this part of a nat, so that sums don't depend on their order
MARKS = 1 << 23
_GAP = np.zeros(256, bool)  # the model's words also end at punctuation and at the bars of tables
_GAP[list(b" \t\n\v\f\r.,;:?!'\"()-|")] = True


def _language_codes(langs: pa.Array) -> np.ndarray:
    """A 64-bit code of each row's language; null counts as empty."""
    coded = pc.fill_null(langs, "").dictionary_encode()
    codes = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(codes, np.uint64)[coded.indices.to_numpy()]


def word_pairs(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the word before and of the word itself for each word of a chunk, and
    the first word number of each row. Before a text's first word stands its language."""
    starts, ends, first = word_spans(data, offsets, _GAP)
    words = mix(span_hashes(data, starts, ends, lower=True) + np.repeat(langs, np.diff(first)))
    before = np.roll(words, 1)
    full = np.diff(first) > 0
    before[first[:-1][full]] = langs[full]
    return before, words, first


def pair_codes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((before << np.uint64(1)) ^ words).view(np.int64)


def _summed(parts: list[tuple]) -> tuple:
    """(language, before, word, n) arrays with one entry for each pair."""
    lang, before, words, n = map(np.concatenate, zip(*parts))
    codes = pair_codes(before, words)
    order = np.argsort(codes)
    new = np.flatnonzero(np.concatenate([[True], np.diff(codes[order]) != 0]))
    first = order[new]
    return lang[first], before[first], words[first], np.add.reduceat(n[order], new)


def _count(batches):
    held, size, most = [], 0, 1_500_000

    def rows():
        for i in range(0, len(held[0][0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 100_000].view(np.int64)) for c in held[0]], names=["lang", "before", "word", "n"])

    for batch in batches:
        codes = _language_codes(batch.column("lang"))
        for row, data, offsets in text_chunks(batch.column("text")):
            langs = codes[row:row + len(offsets) - 1]
            before, words, first = word_pairs(data, offsets, langs)
            if not len(words):
                continue
            held.append(_summed([(np.repeat(langs, np.diff(first)), before, words, np.ones(len(words), np.int64))]))
            size += len(held[-1][0])
            if size > most:
                held = [_summed(held)]
                size = len(held[0][0])
                if size > most // 2:
                    yield from rows()
                    held, size = [], 0
    if held:
        held = [_summed(held)]
        yield from rows()


def count_pairs(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """(lang, before, word, n, seen): how often each word pair occurs in the texts of a
    language without those whose doc_id is in ``copies`` (n), and in all (seen).

    All texts are counted where they lie, and the copies' counts taken off again,
    so only copies are sent to the join.
    """
    count = lambda rows: rows.select("lang", "text").mapInArrow(_count, "lang long, before long, word long, n long")
    return count(docs).unionByName(count(_with_ids(docs, copies)).withColumn("n", -F.col("n"))) \
        .groupBy("lang", "before", "word").agg(F.sum("n").alias("n"), F.sum(F.greatest("n", F.lit(0))).alias("seen"))


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``. A table of ``MARKS`` marks,
    one for each remainder of the ids' hashes, holds most others back from the join."""
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int").alias("mark")
    marks = np.zeros(MARKS, bool)
    marks[ids.select(mark).distinct().toArrow()["mark"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def marked(batches):
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(known[batch.column("mark").to_numpy()]))

    rows = docs.select("*", mark)
    return rows.mapInArrow(marked, rows.schema).drop("mark").join(ids, "doc_id", "left_semi")


def _text_keys(batches):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            values, at = shingle_sets(data, offsets)
            keys = band_keys(values, at)
            keys = mix(keys[:, ::2] * np.uint64(0x9E3779B97F4A7C15) + keys[:, 1::2])
            ends = np.concatenate([[0], np.cumsum((np.diff(at) > 0) * (BANDS // 2))]).astype(np.int32)
            part = batch.slice(row, len(at) - 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))],
                                             names=["doc_id", "lang", "keys"])


def text_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, keys): 16 keys for each text with words, each of six min-hashes
    of its five-word shingles. Texts with a Jaccard similarity of 0.8 share a key
    with a probability of 0.99, those with 0.3 with one of 0.01."""
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInArrow(_text_keys, "doc_id long, lang string, keys array<long>")


def later_copies(keys: DataFrame) -> DataFrame:
    """doc_id of each text that shares a key with one of a smaller id in its language."""
    rows = keys.select("doc_id", F.explode("keys").alias("key"), "lang").select("doc_id", F.xxhash64("key", "lang").alias("key"))
    first = rows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(first, "key").where("doc_id > first").select("doc_id").distinct()


def _cut(n: Column, name: str) -> Column:
    """The discount of a count: none for 0, then one each for 1, 2 and more."""
    return F.when(n <= 0, 0.0).when(n == 1, F.col(f"{name}1")).when(n == 2, F.col(f"{name}2")).otherwise(F.col(f"{name}3"))


def _discounts(counts: DataFrame, n: str, name: str) -> DataFrame:
    """One row for each language: the three discounts of modified Kneser-Ney
    smoothing, the sum and number of counts, and the whole mass discounted."""
    seen = [F.count_if(F.col(n) == i).alias(f"s{i}") for i in range(1, 5)]
    rows = counts.groupBy("lang").agg(*seen, F.sum(n).alias(f"{name}_sum"), F.count("*").alias(f"{name}_rows"))
    y = F.col("s1") / F.greatest(F.lit(1), F.col("s1") + 2 * F.col("s2"))
    cut = lambda i: F.least(F.lit(float(i)), F.greatest(F.lit(0.1), i - (i + 1) * y * F.col(f"s{i + 1}") / F.greatest(F.lit(1), F.col(f"s{i}"))))
    rows = rows.withColumns({f"{name}{i}": cut(i) for i in (1, 2, 3)})
    mass = F.col(f"{name}1") * F.col("s1") + F.col(f"{name}2") * F.col("s2") + F.col(f"{name}3") * (F.col(f"{name}_rows") - F.col("s1") - F.col("s2"))
    return rows.withColumn(f"{name}_mass", mass).drop("s1", "s2", "s3", "s4")


def pair_losses(pairs: DataFrame) -> DataFrame:
    """(pair, loss, seen) for each counted pair: -log P(word | word before), in
    ``UNIT``-ths of a nat, as if one of its occurrences had not been counted."""
    counted = pairs.where("n > 0")
    words = counted.groupBy("lang", "word").agg(F.count("*").alias("places"))  # different words before it
    befores = counted.groupBy("before").agg(F.sum("n").alias("total"), *(F.count_if(c).alias(a) for a, c in (("a1", F.col("n") == 1), ("a2", F.col("n") == 2), ("a3", F.col("n") > 2))))
    rows = pairs.join(F.broadcast(_discounts(counted, "n", "d").join(_discounts(words, "places", "e"), "lang")), "lang", "left") \
        .join(words.drop("lang"), "word", "left").join(befores, "before", "left").na.fill(0)
    n, places = F.col("n"), F.col("places")
    fewer, fewer_places = F.greatest(n - 1, F.lit(0)), places - (n == 1).cast("int")
    e_sum = F.col("e_sum") - (n == 1).cast("int")
    e_mass = F.col("e_mass") - _cut(places, "e") + _cut(fewer_places, "e")
    unknown = 1 / (F.col("e_rows") + 1)
    alone = F.when(e_sum > 0, (fewer_places - _cut(fewer_places, "e") + e_mass * unknown) / F.greatest(e_sum, F.lit(1))).otherwise(unknown)
    rows = rows.withColumn("alone", alone)
    total = F.col("total") - (n > 0).cast("int")
    d_mass = F.col("a1") * F.col("d1") + F.col("a2") * F.col("d2") + F.col("a3") * F.col("d3") - _cut(n, "d") + _cut(fewer, "d")
    p = F.when(total > 0, (fewer - _cut(fewer, "d") + d_mass * F.col("alone")) / F.greatest(total, F.lit(1))).otherwise(F.col("alone"))
    return rows.select(F.shiftleft("before", 1).bitwiseXOR(F.col("word")).alias("pair"), F.round(-F.log(p) * UNIT).cast("int").alias("loss"), "seen")


STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _look_up(codes: np.ndarray, losses: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` codes are in the sorted ``codes``, and their losses, else 0."""
    if not len(codes):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    known = codes[at] == wanted
    return known, np.where(known, losses[at], 0).astype(np.int64)


def _sum_range(key: tuple, model: pa.Table, texts: pa.Table) -> pa.Table:
    """Losses of the texts' rare pairs in one range of codes, summed for each row."""
    codes, losses = model["pair"].to_numpy(), model["loss"].to_numpy()
    order = np.argsort(codes)
    loss = _look_up(codes[order], losses[order], texts["pair"].to_numpy())[1]
    return pa.table({"row": texts["row"], "loss": loss}).group_by("row").aggregate([("loss", "sum")]).rename_columns(["row", "rare_loss"])


def score_texts(docs: DataFrame, losses: DataFrame) -> DataFrame:
    """doc_id, lang (its code), the rules' counts and log_perplexity (null without
    words) for each row of ``docs``."""
    total = losses.agg(F.sum("seen")).first()[0] or 0
    common = losses.where(F.col("seen") * COMMON >= total).select("pair", "loss").toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast((common["pair"].to_numpy(), common["loss"].to_numpy()))

    def score(batches):
        codes, known_losses = shared.value
        number = TaskContext.get().partitionId() << 40  # ids may repeat, row numbers don't
        for batch in batches:
            all_langs = _language_codes(batch.column("lang"))
            for row, data, offsets in text_chunks(batch.column("text")):
                langs = all_langs[row:row + len(offsets) - 1]
                before, words, first = word_pairs(data, offsets, langs)
                pairs, stats = pair_codes(before, words), text_stats(data, offsets)
                known, loss = _look_up(codes, known_losses, pairs)
                sums = np.diff(np.concatenate([[0], np.cumsum(loss)])[first])
                ends = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + len(langs))), batch.column("doc_id").slice(row, len(langs)), pa.array(langs.view(np.int64)), *(pa.array(stats[c]) for c in STATS),
                     pa.array(np.diff(first)), pa.array(sums), pa.ListArray.from_arrays(ends, pairs[~known])],
                    names=["row", "doc_id", "lang", *STATS, "pairs", "loss", "rare"])
                number += len(langs)

    rows = docs.mapInArrow(score, "row long, doc_id long, lang long, " + "".join(f"{c} long, " for c in STATS) + "pairs long, loss long, rare array<long>")
    rows = stored(rows, "pair-sums")
    ranges = int((rows.agg(F.sum(F.size("rare"))).first()[0] or 0) // RANGE) + 1
    placed = lambda df: df.withColumn("range", F.pmod(F.col("pair"), F.lit(ranges)).cast("int"))
    wanted = placed(rows.select("row", F.explode("rare").alias("pair")))
    rare = placed(losses.where(F.col("seen") * COMMON < total).select("pair", "loss"))
    found = rare.groupBy("range").cogroup(wanted.groupBy("range")).applyInArrow(_sum_range, "row long, rare_loss long") \
        .groupBy("row").agg(F.sum("rare_loss").alias("rare_loss"))
    mean = (F.col("loss") + F.coalesce("rare_loss", F.lit(0))) / (UNIT * F.col("pairs"))
    return rows.drop("rare").join(found, "row", "left") \
        .select("doc_id", "lang", *STATS, F.when(F.col("pairs") > 0, mean).alias("log_perplexity"))


def apply_quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, below: float = 8.0, above: float = 2.0,
                        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per document: doc_id, the rules' counts, base_failed, kept, log_perplexity
    and its language's band (lower, upper).

    base_failed: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows. The band of a
    language reaches from ``below`` interquartile ranges under the first quartile
    of the documents that pass to ``above`` over the third; it is wider below
    because passages that many documents share are no fault. Of equal and nearly
    equal texts only the one with the smallest id counts for the model and the band.
    Null texts count as empty and fail; a null language is the same as an empty one.
    Every row of ``docs`` gives one row, also where ids repeat.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    keys = stored(text_keys(texts), "text-keys")
    losses = stored(pair_losses(stored(count_pairs(texts, stored(later_copies(keys), "copies")), "pairs")), "losses")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    scores = stored(score_texts(texts, losses).withColumn("base_failed", failed), "perplexities")
    quartile = lambda p: F.percentile_approx("log_perplexity", F.lit(p), F.lit(10_000))
    spread = F.greatest(F.col("q3") - F.col("q1"), F.lit(0.01))
    passed = scores.where("not base_failed")
    copies = later_copies(keys.join(passed.select("doc_id"), "doc_id", "left_semi"))
    bands = passed.join(copies, "doc_id", "left_anti").groupBy("lang").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3")) \
        .select("lang", (F.col("q1") - below * spread).alias("lower"), (F.col("q3") + above * spread).alias("upper"))
    # One row for each language, as in the model itself, so no language's documents meet in one task.
    return scores.join(F.broadcast(bands), "lang", "left").select(
        "doc_id", *STATS, "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))).alias("kept"),
        "log_perplexity", "lower", "upper")
