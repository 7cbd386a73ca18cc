"""Word tables for lookups inside each row.

The word tables (stop words, lemmas, valences, modifiers, aspect terms) are
parameters of the text jobs. Up to ``MAX_INLINE_ENTRIES`` rows together are read once
and embedded in the expressions as literals, so tokens are looked up without any
shuffle. Larger tables stay tables: ``JoinedLexicon`` joins them to the words of each
review and attaches what it finds to the row, where the same expressions look it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import raw_tokens, tokens, written_tokens

# Most rows of all word tables together that are embedded in expressions.
MAX_INLINE_ENTRIES = 50_000


def map_literal(d: dict, value_type: str = "string") -> Column:
    """A literal map column (lookups with ``try_element_at``)."""
    keys = sorted(d)
    if not keys:
        return F.create_map().cast(f"map<string,{value_type}>")
    return F.map_from_arrays(F.lit(keys).cast("array<string>"),
                             F.lit([d[k] for k in keys]).cast(f"array<{value_type}>"))


def lookup(d: dict, t: Column, value_type: str = "string") -> Column:
    """``d[t]`` or NULL. A map literal is searched key by key, so the lookup
    is guarded by a hashed IN-set test: only tokens that are in the table
    pay for the search, which keeps large word tables cheap per token."""
    if not d:
        return F.lit(None).cast(value_type)
    return F.when(t.isin(*sorted(d)), F.try_element_at(map_literal(d, value_type), t))


class Lexicon:
    """The word tables of one dataset, ready to use in expressions."""

    embedded = True  # whether the tables are at hand as dictionaries

    def __init__(self, stop_words: list[str], lemmas: dict[str, str], valences: dict[str, float],
                 modifiers: dict[str, tuple[str, float]], aspects: dict[str, str]):
        self.stop_words = stop_words
        self.lemmas = lemmas
        self.valences = valences
        self.modifiers = modifiers
        self.aspects = aspects

    @classmethod
    def from_union(cls, stop_words: DataFrame, lemma_forms: DataFrame, sentiment_lexicon: DataFrame,
                   sentiment_modifiers: DataFrame, aspect_terms: DataFrame, most: int = MAX_INLINE_ENTRIES) -> Lexicon:
        """The five tables, read with one job; with more than ``most`` rows
        together they are joined to the reviews instead."""
        def rows(df, name, a, b=None, c=None):
            return df.select(F.lit(name).alias("t"), F.col(a).cast("string").alias("a"),
                             (F.col(b).cast("string") if b else F.lit(None).cast("string")).alias("b"),
                             (F.col(c).cast("double") if c else F.lit(None).cast("double")).alias("c"))
        union = rows(stop_words, "stop", "word") \
            .unionByName(rows(lemma_forms, "lemma", "form", "lemma")) \
            .unionByName(rows(sentiment_lexicon, "valence", "term", None, "valence")) \
            .unionByName(rows(sentiment_modifiers, "modifier", "term", "kind", "weight")) \
            .unionByName(rows(aspect_terms, "aspect", "term", "aspect")).where("a is not null")
        got = union.limit(most + 1).collect()
        if len(got) > most:
            return JoinedLexicon(union)
        return cls(sorted({r.a for r in got if r.t == "stop"}),
                   {r.a: r.b for r in got if r.t == "lemma"},
                   {r.a: float(r.c) for r in got if r.t == "valence"},
                   {r.a: (r.b, float(r.c)) for r in got if r.t == "modifier"},
                   {r.a: r.b for r in got if r.t == "aspect"})

    def attach(self, reviews: DataFrame) -> DataFrame:
        """``reviews`` with all that the lookups below need."""
        return reviews

    # Lookups -----------------------------------------------------------
    def is_stop(self, t: Column) -> Column:
        return t.isin(*self.stop_words) if self.stop_words else F.lit(False)

    def lemma(self, t: Column) -> Column:
        return F.coalesce(lookup(self.lemmas, t), t)

    def valence(self, t: Column) -> Column:
        return lookup(self.valences, t, "double")

    def weights(self, *kinds: str) -> dict[str, float]:
        return {t: w for t, (k, w) in self.modifiers.items() if k in kinds}

    def boost(self, t: Column) -> Column:
        """Weight of a booster or dampener, else NULL."""
        return lookup(self.weights("booster", "dampener"), t, "double")

    def negation(self, t: Column) -> Column:
        """Weight of a negator, else NULL."""
        return lookup(self.weights("negator"), t, "double")

    def is_contrast(self, t: Column) -> Column:
        words = sorted(self.weights("contrast"))
        return t.isin(*words) if words else F.lit(False)

    def contrast_weight(self) -> Column:
        """Largest weight of a contrast word."""
        return F.lit(max(self.weights("contrast").values(), default=1.0))

    def opinion_words(self) -> list[str]:
        return sorted(set(self.valences) | set(self.modifiers))

    def is_opinion_word(self, t: Column) -> Column:
        words = self.opinion_words()
        return t.isin(*words) if words else F.lit(False)

    def aspect(self, t: Column) -> Column:
        return lookup(self.aspects, t)


class JoinedLexicon(Lexicon):
    """Word tables of any size. ``attach`` adds a map from each of a review's words
    that a table knows, and from their lemmas, to the entries found."""

    COLUMN = "_word_entries"
    embedded = False

    def __init__(self, rows: DataFrame):
        """``rows`` are (t, a, b, c): the kind of table, the word and its values."""
        def of(kind: str, value: str, *modifiers: str) -> Column:
            return F.max(F.when((F.col("t") == kind) & (F.col("b").isin(*modifiers) if modifiers else F.lit(True)), F.col(value)))

        self.words = rows.groupBy(F.col("a").alias("word")).agg(F.struct(
            of("stop", "t").isNotNull().alias("stop"), of("lemma", "b").alias("lemma"), of("valence", "c").alias("valence"),
            of("modifier", "b").isNotNull().alias("modifier"), of("modifier", "c", "booster", "dampener").alias("boost"),
            of("modifier", "c", "negator").alias("negation"), of("modifier", "c", "contrast").alias("contrast"),
            of("aspect", "b").alias("aspect")).alias("entry"))
        self.largest_contrast = rows.where("t = 'modifier' and b = 'contrast'").agg(F.max("c")).first()[0]

    def attach(self, reviews: DataFrame) -> DataFrame:
        """Only words and keys are joined with the tables; adaptive execution
        splits very frequent words. ``reviews`` need a unique line_no or feed_id."""
        if self.COLUMN in reviews.columns:
            return reviews
        key = "line_no" if "line_no" in reviews.columns else "feed_id"
        used = reviews.select(key, F.explode(F.array_distinct(F.concat(
            tokens("text"), raw_tokens("text"), tokens("title"), *(F.transform(written_tokens(c), F.lower) for c in ("text", "title"))))).alias("word"))
        found = used.join(self.words, "word")
        lemmas = found.where("entry.lemma is not null").select(key, F.col("entry.lemma").alias("word")).join(self.words, "word")
        entries = found.unionByName(lemmas).groupBy(key).agg(F.map_from_entries(F.collect_set(F.struct("word", "entry"))).alias(self.COLUMN))
        return reviews.join(entries, key, "left")

    def _entry(self, t: Column, field: str) -> Column:
        return F.try_element_at(F.col(self.COLUMN), t)[field]

    def is_stop(self, t: Column) -> Column:
        return F.coalesce(self._entry(t, "stop"), F.lit(False))

    def lemma(self, t: Column) -> Column:
        return F.coalesce(self._entry(t, "lemma"), t)

    def valence(self, t: Column) -> Column:
        return self._entry(t, "valence")

    def boost(self, t: Column) -> Column:
        return self._entry(t, "boost")

    def negation(self, t: Column) -> Column:
        return self._entry(t, "negation")

    def is_contrast(self, t: Column) -> Column:
        return self._entry(t, "contrast").isNotNull()

    def contrast_weight(self) -> Column:
        return F.lit(self.largest_contrast or 1.0)

    def is_opinion_word(self, t: Column) -> Column:
        return self._entry(t, "valence").isNotNull() | F.coalesce(self._entry(t, "modifier"), F.lit(False))

    def aspect(self, t: Column) -> Column:
        return self._entry(t, "aspect")
