"""Rule-based sentence sentiment over token arrays, as one expression.

Rules (after Hutto and Gilbert's valence-aware scorer):

- a token's valence v comes from the lexicon, else 0;
- a booster or dampener at distance 1, 2 or 3 before it adds
  weight * sign(v) * (1, 0.95, 0.9);
- each negator at distance 1 to 3 multiplies v by its weight (-0.74);
- with a contrast word ('but'), valences before the first one are halved
  and those after it multiplied by the contrast weight (1.5);
- s = sum v; compound = s / sqrt(s^2 + 15) to 4 places;
- pos, neg and neu are the shares of sum(v + 1) over v > 0,
  sum(|v| + 1) over v < 0 and the count of v = 0, to 3 places.

Word tables embedded in the job are looked up for whole batches of rows. With
tables that are joined, everything runs in higher-order functions inside the row.
Neither needs an explode or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import word_arrays
from reviewlens.functions.lexicon import Lexicon
from reviewlens.functions.text import spaced_written_tokens, written_tokens

COMPOUND_ALPHA = 15.0
BEFORE_CONTRAST = 0.5
DISTANCE_SCALE = (1.0, 0.95, 0.9)


def _shifted(arr: Column, d: int, fill: float, n: Column) -> Column:
    """``arr`` moved right by ``d`` places (``fill`` in front), same length."""
    return F.slice(F.concat(F.array_repeat(F.lit(fill), d), arr), 1, n)


CAPITALS = 0.733  # what a word in capitals adds to its valence's size
EXCLAMATION = 0.292  # what each exclamation mark adds to the sum's size
MOST_EXCLAMATIONS = 4


def final_valences(toks: Column, lex: Lexicon, values: Column | None = None) -> Column:
    """Per-token valence after boosters, negators and contrast. ``values`` are the
    tokens' own valences, by default those of the lexicon.

    Linear in the number of tokens: the modifier arrays are shifted by one,
    two and three places and combined element-wise, and the contrast factor
    is built from the position of the first contrast word, so no lambda
    body looks at any other array.
    """
    n = F.size(toks)
    vals = F.transform(toks, lambda t: F.coalesce(lex.valence(t), F.lit(0.0))) if values is None else values
    boosts = F.transform(toks, lambda t: F.coalesce(lex.boost(t), F.lit(0.0)))
    negs = F.transform(toks, lambda t: F.coalesce(lex.negation(t), F.lit(1.0)))

    b = [_shifted(boosts, d + 1, 0.0, n) for d in range(3)]
    boost = F.zip_with(F.zip_with(b[0], b[1], lambda x, y: x * DISTANCE_SCALE[0] + y * DISTANCE_SCALE[1]),
                       b[2], lambda x, y: x + y * DISTANCE_SCALE[2])
    g = [_shifted(negs, d + 1, 1.0, n) for d in range(3)]
    neg = F.zip_with(F.zip_with(g[0], g[1], lambda x, y: x * y), g[2], lambda x, y: x * y)

    first = F.array_position(F.transform(toks, lambda t: lex.is_contrast(t)), True).cast("int")
    factor = F.when(first == 0, F.array_repeat(F.lit(1.0), n)).otherwise(F.concat(
        F.array_repeat(F.lit(BEFORE_CONTRAST), first - 1), F.array(F.lit(1.0)),
        F.array_repeat(lex.contrast_weight(), n - first)))

    boosted = F.zip_with(vals, boost, lambda v, x: v + F.signum(v) * x)
    negated = F.zip_with(boosted, neg, lambda v, x: v * x)
    return F.zip_with(negated, factor, lambda v, x: v * x)


def capital_valences(written: Column, text: Column, lex: Lexicon) -> Column:
    """Valences of tokens as written: a word in capitals counts more, if ``text``
    has lower-case letters too."""
    def value(t):
        v = F.coalesce(lex.valence(F.lower(t)), F.lit(0.0))
        return v + F.when(t.rlike(r"^[\p{Lu}']+$") & text.rlike(r"\p{Ll}"), F.signum(v) * CAPITALS).otherwise(F.lit(0.0))
    return F.transform(written, value)


def scores_from_valences(v: Column, exclamations: Column | None = None) -> Column:
    """struct(compound, positive, neutral, negative) of a valence array, rounded.
    With a number of ``exclamations``, they strengthen the sum, and nothing is
    rounded."""
    s = F.aggregate(v, F.lit(0.0), lambda a, x: a + x)
    pos = F.aggregate(v, F.lit(0.0), lambda a, x: a + F.when(x > 0, x + 1).otherwise(F.lit(0.0)))
    neg = F.aggregate(v, F.lit(0.0), lambda a, x: a + F.when(x < 0, -x + 1).otherwise(F.lit(0.0)))
    neu = F.size(F.filter(v, lambda x: x == 0)).cast("double")
    return scores_from_sums(F.struct(s.alias("s"), pos.alias("pos"), neg.alias("neg"), neu.alias("neu")), exclamations)


def scores_from_sums(sums: Column, exclamations: Column | None = None) -> Column:
    """The same of struct(s, pos, neg, neu): the sum of the valences and the sizes
    of the three groups."""
    s, pos, neg, neu = (sums[name] for name in ("s", "pos", "neg", "neu"))
    if exclamations is not None:
        s = s + F.when(F.abs(s) > 1e-9, F.signum(s) * EXCLAMATION * F.least(exclamations, F.lit(MOST_EXCLAMATIONS))).otherwise(F.lit(0.0))
    total = pos + neg + neu
    parts = (("compound", s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA)), 4), ("positive", F.abs(pos / total), 3),
             ("neutral", F.abs(neu / total), 3), ("negative", F.abs(neg / total), 3))
    return F.struct(*(F.when(total == 0, F.lit(0.0)).otherwise(F.round(x, digits) if exclamations is None else x).alias(name) for name, x, digits in parts))


def batch_rules(lex: Lexicon) -> tuple:
    """The word weights and factors above for ``word_arrays``."""
    return lex.valences, lex.weights("booster", "dampener"), lex.weights("negator"), lex.weights("contrast"), DISTANCE_SCALE, BEFORE_CONTRAST


def with_scores(rows: DataFrame, tokens: dict[str, Column], lex: Lexicon) -> DataFrame:
    """Adds a struct column of scores for each named token array."""
    if lex.embedded:
        return _scored(rows, {name: word_arrays.valence_sums(toks, batch_rules(lex)) for name, toks in tokens.items()}, scores_from_sums)
    return _scored(rows, {name: final_valences(toks, lex) for name, toks in tokens.items()}, scores_from_valences)


def with_written_scores(rows: DataFrame, texts: dict[str, Column], lex: Lexicon) -> DataFrame:
    """Adds a struct column of scores for each named text as written, where capitals
    and exclamation marks count."""
    marks = {name: F.regexp_count(F.coalesce(text, F.lit("")), F.lit("!")) for name, text in texts.items()}
    if lex.embedded:
        return _scored(rows, {name: word_arrays.written_sums(spaced_written_tokens(text), text.rlike(r"\p{Ll}"), batch_rules(lex), CAPITALS)
                              for name, text in texts.items()}, scores_from_sums, marks)
    out = rows.withColumns({f"_w_{name}": written_tokens(text) for name, text in texts.items()})
    valences = {name: final_valences(F.transform(f"_w_{name}", F.lower), lex, capital_valences(F.col(f"_w_{name}"), text, lex)) for name, text in texts.items()}
    return _scored(out, valences, scores_from_valences, marks).drop(*(f"_w_{name}" for name in texts))


def _scored(rows: DataFrame, found: dict[str, Column], score, marks: dict[str, Column] | None = None) -> DataFrame:
    out = rows.withColumns({f"_sums_{name}": column for name, column in found.items()})
    return out.withColumns({name: score(F.col(f"_sums_{name}"), (marks or {}).get(name)) for name in found}).drop(*(f"_sums_{name}" for name in found))


def sentiment(toks: Column, lex: Lexicon) -> Column:
    return scores_from_valences(final_valences(toks, lex))


# Reference SQL (DuckDB) of the rules over a token table
# ``toks(line_no, field, pos, tok)`` with consecutive positions per field.
SENTIMENT_FROM_TOKENS_SQL = """
mods AS (SELECT term, kind, weight FROM sentiment_modifiers),
tv AS (
  SELECT t.line_no, t.field, t.pos, t.tok, coalesce(l.valence, 0.0) AS v,
         CASE WHEN m.kind IN ('booster', 'dampener') THEN m.weight ELSE 0.0 END AS bw,
         CASE WHEN m.kind = 'negator' THEN m.weight ELSE 1.0 END AS nw,
         m.kind = 'contrast' AS is_contrast
  FROM toks t LEFT JOIN sentiment_lexicon l ON l.term = t.tok LEFT JOIN mods m ON m.term = t.tok),
tw AS (
  SELECT *,
    coalesce(lag(bw, 1) OVER w, 0.0) AS b1, coalesce(lag(bw, 2) OVER w, 0.0) AS b2, coalesce(lag(bw, 3) OVER w, 0.0) AS b3,
    coalesce(lag(nw, 1) OVER w, 1.0) AS n1, coalesce(lag(nw, 2) OVER w, 1.0) AS n2, coalesce(lag(nw, 3) OVER w, 1.0) AS n3,
    min(CASE WHEN is_contrast THEN pos END) OVER (PARTITION BY line_no, field) AS first_contrast,
    max(CASE WHEN is_contrast THEN weight END) OVER () AS contrast_weight
  FROM (SELECT tv.*, m.weight FROM tv LEFT JOIN mods m ON m.term = tv.tok AND m.kind = 'contrast')
  WINDOW w AS (PARTITION BY line_no, field ORDER BY pos)),
fv AS (
  SELECT line_no, field,
    (v + sign(v) * (b1 * 1.0 + b2 * 0.95 + b3 * 0.9)) * n1 * n2 * n3 *
    CASE WHEN first_contrast IS NULL THEN 1.0 WHEN pos < first_contrast THEN 0.5
         WHEN pos > first_contrast THEN contrast_weight ELSE 1.0 END AS x
  FROM tw),
agg AS (
  SELECT line_no, field, sum(x) AS s,
    coalesce(sum(x + 1) FILTER (WHERE x > 0), 0) AS p, coalesce(sum(1 - x) FILTER (WHERE x < 0), 0) AS n,
    count(*) FILTER (WHERE x = 0) AS z
  FROM fv GROUP BY line_no, field),
scores AS (
  SELECT line_no, field, round(s / sqrt(s * s + 15), 4) AS compound, round(p / (p + n + z), 3) AS positive,
         round(z / (p + n + z), 3) AS neutral, round(n / (p + n + z), 3) AS negative
  FROM agg)"""
