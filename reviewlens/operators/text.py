"""Text normalisation, sentiment and TF-IDF of reviews.

Normalisation keeps tokens as arrays in the row (lower-case, letter/digit
runs, stop words dropped, then lemmatised); sentiment is scored on those
arrays in the same row. To fit the TF-IDF vocabulary, each review's terms are
counted inside its row and only totals per term are shuffled. The vocabulary (at
most ``max_features`` terms) is then broadcast to weight the terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.lexicon import Lexicon
from reviewlens.functions.sentiment import with_scores, with_written_scores
from reviewlens.functions.text import spaced_tokens, tokens
from reviewlens.functions.word_arrays import normalised


def processed_tokens(clean: DataFrame, lex: Lexicon, extra_stop_words=()) -> DataFrame:
    """Adds ``text_tokens`` and ``title_tokens``: normalised token arrays.

    ``extra_stop_words`` are removed in addition to the stop-word table.
    """
    extra = sorted({w.lower() for w in extra_stop_words})

    def norm(c):
        if lex.embedded:
            return normalised(spaced_tokens(c), sorted({*lex.stop_words, *extra}), lex.lemmas)
        kept = F.filter(tokens(c), lambda t: ~lex.is_stop(t) & (~t.isin(*extra) if extra else F.lit(True)))
        return F.transform(kept, lambda t: lex.lemma(t))
    return lex.attach(clean).withColumns({"text_tokens": norm("text"), "title_tokens": norm("title")})


def normalize_text(clean: DataFrame, lex: Lexicon) -> DataFrame:
    p = processed_tokens(clean, lex)
    return p.select("line_no", F.array_join("text_tokens", " ").alias("processed_text"),
                    F.array_join("title_tokens", " ").alias("processed_title"))


SENTIMENT_PARTS = (("compound", "compound"), ("positive", "positive"),
                   ("neutral", "neutral"), ("negative", "negative"))


def with_sentiment(processed: DataFrame, lex: Lexicon) -> DataFrame:
    """Adds the eight ``{text,title}_sentiment_*`` columns."""
    return _score_columns(with_scores(processed, {f"_s_{f}": F.col(f"{f}_tokens") for f in ("text", "title")}, lex))


def _score_columns(scored: DataFrame) -> DataFrame:
    fields = ("text", "title")
    return scored.withColumns({f"{f}_sentiment_{part}": F.col(f"_s_{f}.{part}") for f in fields for part, _ in SENTIMENT_PARTS}) \
                 .drop(*(f"_s_{f}" for f in fields))


def with_written_sentiment(clean: DataFrame, lex: Lexicon) -> DataFrame:
    """Adds the same eight columns for text and title as written: no word is
    dropped or lemmatised, so negators, boosters and "but" count, as do capitals
    and exclamation marks. Nothing is rounded."""
    return _score_columns(with_written_scores(lex.attach(clean), {f"_s_{f}": F.col(f) for f in ("text", "title")}, lex))


SENTIMENT_COLUMNS = tuple(f"{f}_sentiment_{p}" for f in ("text", "title") for p, _ in SENTIMENT_PARTS)


def sentiment_scores(clean: DataFrame, lex: Lexicon) -> DataFrame:
    return with_sentiment(processed_tokens(clean, lex), lex).select("line_no", *SENTIMENT_COLUMNS)


# TF-IDF ------------------------------------------------------------------
def _terms(min_chars: int = 2) -> Column:
    return F.filter(F.concat("text_tokens", "title_tokens"), lambda t: F.length(t) >= min_chars)


def with_term_counts(processed: DataFrame, terms: Column) -> DataFrame:
    """(line_no, counts): each row's distinct ``terms`` with their number, as
    an array of (term, tf) in term order.

    Equal terms are neighbours once sorted, so the counts are the distances
    between the places where a new term starts. ``explode_outer`` of a single
    element keeps the optimizer from sorting anew for each use of the array.
    """
    rows = processed.select("line_no", F.explode_outer(F.array(F.array_sort(terms))).alias("_t"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.slice("_t", 1, F.greatest(F.size("_t") - 1, F.lit(0))))
    starts = F.filter(F.transform(F.arrays_zip(F.col("_t").alias("t"), before.alias("b")),
                                  lambda x, i: F.struct(x["t"].alias("term"), i.alias("at"), (x["b"].isNull() | (x["b"] != x["t"])).alias("new"))),
                      lambda x: x["new"] & x["term"].isNotNull())
    rows = rows.select("line_no", F.size("_t").alias("_n"), F.explode_outer(F.array(starts)).alias("_s"))
    ends = F.concat(F.transform(F.slice("_s", 2, F.greatest(F.size("_s") - 1, F.lit(0))), lambda x: x["at"]), F.array("_n"))
    return rows.select("line_no", F.filter(
        F.zip_with("_s", ends, lambda x, end: F.struct(x["term"].alias("term"), (end - x["at"]).cast("long").alias("tf"))),
        lambda x: x["term"].isNotNull()).alias("counts"))


def tfidf_vocabulary(processed: DataFrame, max_features: int = 1000, min_df: int = 5,
                     max_df: float = 0.95) -> DataFrame:
    """(term_idx, term, df, total, idf): the most frequent eligible terms,
    numbered alphabetically; idf = ln((1 + N) / (1 + df)) + 1."""
    n_docs = processed.agg(F.count(F.lit(1))).scalar()
    stats = with_term_counts(processed, _terms()).select(F.inline("counts")).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    eligible = stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_docs))
    top = eligible.orderBy(F.desc("total"), F.asc("term")).limit(max_features)
    return top.withColumn("term_idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int")) \
              .withColumn("idf", F.log((1 + n_docs) / (1 + F.col("df"))) + 1) \
              .select("term_idx", "term", "df", "total", "idf")


def tfidf(processed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(line_no, term_idx, weight), L2-normalised per review.

    The vocabulary goes to every task, so tokens outside it are dropped where the
    text lies. Only the numbers of the terms a review has are shuffled.
    """
    known = processed.select("line_no", F.explode(_terms()).alias("term")) \
        .join(F.broadcast(vocabulary.select("term", "term_idx", "idf")), "term")
    weighted = known.groupBy("line_no", "term_idx").agg((F.count(F.lit(1)) * F.first("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("line_no")))
    return weighted.select("line_no", "term_idx", (F.col("w") / norm).alias("weight"))


# Reference SQL (DuckDB).
from reviewlens.operators.clean import CLEAN_REVIEWS_SQL

_TOKEN_RE = r"[\p{L}\p{N}]+"
PROCESSED_TOKENS_SQL = rf"""{CLEAN_REVIEWS_SQL},
raw_toks AS (
  SELECT line_no, 'text' AS field, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
  FROM (SELECT line_no, regexp_extract_all(lower(coalesce(text, '')), '{_TOKEN_RE}') AS t FROM clean)
  UNION ALL
  SELECT line_no, 'title', unnest(t), generate_subscripts(t, 1)
  FROM (SELECT line_no, regexp_extract_all(lower(coalesce(title, '')), '{_TOKEN_RE}') AS t FROM clean)),
kept AS (
  SELECT r.line_no, r.field, r.pos, coalesce(l.lemma, r.tok) AS tok
  FROM raw_toks r LEFT JOIN lemma_forms l ON l.form = r.tok
  WHERE r.tok NOT IN (SELECT word FROM stop_words))"""

NORMALIZE_TEXT_SQL = f"""WITH {PROCESSED_TOKENS_SQL}
SELECT c.line_no,
  coalesce(string_agg(k.tok, ' ' ORDER BY k.pos) FILTER (WHERE k.field = 'text'), '') AS processed_text,
  coalesce(string_agg(k.tok, ' ' ORDER BY k.pos) FILTER (WHERE k.field = 'title'), '') AS processed_title
FROM clean c LEFT JOIN kept k USING (line_no) GROUP BY c.line_no"""

VOCABULARY_SQL = f"""{PROCESSED_TOKENS_SQL},
terms AS (SELECT line_no, tok AS term FROM kept WHERE length(tok) >= 2),
n AS (SELECT count(*) AS n FROM clean),
stats AS (SELECT term, count(DISTINCT line_no) AS df, count(*) AS total FROM terms GROUP BY term),
top AS (SELECT * FROM stats, n WHERE df >= 5 AND df <= 0.95 * n.n
        ORDER BY total DESC, term COLLATE "binary" LIMIT 1000),
vocab AS (SELECT (row_number() OVER (ORDER BY term COLLATE "binary") - 1)::INTEGER AS term_idx, term, df, total,
                 ln((1 + n) / (1 + df)) + 1 AS idf FROM top)"""

TFIDF_VOCABULARY_SQL = f"WITH {VOCABULARY_SQL} SELECT term_idx, term, df, total, idf FROM vocab"

TFIDF_SQL = f"""WITH {VOCABULARY_SQL},
tf AS (SELECT line_no, term, count(*) AS tf FROM terms GROUP BY line_no, term),
w AS (SELECT tf.line_no, v.term_idx, tf.tf * v.idf AS w FROM tf JOIN vocab v USING (term))
SELECT line_no, term_idx, w / sqrt(sum(w * w) OVER (PARTITION BY line_no)) AS weight FROM w"""

from reviewlens.functions.sentiment import SENTIMENT_FROM_TOKENS_SQL

SENTIMENT_TOKENS_SQL = f"""{PROCESSED_TOKENS_SQL},
toks AS (SELECT line_no, field, row_number() OVER (PARTITION BY line_no, field ORDER BY pos) AS pos, tok FROM kept),
{SENTIMENT_FROM_TOKENS_SQL},
sentiment AS (
  SELECT c.line_no,""" + ",\n".join(
    f"    coalesce({f[:2]}.{p}, 0.0) AS {f}_sentiment_{p}"
    for f in ("text", "title") for p in ("compound", "positive", "neutral", "negative")) + """
  FROM clean c LEFT JOIN scores te ON te.line_no = c.line_no AND te.field = 'text'
               LEFT JOIN scores ti ON ti.line_no = c.line_no AND ti.field = 'title')"""

SENTIMENT_SCORES_SQL = f"WITH {SENTIMENT_TOKENS_SQL} SELECT * FROM sentiment"
