"""Sentiment of texts as written against a plain reading of its rules."""

import math
import re

from reviewlens.functions.lexicon import JoinedLexicon, Lexicon
from reviewlens.operators.clean import clean_reviews
from reviewlens.operators.text import SENTIMENT_COLUMNS, with_written_sentiment
from reviewlens.plans import jobs
from reviewlens.sources.tables import read_table

# Made-up reviews: capitals, marks, apostrophes, several contrasts, negated and boosted words.
TEXTS = ["Not GREAT!", "GREAT!!!!!!", "great GREAT", "The room wasn’t very good, but the staff was REALLY nice but slow!", "", None, "!!!", "good bad", "BUT good",
         "not not good", "It's BAD. very. GOOD!", "Good''good good' 'good", "terrible terrible but excellent!!", "ÉTÉ good", "12 GOOD2 good"]


def plain(text, valences, modifiers):
    text = text or ""
    words = re.findall(r"[^\W_]+(?:'[^\W_]+)*", text.replace("’", "'"))
    if not words:
        return 0.0, 0.0, 0.0, 0.0
    lower = [w.lower() for w in words]
    kind = [modifiers.get(w, (None, 0.0)) for w in lower]
    but = next((i for i, (k, _) in enumerate(kind) if k == "contrast"), None)
    values = []
    for i, word in enumerate(words):
        v = valences.get(lower[i], 0.0)
        sign = (v > 0) - (v < 0)
        if sign and word.isupper() and any(c.islower() for c in text):
            v += sign * 0.733
        for d, scale in ((1, 1), (2, 0.95), (3, 0.9)):
            if i >= d and kind[i - d][0] in ("booster", "dampener"):
                v += sign * kind[i - d][1] * scale
        for d in (1, 2, 3):
            if i >= d and kind[i - d][0] == "negator":
                v *= kind[i - d][1]
        if but is not None:
            v *= 0.5 if i < but else kind[but][1] if i > but else 1
        values.append(v)
    s = sum(values)
    if abs(s) > 1e-9:
        s += math.copysign(0.292, s) * min(4, text.count("!"))
    pos, neg, neu = sum(v + 1 for v in values if v > 0), sum(1 - v for v in values if v < 0), sum(v == 0 for v in values)
    total = pos + neg + neu
    return s / math.sqrt(s * s + 15), pos / total, neu / total, neg / total


def test_equals_a_plain_reading(spark, sf0001):
    lex = jobs.lexicon(spark, sf0001)
    made_up = spark.createDataFrame([(-i - 1, "h", "a", t, TEXTS[i - 1]) for i, t in enumerate(TEXTS)], "line_no long, hotel_url string, author string, text string, title string")
    reviews = clean_reviews(jobs._reviews(spark, sf0001)).select(*made_up.columns).unionByName(made_up).persist()
    for row in with_written_sentiment(reviews, lex).collect():
        expected = plain(row.text, lex.valences, lex.modifiers) + plain(row.title, lex.valences, lex.modifiers)
        assert all(math.isclose(row[c], x, abs_tol=1e-9) for c, x in zip(SENTIMENT_COLUMNS, expected)), (row.text, row.title)


def test_example_and_large_tables(spark):
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        ([], "word string"), ([], "form string, lemma string"), ([("great", 3.1)], "term string, valence double"),
        ([("not", "negator", -0.74)], "term string, kind string, weight double"), ([], "term string, aspect string"))]
    review = spark.createDataFrame([(1, "Not GREAT!", None)], "line_no long, text string, title string")
    for most in (50_000, 1):
        lex = Lexicon.from_union(*tables, most=most)
        assert isinstance(lex, JoinedLexicon) == (most == 1)
        got = with_written_sentiment(review, lex).first()
        assert all(math.isclose(got[c], x, abs_tol=1e-6) for c, x in zip(SENTIMENT_COLUMNS, [-0.628366, 0, 0.206764, 0.793236, 0, 0, 0, 0]))
