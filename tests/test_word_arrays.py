"""Sentiment of whole batches against the rules applied row by row."""

import pyarrow as pa
from pyspark.sql import functions as F

from reviewlens.functions import word_arrays
from reviewlens.functions.lexicon import Lexicon
from reviewlens.functions.sentiment import sentiment, with_scores
from reviewlens.operators.text import processed_tokens


def test_batches_follow_the_rules_of_single_rows(spark):
    lex = Lexicon([], {}, {"good": 1.9, "bad": -2.5, "great": 3.1}, {"very": ("booster", 0.293), "not": ("negator", -0.74), "hardly": ("dampener", -0.293), "but": ("contrast", 1.5)}, {})
    rows = ["", "room", "good", "very very good", "not very good but hardly bad great", "but good", "great but bad but good", "not", "bad not a good not very great"]
    df = spark.createDataFrame([(i, r.split()) for i, r in enumerate(rows * 3)], "line_no long, t array<string>").coalesce(1)
    scored = with_scores(df.withColumn("expected", sentiment(F.col("t"), lex)), {"score": F.col("t")}, lex)
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()
    assert all(r.score == r.expected for r in scored.collect())


def test_bytes_of_a_part_of_an_array_are_replaced():
    texts = pa.array(["A", None, "B-c\u00e9", "", "D.e"])
    assert word_arrays.recoded(texts[1:], word_arrays.WORDS).to_pylist() == [None, "b c\u00e9", "", "d e"]
    assert word_arrays.recoded(pa.array([], pa.string()), word_arrays.WORDS).to_pylist() == []
