"""Quality rules against plain Python; the classifier and the language model
against held-out and hand-counted values."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import perplexity_rules
from reviewlens.llm.perplexity_rules import UNIT, apply_quality_rules, count_pairs, pair_losses, score_texts
from reviewlens.llm.quality_model import score_quality, text_features, train_quality_model

_rnd = random.Random(8)
_word = lambda: "".join(_rnd.choice("ethanors") for _ in range(_rnd.randint(1, 8)))
_clean = lambda n: " ".join(_word() + _rnd.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_rules(spark):
    texts = [None, "", " \n ", "a", "a b c a b c", "x\nx\n \nx \nx", "#é* $\x0b%\r\n&|<>", "spam " * 80, "one two three four " * 30]
    texts += [_clean(_rnd.randint(30, 200)) for _ in range(80)] + ["q" * 20 + " zxqj" * 0 + " ".join(f"{i}:{i * 7919}" for i in range(90))]
    rows = [(i, t, None if i % 9 == 5 else "en") for i, t in enumerate(texts)] + [(900, "", "void")]
    got = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as code", "1 as upper")).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        r, own = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own, text
        assert r.base_failed == (own[0] < 50 or 100 * own[4] > 50 * own[0]) and not (r.base_failed and r.kept)
    clean = [r for i, r in got.items() if 9 <= i < 89 and not r.base_failed]
    assert all(r.kept for r in clean) and not got[89].base_failed and not got[89].kept
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_copies_of_one_text_do_not_set_the_band(spark):
    # Made-up texts: four fifths are copies of one of them, half of these with another last word.
    clean, copied = [_clean(120) for _ in range(60)], _clean(120)
    texts = clean + [copied + (f" {_word()}" if i % 2 else "") for i in range(240)]
    got = apply_quality_rules(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()
    assert len(got) == len(texts) and all(r.kept for r in got)


def plain_losses(texts):
    """Mean loss of each text, each pair taken out of the counts before it is judged."""
    split = lambda t: re.findall(r"[^\s.,;:?!'\"()|-]+", (t or "").lower())
    pairs = [list(zip([None, *split(t)], split(t))) for t in texts]
    counts = Counter(p for own in pairs for p in own)
    places = Counter(w for _, w in counts)

    def discounts(values):
        seen = [sum(v == i for v in values) for i in range(5)]
        y = seen[1] / max(1, seen[1] + 2 * seen[2])
        return [0] + [min(i, max(0.1, i - (i + 1) * y * seen[i + 1] / max(1, seen[i]))) for i in (1, 2, 3)]

    d, e = discounts(counts.values()), discounts(places.values())

    def loss(pair):
        left = counts - Counter([pair])
        before = Counter(w for _, w in left)
        alone = (before[pair[1]] - e[min(3, before[pair[1]])] + sum(e[min(3, v)] for v in before.values()) / (len(places) + 1)) / sum(before.values())
        after = {w: n for (b, w), n in left.items() if b == pair[0]}
        own = after.get(pair[1], 0)
        return -math.log((own - d[min(3, own)] + sum(d[min(3, n)] for n in after.values()) * alone) / sum(after.values()) if after else alone)

    return [sum(map(loss, own)) / len(own) if own else None for own in pairs]


@pytest.mark.parametrize("common", [perplexity_rules.COMMON, 20, 1])
def test_losses_equal_plain_counts(spark, monkeypatch, common):
    monkeypatch.setattr(perplexity_rules, "COMMON", common)  # pairs looked up everywhere, in part or in ranges only
    monkeypatch.setattr(perplexity_rules, "RANGE", 50)
    texts = ["The cat sat on the mat.", "the cat sat | on a hat", None, "...", "A dog sat on the cat; the dog sat", "on the mat the cat sat", "zebra", "the the the the the"]
    docs = spark.createDataFrame([(i // 2, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")  # ids repeat
    losses = pair_losses(count_pairs(docs, docs.select("doc_id").limit(0)))
    got = [r.log_perplexity for r in score_texts(docs.coalesce(1), losses).orderBy("doc_id", "n_words", "word_chars").collect()]
    want = plain_losses(texts)
    assert sorted(x for x in got if x is not None) == pytest.approx(sorted(x for x in want if x is not None), abs=1 / UNIT)
    assert got.count(None) == want.count(None) == 2


def test_features_do_not_depend_on_the_next_text():
    texts = [b"ab", b"", b"Z", b"!!", b""]
    together = text_features(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    alone = [text_features(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert (together == alone).all()


def test_classifier_on_held_out_texts(spark):
    junk = lambda n: _rnd.choice([lambda: (_word() + " ") * n, lambda: " ".join(_word() + "***" for _ in range(n)), lambda: _clean(n).upper() + "!!"])()
    good = [_rnd.random() < 0.8 for _ in range(1500)]
    rows = [(i, _clean(_rnd.randint(20, 90)) if g else junk(_rnd.randint(20, 90)), int(g)) for i, g in enumerate(good)] + [(5000, None, None), (5001, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("positive", F.lit(1))
    labels = docs.where("doc_id % 3 <> 0").select("doc_id", "quality")
    model = train_quality_model(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held = [i for i in range(0, 1500, 3)]
    assert np.mean([(got[i] >= 0.3) == good[i] for i in held]) > 0.95
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert score_quality(docs.limit(2), train_quality_model(docs, labels.limit(0))).select("score").collect()[0].score == 0.5
    assert train_quality_model(docs.limit(0), labels.limit(0)).prior == 0
