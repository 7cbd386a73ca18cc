"""Findings against the patterns' plain meaning, and held-out windows."""

import hashlib
import random
import re

import numpy as np

from reviewlens.llm.secret_scan import find_spans, labelled_findings, redact_secrets, scan_secrets, train_network, train_on_findings, window

_rnd = random.Random(12)
_hex = lambda n: "".join(_rnd.choice("0123456789abcdef") for _ in range(n))
_words = lambda n: " ".join("".join(_rnd.choice("aehinorst") for _ in range(_rnd.randint(1, 9))) for _ in range(n))
# All credentials below are random and made up for this test.
ODD = [None, "", "token=" + "a" * 7, "TOKEN = 'abcdefgh'", "password: token: abcdefgh12", "api_key=x=secret=12345678", "AKIA" + "B" * 11, "AKIA" + "B" * 12,
       "xAKIA0AKIA" + "C7" * 9, _hex(31) + " " + _hex(32) + "g" + _hex(70), "ſecret=abcdefghij", "é🙂 passwd\"  :  \"A+/=_-.9" + "z" * 40]


def plain_base(text):
    found = []
    for i, (kind, pattern, least, group) in enumerate([
            ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
            ("access", r"AKIA[A-Z0-9]+", 16, 0), ("hex", r"[0-9a-f]+", 32, 0)]):
        found += [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f for _, _, f in sorted(found))


def made_up_docs(spark):
    secret = lambda: _rnd.choice([lambda: f'token = "{_hex(40)}"', lambda: f"password={_hex(18)}", lambda: "AKIA" + "".join(_rnd.choice("ABCXYZ2347") for _ in range(16))])()
    long_word = lambda: "".join(_rnd.choice("aehinorst") for _ in range(25))
    texts = ODD + [f"{_words(20)} {secret() if i % 2 else long_word()} {_words(9)}" for i in range(900)]
    return texts, spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as spans", "'x' as label")


def test_scan(spark):
    texts, docs = made_up_docs(spark)
    net = train_on_findings(labelled_findings(docs))
    got = {r.doc_id: r for r in scan_secrets(docs, net).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        base = plain_base(text)
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest(), text
        assert set(filter(None, base.split(","))) <= set(got[i].spans.split(","))
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(base.count(k) for k in ("assign", "access", "hex"))
    added = sum("learned" in r.spans for i, r in got.items() if i >= len(ODD))
    assert added < 20  # long words are no secrets
    bare = spark.createDataFrame([(i, f"{_words(9)} {_hex(24)} {_words(9)}") for i in range(100)], "doc_id long, text string")
    assert scan_secrets(bare, net).where("spans like '%learned%'").count() > 90  # keys that no pattern knows
    clean = {r.doc_id: r for r in redact_secrets(docs, net).collect()}
    assert clean[0].text is None and clean[3].text == "[secret]'" and clean[3].label == "x" and not any(plain_base(r.text) for r in clean.values())
    assert scan_secrets(docs.limit(0), net).collect() == []


def test_held_out_windows_and_threshold():
    rows = [(window(f"{_words(5)} {_hex(30)} x", 40), 1) if i % 2 else (window(_words(20), 40), 0) for i in range(3000)]
    net = train_network([w for w, _ in rows[:2000]], np.array([l for _, l in rows[:2000]]))
    scores, truth = net.score([w for w, _ in rows[2000:]]), np.array([l for _, l in rows[2000:]])
    assert (scores[truth == 1] >= net.threshold).mean() >= 0.97 and (scores[truth == 0] >= net.threshold).mean() < 0.05
    assert not (train_network(["x" * 72] * 20, np.zeros(20, int)).score(["y" * 72]) >= 2).any()


def test_rest_of_a_run_is_a_candidate():
    # Made-up key id with its secret behind a slash, and another run.
    key = "AKIA" + "B7" * 8
    text = f"{key}/{'wJalrXUtnFEMI7bPxRfi' * 2} {'x' * 30}"
    assert find_spans(text) == ([(0, 1, 20)], [(20, 61), (62, 92)])


def test_short_keys_and_keys_at_the_end_of_an_address(spark):
    _, docs = made_up_docs(spark)
    net = train_on_findings(labelled_findings(docs))
    # Made-up addresses and keys.
    path = "//hooks.example.com/services/another/one/there/"
    rows = [(i, f"{_words(9)} {_hex(16) if i % 2 else path + _hex(24)} {_words(9)}") for i in range(100)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), net).where("spans like '%learned%'")
    assert found.where("doc_id % 2 = 0").count() > 45 and found.where("doc_id % 2 = 1").count() > 45


def test_few_known_secrets_are_enough_to_learn_from(spark):
    # Made-up keys: five that a pattern knows, among texts without any other candidate.
    texts = [_words(40) + (f" {_hex(40)} " + _words(5) if i % 80 == 0 else "") for i in range(400)]
    net = train_on_findings(labelled_findings(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    bare = [(i, f"{_words(9)} {_hex(28) if i % 2 else _words(9).replace(' ', '')} {_words(9)}") for i in range(200)]
    found = scan_secrets(spark.createDataFrame(bare, "doc_id long, text string"), net).where("spans like '%learned%'")
    assert found.where("doc_id % 2 = 1").count() > 90 and found.where("doc_id % 2 = 0").count() < 10


def test_unknown_keys_are_found_in_the_texts_learnt_from(spark):
    # Made-up keys of two kinds that no pattern knows, in half of the texts.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = [_hex(24) if i % 4 == 1 else "ghp_" + "".join(_rnd.choice(letters) for _ in range(36)) for i in range(1, 1200, 2)]
    texts = [f"{_words(40)} {keys[i // 2] if i % 2 else _words(4).replace(' ', '-')} {_words(30)}" for i in range(1200)] + [f"{_words(20)} token={_hex(20)}"] * 9
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = scan_secrets(docs, train_on_findings(labelled_findings(docs))).where("doc_id < 1200 and spans like '%learned%'")
    assert found.where("doc_id % 2 = 1").count() >= 540 and found.where("doc_id % 2 = 0").count() <= 6
