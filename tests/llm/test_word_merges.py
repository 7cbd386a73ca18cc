"""Backtracking BPE against the tokenizers library itself."""

import os
import random

import numpy as np
import pytest

from reviewlens.llm.word_merges import MergeEncoder, encode_merges

FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
# Made-up texts: all kinds of white space, special tokens inside words, capitals with odd lower case, long runs.
TEXTS = ["", " ", "a", " The cat's DON'T we'RE 'LL", "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> <|", "ΑΣ İstanbul ǅ ﬁ é Ça ÉTÉ", "a\x1cb \x1d c\x85d\xa0e f \x00",
         "1234567 89,0.\r\n\r\nEnd", "日本語 テキスト 🙂🙂", "a" * 30_000, "ab" * 9_000, "word " * 20_000, "¹½Ⅷ ٣ हिन्दी ­\x7f"]
_rnd = random.Random(4)
TEXTS += ["".join(_rnd.choice("aaabbthein's ,é") for _ in range(_rnd.randint(1, 50))) for _ in range(3000)]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def test_ids_and_decoded_texts_equal_the_library(library):
    encoder = MergeEncoder(FILE)
    ids, lengths = encoder.encode(TEXTS)
    for text, own, decoded in zip(TEXTS, np.split(ids, np.cumsum(lengths)[:-1]), encoder.decode(ids, lengths).to_pylist()):
        expected = library.encode(text, add_special_tokens=False).ids
        assert own.tolist() == expected, repr(text[:50])
        assert decoded == library.decode(expected, skip_special_tokens=False), repr(text[:50])


def test_compatible_pairs_are_those_that_merging_keeps(library):
    encoder = MergeEncoder(FILE)
    inner = [i for i in range(49_000) if not encoder.tokens[i].as_py().endswith("</w>")]
    final = [i for i in range(49_000) if encoder.tokens[i].as_py().endswith("</w>") and encoder.tokens[i].as_py()[:1].isascii()]
    checked = 0
    for _ in range(4000):
        pair = _rnd.choice(inner), _rnd.choice(final)
        word = "".join(encoder.tokens[i].as_py() for i in pair).removesuffix("</w>")
        if word.isascii() and word.isalpha() and word.islower():
            assert encoder.fits(*pair) == (library.encode(word, add_special_tokens=False).ids == list(pair)), word
            checked += 1
    assert checked > 1000


def test_table(spark, library):
    rows = [(i, text) for i, text in enumerate(TEXTS[:13])] + [(3, TEXTS[3]), (None, "x"), (90, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "'x' as decoded")
    got = sorted(map(tuple, encode_merges(docs, FILE).collect()), key=repr)
    expected = [(i, library.encode(text or "", add_special_tokens=False).ids) for i, text in rows]
    assert got == sorted([(i, ids, library.decode(ids, skip_special_tokens=False)) for i, ids in expected], key=repr)
    assert encode_merges(docs.limit(0), FILE).collect() == []
