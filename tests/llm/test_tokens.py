"""Token records and unigram pieces against the tokenizer libraries themselves."""

import os
import random
import zlib

import numpy as np
import pytest

from reviewlens.llm.token_records import frame, masked_crc32c, record_checksums, token_ids, unframe, write_token_records
from reviewlens.llm.unigram_pieces import UnigramModel, encode_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
BPE = f"{FOLDER}/byte_bpe_50k.json"
# Made-up texts with every kind of white space, long runs, rare characters and repeats.
TEXTS = ["", " ", "  ", "a", " a", "a ", "a  b", "the  cat \n sat", "\n\n x", "don't 'll  stop", "x\t y", "x \t y  z 　", "日本語 テキスト 🙂🙂", "Ça va été",
         "a" * 70_000, "   lots   of   space   ", "1234567 89,0.\r\n\r\nEnd", "the the the the", "x <|endoftext|> y<|endoftext|>", "ĠĊ Ġ", "abc¹²½ Ⅷ ٣ हिन्दी e\u0301x \u00ad\x7f", "\x00\x01 \x1c x"]
_rnd = random.Random(9)
TEXTS += ["".join(_rnd.choice(" \n ab\tcé.,🙂1'") for _ in range(_rnd.randint(1, 60))) for _ in range(400)]


def plain_masked_crc(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums():
    pieces = [os.urandom(n) for n in (4, 5, 1023, 1024, 1025, 3000, 8)]
    got = masked_crc32c(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]))
    assert got.tolist() == [plain_masked_crc(p) for p in pieces]
    assert plain_masked_crc(b"123456789") == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_damaged_records_are_found():
    raw, places = frame(np.arange(40, dtype=np.uint8), np.array([0, 8, 40]))
    data = np.frombuffer(raw, np.uint8).copy()
    assert unframe(data, places)[0].tolist() == list(range(40))
    data[30] ^= 1
    with pytest.raises(ValueError):
        unframe(data, places)


def test_ids_equal_the_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    ids, counts = token_ids(TEXTS, BPE)
    got = np.split(ids, np.cumsum(counts)[:-1])
    for text, own in zip(TEXTS, got):
        assert own.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_records_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BPE)
    rows = [(3 * i - 5, None if i == 7 else t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(_rnd.sample(rows, len(rows)), "doc_id long, text string").selectExpr("*", "1 as start", "'x' as file")
    start, expected = 0, []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, record_checksums(write_token_records(docs, BPE)).collect())) == expected
    assert record_checksums(write_token_records(docs.limit(0), BPE)).collect() == []


@pytest.fixture(scope="module")
def pieces():
    return UnigramModel.load(f"{FOLDER}/piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, pieces, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.ParseFromString(open(f"{FOLDER}/piece_bpe_32k.model", "rb").read())
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, pieces.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [t for t in TEXTS if "\x00" not in t and len(t) < 10_000]
    ids, counts = pieces.encode(texts)
    score = lambda x: sum(pieces.scores[i] if i not in set(pieces.byte_ids.tolist()) else 0 for i in x)
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        other = library.encode(text)
        assert own.tolist() == other or abs(score(own.tolist()) - score(other)) < 1e-3, repr(text)
    docs = spark.createDataFrame([*enumerate(TEXTS), (-1, None), (-2, "▁ x")], "doc_id long, text string").selectExpr("*", "0 as ids")
    got = {r.doc_id: r for r in encode_pieces(docs, pieces).collect()}
    assert len(got) == len(TEXTS) + 2 and [i for i, r in got.items() if not r.round_trip] == [-2]
    assert got[-1].ids == [] and got[3].ids == ids[counts[:3].sum():counts[:4].sum()].tolist()
