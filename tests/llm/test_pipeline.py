"""The corpus stages on a small made-up corpus."""

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("aehinorst") for _ in range(rnd.randint(1, 8)))
    text = lambda n: " ".join(word() + rnd.choice(["", "", ",", "."]) for _ in range(n))
    rows = []
    for i in range(600):
        kind = i % 10
        # Junk, copies and a made-up password among ordinary texts.
        t = " ".join([word()] * 80) if kind == 0 else rows[-1][1] if kind == 1 and i > 10 else text(80) + (" password=3f9a77c01b2d" if kind == 2 else "")
        rows.append((i, t, "en", f"src{rnd.randint(0, 3)}", len(t)))
    rows += [(900, None, None, None, None), (901, "", "en", "src0", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id < 600 and doc_id % 3 > 0").selectExpr("doc_id", "int(doc_id % 10 > 0) as quality", "0 as toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = docs.collect()
        assert name == "pieces" or docs.columns == columns
    good = [r for r in kept["quality"] if r.doc_id < 600]
    assert sum(r.doc_id % 10 == 1 for r in good) + sum(r.doc_id % 10 > 1 for r in good) > 500
    unique = [r.text for r in kept["near duplicates"] if r.text]
    assert len(unique) == len(set(unique)) < len(good)
    assert not any("3f9a77c01b2d" in (r.text or "") for r in kept["secrets"]) and len(kept["secrets"]) == len(kept["near duplicates"])
    assert {r.doc_id for r in kept["mix"]} <= {r.doc_id for r in kept["secrets"]}
    assert len(kept["pieces"]) == len(kept["mix"]) and all(r.round_trip for r in kept["pieces"])


def test_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_clashing_columns_repeated_rows_and_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 480")
    docs = docs.unionByName(docs.where("doc_id % 50 = 0 or text is null"))
    names = ("copies", "component_id", "score", "label", "ids", "target", "window")
    docs = docs.selectExpr("*", *(f"concat('own ', doc_id) as {name}" for name in names)).cache()
    assert docs.where("text is null").count() == 2
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 50, name
        assert kept.where(" or ".join(f"{c} <> concat('own ', doc_id)" for c in names)).isEmpty(), name
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
