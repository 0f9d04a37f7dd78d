"""Toxicity of held-out documents, and of texts made up for the test."""

import random

from relaykit.llm import queries, toxicity

DOCS = "doc_id long, text string, toxic string"
LABELS = "doc_id long, toxic int, text string"


def test_ranks_held_out_documents(spark, data_dir):
    base = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = queries.toxicity_scores(spark, base).where("held_out").join(labels, "doc_id").collect()
    hit = [r.score for r in rows if r.toxic == 1]
    miss = sorted(r.score for r in rows if r.toxic == 0)
    above = sum(sum(s > m for m in miss) + sum(s == m for m in miss) / 2 for s in hit) / (len(hit) * len(miss))
    assert above > 0.75
    assert sum(r.predicted for r in rows if r.toxic == 0) < 0.02 * len(miss)


def test_learns_from_few_examples_and_unlabelled_text(spark):
    rng = random.Random(8)
    words = [f"plain{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(600):
        text = rng.choices(words, k=60)
        if i % 6 == 0:
            text[10:10] = rng.sample(["nasty", "vile", "awful"], 2)
        rows.append((i, " ".join(text), None))
        if i < 300:
            labels.append((i, int(i % 6 == 0), None))
    rows += [(1000, None, None), (1001, "", None), (1002, "NASTY! vile", None), (1003, "plain1 " * 20000, None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.train(docs, spark.createDataFrame(labels + labels[:5] + [(None, 1, ""), (7, None, "")], LABELS))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 6 == 0) for i in range(600))
    assert got[1000] == got[1001] < 0.5 <= got[1002] and got[1003] < 0.5
    assert toxicity.remove_toxic(docs, model).count() == len(rows) - 101


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a", ""), (1, "a", "")], DOCS)
    model = toxicity.train(docs, spark.createDataFrame([], LABELS))
    assert all(r.score < 0.5 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), spark.createDataFrame([(1, 1, "")], LABELS))).count() == 0


def test_repeated_rows_are_learnt_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, *rest: seen.append((int(toxic.sum()), int((~toxic).sum()))))
    rows = [(1, "nasty", None)] * 300 + [(1, "vile", None), (None, "a", None), (None, "b", None)] + [(None, "a", None)] * 50
    toxicity.train(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame([(1, 1, "")] * 3, LABELS))
    assert seen == [(2, 4)]
