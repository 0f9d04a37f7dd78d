"""Languages of held-out texts, and the parser against a plain search for the longest match."""

import random

import numpy as np
import pyarrow as pa
import pytest

from relaykit.llm import language, queries
from relaykit.llm.text_arrays import Texts

SCHEMA = "doc_id long, text string, lang string, score int"


def plain_phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in sample:
            end += 1
        at = max(end - 1, at + 1)
        count += 1
    return count


def test_phrases_equal_a_plain_search():
    rng = random.Random(2)
    sample = "".join(rng.choice("abcd ") for _ in range(400))
    texts = ["".join(rng.choice("abcd e") for _ in range(rng.randrange(1, 200))) for _ in range(60)]
    stretches, rows = language._stretches(Texts(pa.array(["", *texts])))
    assert rows.tolist() == list(range(1, 61))
    got = language.Parser(sample.encode()).phrases(stretches)
    plain = [plain_phrases(t, sample) for t in texts]
    assert all(abs(g - p) <= t.count("e") for g, p, t in zip(got, plain, texts))
    assert [g for g, t in zip(got, texts) if "e" not in t] == [p for p, t in zip(plain, texts) if "e" not in t]


def test_held_out_documents(spark, data_dir):
    rows = queries.language_identification(spark, str(data_dir / "sf0.01")).where("held_out")
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    right = [r.lang == r.lang_pred for r in rows.join(docs, "doc_id").collect()]
    assert len(right) > 200 and np.mean(right) > 0.98


def test_texts_without_language(spark):
    rows = [(1, "lo mi sa " * 50, "aa", 1), (2, "krz wzt bzk " * 50, "bb", 1), (3, None, "aa", 1), (4, "", None, 1),
            (5, "12 :-) 3", "aa", 1), (6, "Sa mi Lo", None, 1), (7, "wzt " * 30000, None, 1), (8, "本", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    samples = language.sample_languages(docs)
    assert [name for name, _ in samples] == ["aa", "bb"]
    got = {r.doc_id: r for r in language.identify(docs, samples).collect()}
    assert [got[i].lang_pred for i in range(1, 9)] == ["aa", "bb", "und", "und", "und", "aa", "bb", "aa"]
    assert got[7].score == pytest.approx(1) and got[3].score == 0 and got[8].score == pytest.approx(0.5, abs=0.1)
    assert {r.lang_pred for r in language.identify(docs, ()).collect()} == {"und"}
    assert language.identify(docs.limit(0), samples).count() == 0


def test_samples_of_rows_without_ids_are_bounded(spark):
    docs = spark.range(20_000).selectExpr("cast(null as long) doc_id", "concat('text ', id % 10000) text", "'aa' lang")
    whole = language.sample_languages(docs, size=50_000)[0][1]
    assert 2000 < len(whole) < 8000  # about 400 of 10,000 texts


def test_samples_come_from_whole_texts(spark):
    text = "".join(f"word{i} " for i in range(2000))
    docs = spark.createDataFrame([(1, text, "aa", 1), (1, text, "aa", 1)], SCHEMA)
    sample = language.sample_languages(docs, size=len(text) * 2)[0][1].decode()
    assert len(sample) < len(text) + 100 and all(f"word{i} " in sample for i in (1, 1000, 1990))
