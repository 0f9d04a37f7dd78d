"""Each stage of the pipeline takes effect on rows made up for the test, and keeps the rest."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from relaykit.llm import tokens


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    draw = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    leaked = draw(30)
    texts = {i: draw(120) for i in range(200)}
    texts |= {i: draw(60) + " nasty vile " + draw(60) for i in range(200, 260)}
    texts |= {300: texts[5], 301: texts[5] + "  ", 310: draw(50) + " " + leaked + " " + draw(50), 320: None, 321: "",
              322: draw(20) + " password = 'abcdefghijkl123' " + draw(20)}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i in range(260)], "doc_id long, quality int, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.collect()})
    everything = set(texts)
    assert set(kept[0]) == everything - set(range(200, 260))
    assert set(kept[1]) == set(kept[0]) - {300, 301, 321}
    assert set(kept[2]) == set(kept[1]) - {310}
    assert set(kept[3]) == set(kept[2])
    assert "abcdefghijkl123" not in kept[3][322].text and kept[3][322].n_chars == len(kept[3][322].text)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[3]) and len(packed) == len(kept[3])


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_different_texts_with_null_or_equal_ids_are_kept(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(120)) for _ in range(6)]
    ids = [None, None, 7, 7, 8, None]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip(ids, texts)]
    copies = [(9, texts[0], "en", "s", 1), (None, texts[1] + " ", "en", "s", 1), (7, texts[4], "en", "s", 1), rows[5], rows[3]]
    docs = spark.createDataFrame(rows + copies, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text.strip() for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text in (texts[0], texts[4])} == {9, 7}


def test_sequences_hold_the_tokens(spark):
    texts = {1: "of the sea and the land", 2: "word " * 3000, 3: None}
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts.items()], SCHEMA)
    rows, sequences = corpus_pipeline.pack_sequences(spark, docs, "").collect(), {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequence = sequences.setdefault(row.sequence_id, [])
        assert len(sequence) == row.offset and len(row.ids) == row.length
        sequence += row.ids
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    encoded = [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts.values()]
    assert sorted(sum(sequences.values(), [])) == sorted(sum(encoded, []))


def test_contaminated_texts_go_by_themselves(spark, tmp_path):
    leaked = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([("b", leaked)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, t, "en", "s", 1) for i in (None, 5) for t in (leaked, f"clean {i}")]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == ["clean 5", "clean None"]
