"""Token files read back as written, sequences mapped without a copy."""

import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from relaykit.llm import token_files, tokens
from relaykit.session import fresh_dir

SCHEMA = "doc_id long, text string, start long"
TEXTS = ["of the", None, "", "word " * 9000, "a, b", "the # 2", "ä" * 300, "x y z " * 900, " ", "end"] * 4


def expected(texts):
    plain, start, out = Tokenizer.from_file(tokens.default_tokenizer()), 0, []
    for text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_round_trip(spark):
    order = np.random.default_rng(1).permutation(len(TEXTS))
    docs = spark.createDataFrame([(int(i) * 3, TEXTS[i], 5) for i in order], SCHEMA).repartition(5)
    for length in (64, 2048):
        folder = fresh_dir(spark, "test-sequences")
        files = token_files.write_sequences(docs, folder, length=length)
        got = {r.doc_id: tuple(r)[1:] for r in token_files.read_documents(files, folder).collect()}
        assert [got[i * 3] for i in range(len(TEXTS))] == expected(TEXTS)
        first = files.orderBy("part").first()
        mapped = token_files.open_sequences(str(Path(folder.removeprefix("file:")) / first.file))
        assert all(ids.shape[1] == length and not ids.flags.owndata for ids, _ in mapped)
        assert sum(n for _, n in mapped) == first.tokens


def test_repeated_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "b", 0), (1, "a", 0), (1, "a", 0), (None, "c", 0)], SCHEMA)
    folder = fresh_dir(spark, "test-sequences")
    rows = token_files.read_documents(token_files.write_sequences(docs, folder), folder).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (1, 2, 2), (1, 4, 2), (1, 6, 2)]
    folder = fresh_dir(spark, "test-sequences")
    assert token_files.read_documents(token_files.write_sequences(docs.limit(0), folder), folder).count() == 0
