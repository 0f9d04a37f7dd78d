"""Packed sequences: every piece once, no gaps, and nearly as few sequences as there can be."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from relaykit.llm import packing, tokens


def check_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_best_fit_prefers_the_tightest_room():
    bins, offsets = packing.best_fit(np.array([3, 7, 6, 4, 10]), 10)
    assert bins[0] == bins[1] and bins[2] == bins[3] and len(set(bins)) == 3
    assert offsets.tolist() == [7, 0, 0, 6, 0]


@pytest.mark.parametrize("per_task", [10_000, 300, 7])
def test_rounds_merge_what_tasks_leave(spark, per_task):
    rng = np.random.default_rng(2)
    lengths = np.concatenate([rng.integers(1, 300, 2000), rng.integers(1, 2049, 400), [2048] * 5])
    pieces = spark.createDataFrame([(i, int(n), "kept") for i, n in enumerate(lengths)], "doc_id int, length long, size string")
    rows = packing.pack(pieces, per_task=per_task).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    count = check_gapless(rows, 2048)
    assert count <= lengths.sum() / 2048 * (1.01 if per_task > 100 else 1.3) + 1


def test_small_leftovers_of_many_tasks_share_sequences(spark):
    pieces = spark.createDataFrame([(i, 10) for i in range(400)], "doc_id int, length long")
    assert check_gapless(packing.pack(pieces, per_task=2).collect(), 2048) == 2


def test_documents_are_cut_only_beyond_the_capacity(spark):
    texts = [None, "", "of the", "word " * 5000, "b " * 2047, "b " * 2048]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(packing.token_pieces(docs, with_ids=True), per_task=3).collect()
    check_gapless(rows, 2048)
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.ids for r in own] == [ids[k:k + 2048] for k in range(0, len(ids), 2048)]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own]
        assert [r.start for r in own] == list(range(0, len(ids), 2048))
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0
