"""Repeated passages against a plain count of all passages."""

import random
from collections import Counter

import numpy as np
import pytest

from relaykit.llm import substrings

SCHEMA = "doc_id long, text string, spans string"


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, dtype=bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append((len(d), int(np.sum(gone[:-1] & ~np.append(False, gone[:-2]))) if len(d) else 0,
                    bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(rng):
    letters = "abcdefgh éß\n"
    draw = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [draw(n) for n in (45, 60, 130, 39, 41)]
    texts = [None, "", "a" * 300, "ab" * 100, draw(39), draw(500)]
    for i in range(60):
        text = draw(rng.randrange(60)) + rng.choice(shared) + draw(rng.randrange(60)) + rng.choice(shared)
        cut = rng.randrange(len(text))
        texts.append(text if i % 3 else text[:cut] + "x" + text[cut:])
    near = draw(400)
    for _ in range(30):
        cut = rng.randrange(400)
        texts.append(near[:cut] + rng.choice(letters) + near[cut + 1:])
    return texts + texts[60:70]


@pytest.mark.parametrize("most", [1000, 3])
def test_equals_a_plain_count(spark, monkeypatch, most):
    monkeypatch.setattr(substrings, "MOST", most)
    texts = made_up_texts(random.Random(most))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept))
           for r in substrings.deduplicate(docs, length=40, gram=12).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, 40)


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    suffixes = substrings.Suffixes(data, 50)
    starts, groups = rng.permutation(2900), np.sort(rng.integers(0, 40, 2900))
    order = suffixes.sort(starts, groups)
    keys = [(g, data[s:s + 50].tobytes()) for g, s in zip(groups[order], starts[order])]
    assert keys == sorted(keys) and sorted(order.tolist()) == list(range(2900))


def test_long_texts_repeated_ids_and_no_documents(spark):
    passage = " ".join(f"word{i}" for i in range(100))
    rows = [(1, passage + "a" * 600_000, ""), (2, "b" + passage[:450], ""), (2, "other", ""), (2, "other", ""),
            (None, "b" * 399 + passage[100:], "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.n_bytes, r.n_bytes - len(r.kept)) for r in substrings.deduplicate(docs).collect())
    size = len(passage)
    assert got == [(5, 0), (5, 0), (451, 450), (size + 299, size - 100), (size + 600_000, size + 600_000)]
    assert substrings.deduplicate(docs.limit(0)).count() == 0
