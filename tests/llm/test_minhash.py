"""Groups by similar word sets against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from relaykit.llm import links, minhash

SCHEMA = "doc_id long, text string, bands string"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else {tuple(words)} - {()}


def plain_groups(sets):
    group = {i: i for i in sets}
    near = [(a, b) for a, b in combinations(sets, 2)
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in near):
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("members", [1000, 8])
def test_groups_equal_a_plain_version(spark, monkeypatch, members):
    monkeypatch.setattr(minhash, "MEMBERS", members)
    rng = random.Random(8)
    texts = [None, "", " \n", "One", "one", "TWO words", "É é É", "a b c d e f g h", "a b c d e f g h i", "a b c"]
    for size in (9, 30, 200, 200, 400):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(max(2, size // 25))):
                copy[rng.randrange(size)] = f"changed{rng.randrange(3)}"
            texts.append(" ".join(copy))
    texts.append("long text " * 20000)
    docs = spark.createDataFrame([(i * 7 + 3, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    sets = {i * 7 + 3: plain_set(t) for i, t in enumerate(texts)}
    rows = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(sets)


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    for size, shared in ((8, 4), (40, 30), (3000, 1500)):
        agreed = []
        for _ in range(30):
            pool = minhash.mix(rng.integers(1, 1 << 62, 2 * size - shared).astype(np.uint64))
            sets = np.concatenate([pool[:size], pool[size - shared:]])
            sketch = minhash.sketches(sets, np.array([0, size, 2 * size]), 320)
            assert (sketch != minhash._UNFILLED).all()
            agreed.append((sketch[0] == sketch[1]).mean())
        assert abs(np.mean(agreed) - shared / (2 * size - shared)) < 0.04


def test_repeated_and_missing_ids_and_no_documents(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d", ""), (1, "a b c d", ""), (1, "e f g h", ""), (None, "a b c d", ""), (None, "x", "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in minhash.near_duplicates(docs).collect())
    assert got == [(0, 1, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [1_000_000, 10])
def test_links_lead_to_their_smallest_id(spark, monkeypatch, most):
    monkeypatch.setattr(links, "MOST", most)
    ends = [f"{i:03}".encode() for i in range(100)]
    random.Random(1).shuffle(ends)
    pairs = spark.createDataFrame([*zip(ends, ends[1:]), (b"x", b"y"), (b"z", b"z")], "a binary, b binary")
    got = {bytes(r.id): bytes(r.root) for r in links.connected(pairs).collect()}
    assert got == {**{i: b"000" for i in ends if i != b"000"}, b"y": b"x"}
