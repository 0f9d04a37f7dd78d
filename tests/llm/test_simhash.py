"""Fingerprints and groups against plain versions."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64

from relaykit.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = [words[i:i + 3] for i in range(len(words) - 2)] if len(words) >= 3 else [words] * bool(words)
    hashes = [xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_masks_cover_every_triple_of_bits():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in combinations(range(64), 3):
        changed = sum(1 << b for b in bits)
        assert any(not changed & m for m in masks)


@pytest.mark.parametrize("block", [1000, 5])
def test_groups_equal_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(6)
    texts = [None, "", " \n", "One", "one", "TWO words", "É é É", "a\x1fb c\x0bd e"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(200)]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(200)] = "changed"
            texts.append(" ".join(copy))
    texts.append("long text " * 20000)
    docs = spark.createDataFrame([(i * 7 + 3, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    rows = simhash.near_duplicates(docs).collect()
    prints = {i * 7 + 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)


def test_chains_reach_their_smallest_id(spark):
    ends = list(range(200))
    random.Random(1).shuffle(ends)
    pairs = spark.createDataFrame(list(zip(ends, ends[1:])) + [(300, 301), (302, 302)], "a long, b long")
    got = {r.id: r.root for r in simhash.components(pairs).collect()}
    assert got == {**{i: 0 for i in range(1, 200)}, 301: 300}


def test_repeated_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c d", ""), (1, "a b c d", ""), (None, "x", "")], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
