"""Runs against a search through all stretches. The repetitive texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from relaykit.llm import periodic_runs as p

SCHEMA = "doc_id long, text string, runs string"


def plain_runs(words, least=12):
    """All runs: for each period, the maximal stretches whose words repeat at that distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_row(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = sorted(plain_runs(words), key=lambda r: (r[0], r[2]))
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(((-n, s, q) for s, n, q in runs), default=None)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), *((best[1], -best[0], best[2], -best[0] * 1000 // best[2]) if best else [None] * 4),
            sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)),
            sha(" ".join(w for i, w in enumerate(words) if i not in gone)))


def repetitive(rng):
    words = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 9))]
        words += part * rng.choice([1, 1, 2, 3, 7]) + part[:rng.randrange(len(part))]
    return words


@pytest.mark.parametrize("least", [12, 5, 4])
def test_runs_of_small_alphabets_equal_a_plain_search(least):
    np = p.np
    rng = random.Random(least)
    for _ in range(300):
        texts = [repetitive(rng) for _ in range(4)]
        rows = np.repeat(np.arange(4), [len(t) for t in texts])
        words = np.array([ord(w) for t in texts for w in t], dtype=np.uint64)
        begin = np.cumsum([0] + [len(t) for t in texts])
        want = sorted((int(begin[i]) + s, n, q) for i, t in enumerate(texts) for s, n, q in plain_runs(t, least))
        assert p.find_runs(p.mix(words), rows, least) == want


def test_reports_equal_a_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "Na na na", "na " * 12, "na\n" * 11, "É é " * 9 + "é", "a\x1fb " * 30]
    texts += [" ".join(repetitive(rng)) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(9000)}" for _ in range(400)) for _ in range(5)]
    texts.append("the same eleven words " * 4000)
    rows = [(i % 60, t, "x") for i, t in enumerate(texts)] + [(None, "la " * 20, "x")] * 2
    got = p.report(p.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    known = {t: plain_row(t) for t in set(texts[:-1])}
    # The long text is one run of period four.
    long_runs = hashlib.sha256(b"0,16000,4\n").hexdigest()
    known[texts[-1]] = (1, 0, 16000, 4, 4_000_000, long_runs, hashlib.sha256(b"the same eleven words").hexdigest())
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *(known.get(t) or plain_row(t))) for i, t, _ in rows), key=key)


def test_no_rows(spark):
    assert p.report(p.periodic_runs(spark.createDataFrame([], SCHEMA))).collect() == []
