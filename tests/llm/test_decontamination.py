"""Shared passages against a plain search over all windows."""

import random
import re

from relaykit.llm.decontamination import decontaminate

DOCS = "doc_id long, text string, item_id string"
ITEMS = "item_id string, text string, doc_id long"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                      "".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        sought = words(item)
        length = min(10, len(sought))
        windows = {tuple(sought[i:i + length]) for i in range(len(sought) - length + 1)} if length else ()
        for i in range(len(own) - length + 1):
            if tuple(own[i:i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(name)
    return len(own), len(hit), sorted(found), bool(hit)


def test_equals_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "Ärger", "x1", "run", "sea"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(f"i{n}", " ".join(draw(size))) for n, size in enumerate([30, 12, 10, 9, 4, 1, 25, 40])]
    items += [("i3", items[0][1]), ("none", ""), ("null", None), ("rare", "zebra")]
    texts = [None, "", "?!", "zebra", "Zebra zebra"]
    for n in range(60):
        inside = words(items[n % 8][1])
        cut = rng.randrange(len(inside))
        texts.append(", ".join(draw(n) + inside[cut:cut + rng.randrange(4, 20)] + draw(n % 7)))
    texts.append(" ".join(f"w{i}" for i in range(30000)) + " " + items[0][1])
    texts.append((items[6][1] + "\n") * 50)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], DOCS).repartition(3)
    bench = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate(docs, bench).collect()}
    assert got == {n: plain(t, items) for n, t in enumerate(texts)}


def test_long_items_alone_and_empty_tables(spark):
    items = [("a", " ".join(f"w{i}" for i in range(40)))]
    docs = spark.createDataFrame([(1, "say " + " ".join(f"W{i}" for i in range(7, 18)) + " end", "x"),
                                  (2, " ".join(f"w{i}" for i in range(9)), "x")], DOCS)
    bench = spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    assert {r.doc_id: r.n_hit for r in decontaminate(docs, bench).collect()} == {1: 11, 2: 0}
    assert decontaminate(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontaminate(docs.limit(0), bench).count() == 0


def test_texts_with_null_or_equal_ids_have_their_own_hits(spark):
    leaked = " ".join(f"w{i}" for i in range(12))
    rows = [(None, leaked, "x"), (None, "clean text", "x"), (5, f"say {leaked}", "x"), (5, "also clean", "x"), (None, None, "x")]
    bench = spark.createDataFrame([("a", leaked, 1)], ITEMS)
    got = [(r.doc_id, r.n_words, r.n_hit) for r in decontaminate(spark.createDataFrame(rows, DOCS), bench).collect()]
    assert sorted(got, key=str) == sorted([(None, 12, 12), (None, 2, 0), (5, 13, 12), (5, 2, 0), (None, 0, 0)], key=str)
