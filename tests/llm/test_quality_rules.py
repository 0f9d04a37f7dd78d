"""The counts against a plain version, and the guarantee of the cutoffs on labelled rows."""

import re
from math import comb

import numpy as np
import pytest

from relaykit.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, good int"
ROWS = [
    "", None, "   \n\t", "one", "a b c d e f g h a b c d e f g h tail",
    "same line\nsame line\n\n  \nother | line\nsame line", "x " * 50, "é" * 5000 + " ümlaut $#<>",
    "a b c d e f g h\na b c d e f g h", "no\x0bbreak\x1fhere now\r\nno\x0bbreak\x1fhere now\r\n",
    "word " * 30000, "trailing\n", "\n\n\nA B\n A B\nA B\n",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_version(spark):
    rows = [(i, text, None, "s", 1) for i, text in enumerate(ROWS * 3)]
    got = {r.doc_id: tuple(r)[2:7] for r in quality.measure(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_counts(text) for i, text, *_ in rows}


def test_binomial_test_equals_exact_sums():
    exact = [sum(comb(60, i) * 0.1 ** i * 0.9 ** (60 - i) for i in range(k + 1)) for k in range(8)]
    got = quality.exceeds_limit_excluded(np.arange(8), 60, 0.1, 0.05)
    assert got.tolist() == [p <= 0.05 for p in exact]


@pytest.fixture(scope="module")
def graded(spark):
    """Good and bad documents of one language, and a few of another."""
    plain = " ".join(f"word{i}" for i in range(30))
    rows = [(i, plain, "aa", "s", 1) for i in range(900)]
    rows += [(900 + i, plain.replace(" ", " # # "), "aa", "s", 0) for i in range(100)]
    rows += [(1000 + i, plain.replace(" ", " # # "), "bb", "s", 0) for i in range(20)]
    return spark.createDataFrame(rows, SCHEMA)


def test_cutoffs_reject_bad_documents_where_labels_suffice(graded):
    measured = quality.measure(graded)
    cutoffs = quality.choose_cutoffs(measured, graded.selectExpr("doc_id", "good quality"))
    kept = {r.doc_id: r.kept for r in quality.apply_rules(measured, cutoffs).collect()}
    assert all(kept[i] for i in range(900))
    assert not any(kept[i] for i in range(900, 1000))
    assert all(kept[i] for i in range(1000, 1020))  # no good documents: no guarantee, no cutoff


def test_a_hundred_good_labels_are_enough(spark):
    plain = " ".join(f"word{i}" for i in range(30))
    rows = [(i, plain, "cc", "s", 1) for i in range(100)]
    rows += [(100 + i, plain.replace(" ", " # # ") if i % 2 else plain.upper(), "cc", "s", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    measured = quality.measure(docs)
    cutoffs = quality.choose_cutoffs(measured, docs.selectExpr("doc_id", "good quality"))
    kept = {r.doc_id for r in quality.apply_rules(measured, cutoffs).where("kept").collect()}
    assert kept == set(range(100))


def test_no_labels_and_no_documents(spark, graded):
    measured = quality.measure(graded)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.apply_rules(measured, quality.choose_cutoffs(measured, none)).where("kept").count() == 1020
    empty = quality.measure(graded.limit(0))
    assert quality.apply_rules(empty, quality.choose_cutoffs(empty, none)).count() == 0
