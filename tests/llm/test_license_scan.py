"""Phrase places against a plain version, and notices that follow a template loosely."""

import re

from relaykit.llm import licenses

SCHEMA = "doc_id long, text string, label string"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROWS = [
    None, "", "...", "CC BY", "cc, by cc-by ÀCC by", "cc\nby all rights reserved",
    "all rights reserved all rights reserved", "The GNU General  Public\tLicense!",
    "general public licenses", "word " * 20000 + "cc by", "ccby c cby all-rights-reserved é",
]


def plain(text):
    words = re.findall(WORD, "".join(c.lower() if c < "\x80" else c for c in text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            sorted({label for _, label in places}))


def test_phrase_places_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(ROWS * 2)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in licenses.phrase_places(docs).collect()}
    assert got == {i: plain(text) for i, text in enumerate(ROWS * 2)}


def test_notices_with_changed_words_are_found(spark):
    notice = dict(licenses.TEMPLATES)["bsd"]
    longer = notice.replace("source and binary", "source code and in binary")
    rows = [(1, f"intro {longer} outro", "x"), (2, notice[:60], "x"), (3, "Released under the MIT License.", "x"),
            (4, "the license under released mit", "x"), (5, None, "x"), (6, (notice + ". ") * 300, "x")]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.labels for i, r in got.items()} == {1: ["bsd"], 2: [], 3: ["mit"], 4: [], 5: [], 6: ["bsd"]}
    assert got[3].score == 1 and 0.7 <= got[1].score < 1 and got[4].score == 0


def test_related_licences_have_their_own_labels(spark):
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free "
           "Software Foundation; either version {} of the License, or (at your option) any later version.")
    cases = {
        gnu.format("General", "2"): "gpl-2.0", gnu.format("General", "3"): "gpl-3.0",
        gnu.format("Lesser General", "2.1"): "lgpl-2.1", gnu.format("Lesser General", "3"): "lgpl-3.0",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-4.0",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0", "licensed under the GNU General Public License, version 4": None,
    }
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(cases)], SCHEMA)
    got = {r.doc_id: sorted(set(r.labels) - set(licenses.PHRASES.values())) for r in licenses.scan(docs).collect()}
    assert got == {i: [label] if label else [] for i, label in enumerate(cases.values())}


def test_texts_with_null_or_equal_ids_have_their_own_labels(spark):
    mit = "Released under the MIT License"
    docs = spark.createDataFrame([(None, mit, "x"), (None, "plain", "x"), (4, mit + " now", "x"), (4, "", "x")], SCHEMA)
    got = [(r.doc_id, r.n_words, r.labels) for r in licenses.scan(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 5, ["mit"]), (None, 1, []), (4, 6, ["mit"]), (4, 0, [])], key=str)


def test_no_documents(spark):
    assert licenses.scan(spark.createDataFrame([], SCHEMA)).count() == 0
