"""Licence notices in document texts.

``phrase_places`` counts fixed phrases. ``template_spans`` finds notices that follow a known text
without repeating it exactly: rolling word n-grams of documents and templates are joined by hash,
every match votes for a diagonal (its place in the document minus its place in the template),
neighbouring diagonals are merged, so that a few added or dropped words do no harm, and a span
counts only if it holds enough of the template's words in little more than the template's length,
and all those that tell the licence from its relatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.llm.keys import keyed, unkeyed
from relaykit.llm.text_arrays import ALPHANUMERIC, Texts, blocks

#: Phrases that alone give a label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of well-known licences and of the usual short notices, by label. What stands in brackets tells a
#: licence from its relatives: a notice must hold these words without a change or an insertion.
TEMPLATES = [
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain "
                   "a copy of the License at"),
    ("mit", "Released under the [MIT License]"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted"),
    *[(label, text.format(name=name, version=version))
      for label, name, version in (
          ("gpl-2.0", "GNU General", "2"), ("gpl-3.0", "GNU General", "3"), ("lgpl-2.1", "GNU Lesser General", "2.1"),
          ("lgpl-3.0", "GNU Lesser General", "3"), ("agpl-3.0", "GNU Affero General", "3"))
      for text in ("licensed under the [{name} Public License, version {version}]",
                   "you can redistribute it and/or modify it under the terms of the [{name} Public License] as "
                   "published by the Free Software Foundation, [either version {version} of] the License")],
    ("mpl-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    *[(f"cc-{code}-4.0".lower(), text) for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in (f"licensed under a [Creative Commons {name} 4.0] International License", f"Licensed under [CC {code} 4.0]")],
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Words of the n-grams that documents and templates are joined by.
GRAM = 3
#: Diagonals at most this far apart belong to one span.
SLACK = 3
#: Share of a template's words that a span must hold.
LEAST_SHARE = 0.7


def _words(column: pa.Array):
    words = Texts(column).lower().words(ALPHANUMERIC)
    return words, words.hashes()


def phrase_places(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Per document: ``n_words``, the number of places where a phrase's words stand in a row
    (``n_base``), the first and last of them (in words from 0, null without any), and the sorted
    labels of the phrases. Words are digits, letters and characters beyond ASCII, in lower case;
    a null text has none."""
    phrases = phrases or PHRASES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = []
        for phrase, label in phrases.items():
            words, hashes = _words(pa.array([phrase]))
            sought.append((len(hashes), words.windows(hashes, len(hashes))[1][0], label))
        for batch in batches:
            for block in blocks(batch, "text"):
                words, hashes = _words(block.column("text"))
                n = block.num_rows
                total, first, last = np.zeros(n, np.int64), np.full(n, 1 << 62), np.full(n, -1)
                labels = [set() for _ in range(n)]
                for length, wanted, label in sought:
                    at, found = words.windows(hashes, length)
                    at = at[found == wanted]
                    rows = words.rows[at]
                    place = at - words.first[rows]
                    total += np.bincount(rows, minlength=n)
                    np.minimum.at(first, rows, place)
                    np.maximum.at(last, rows, place)
                    for row in np.unique(rows):
                        labels[row].add(label)
                none = total == 0
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(total),
                     pa.array(first, mask=none), pa.array(last, mask=none),
                     pa.array([sorted(x) for x in labels], pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
             "base_labels array<string>")


def word_grams(docs: DataFrame, length: int = GRAM) -> DataFrame:
    """Every run of ``length`` words of every text: ``doc_id``, ``place`` (in words) and ``gram``
    (its hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words, hashes = _words(block.column("text"))
                at, grams = words.windows(hashes, length)
                rows = words.rows[at]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(rows)), pa.array(at - words.first[rows]),
                     pa.array(grams.view(np.int64))], names=["doc_id", "place", "gram"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, place long, gram long")


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """The n-grams of the templates; as many rows as the templates have words, so small. ``needed`` lists the
    places of those in brackets."""
    rows = []
    for number, (label, text) in enumerate(templates):
        words, hashes = _words(pa.array([text]))
        at, grams = words.windows(hashes, GRAM)
        needed, place = [], 0
        for i, part in enumerate(re.split(r"[\[\]]", text)):
            end = place + len(_words(pa.array([part]))[1])
            # Fewer words than an n-gram are part of the one that ends with them.
            needed += range(max(min(place, end - GRAM), 0), end - GRAM + 1) if i % 2 else []
            place = end
        rows += [(number, label, len(hashes), int(i), int(g), needed) for i, g in zip(at, grams.view(np.int64))]
    return spark.createDataFrame(rows, "template int, label string, template_words int, "
                                       "template_place long, gram long, needed array<long>")


def template_spans(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Spans of documents that follow a template: ``doc_id``, ``label``, ``first_word``,
    ``last_word`` and ``score``, the share of the template's words that the span holds."""
    known = template_grams(docs.sparkSession, templates or TEMPLATES)
    votes = (word_grams(docs).join(F.broadcast(known), "gram")
             .groupBy("doc_id", "template", "label", "template_words", "needed",
                      (F.col("place") - F.col("template_place")).alias("diagonal"))
             .agg(F.collect_set("template_place").alias("held"),
                  F.min("place").alias("first_word"), F.max("place").alias("last_gram")))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > SLACK, F.lit(False))
    spans = (votes.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(order))
             .groupBy("doc_id", "template", "label", "template_words", "needed", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("held"))).alias("held"),
                  F.min("first_word").alias("first_word"),
                  (F.max("last_gram") + GRAM - 1).alias("last_word")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "held", lambda at: F.sequence(at, at + GRAM - 1)))))
    return (spans.withColumn("score", covered / F.col("template_words"))
            .where((F.col("score") >= LEAST_SHARE) & (F.size(F.array_except("needed", "held")) == 0)
                   & (F.col("last_word") - F.col("first_word") < 1.5 * F.col("template_words") + SLACK))
            .select("doc_id", "label", "first_word", "last_word", "score"))


def scan(docs: DataFrame) -> DataFrame:
    """Phrases and template spans together: one row per document, with ``labels`` of both kinds and
    ``score`` (1 for a phrase, else the best share of a template, else 0). Texts are told apart also
    where their ids are null or equal."""
    docs = keyed(docs)
    best = template_spans(docs).groupBy("doc_id").agg(
        F.collect_set("label").alias("template_labels"), F.max("score").alias("share"))
    return (unkeyed(phrase_places(docs).join(best, "doc_id", "left"))
            .withColumn("labels", F.array_sort(F.array_union(
                "base_labels", F.coalesce("template_labels", F.array().cast("array<string>")))))
            .withColumn("score", F.when(F.col("n_base") > 0, 1.0)
                        .otherwise(F.coalesce("share", F.lit(0.0))))
            .drop("template_labels", "share"))
