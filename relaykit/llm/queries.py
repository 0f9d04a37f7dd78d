"""The operators of this package applied to the tables of one folder, each with its usual settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm import (decontamination, language, licenses, minhash, packing, quality, secret_scan, simhash,
                          substrings, token_files, toxicity)
from relaykit.session import fresh_dir, materialise


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules, whose cutoffs reject at
    most five percent of the good documents of any language."""
    measured = materialise(quality.measure(_table(spark, base, "documents")), "quality")
    cutoffs = quality.choose_cutoffs(measured, _table(spark, base, "labels"))
    return quality.apply_rules(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), "score")


def benchmark_decontamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = decontamination.decontaminate(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_files_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Writes the token ids of all documents to Arrow files and lists the documents read from them."""
    docs, folder = _table(spark, base, "documents"), fresh_dir(spark, "sequences")
    return token_files.read_documents(token_files.write_sequences(docs, folder), folder,
                                      docs.schema["doc_id"].dataType.simpleString())


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, base, "documents"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and the places of all spans."""
    def listed(spans: Column) -> Column:
        name = lambda s: F.element_at(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"] + 1)
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])))

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secret_scan.scan(_table(spark, base, "documents")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return simhash.near_duplicates(_table(spark, base, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def minhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of every document by the similarity of word sets, and whether it is the one to keep."""
    return minhash.near_duplicates(_table(spark, base, "documents")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _fold(parts: int) -> Column:
    """Splits documents by their id into folds, so that some can be held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def language_identification(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    docs, held_out = _table(spark, base, "documents"), F.coalesce(_fold(4) == 2, F.lit(False))
    return language.identify(docs, language.sample_languages(docs.where(~held_out)), held_out.alias("held_out"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learnt from labels outside the held-out fold."""
    docs, labels, held_out = _table(spark, base, "documents"), _table(spark, base, "labels"), F.coalesce(
        _fold(5) == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs, model, held_out.alias("held_out")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_substrings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur elsewhere too."""
    size = lambda s: s[1] - s[0]
    return substrings.deduplicate(_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + size(s)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
