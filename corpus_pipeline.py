"""Turns a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, base)``, where ``base`` is the folder of the tables that it learns
from or compares with, and works on all that the stage before it kept. All stages but the last
return the columns of the documents. ``run`` writes what each stage returns to the shared folder and
reads it back for the next one, so a lost executor never costs more than one stage. Only the last
stage's table stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.llm import decontamination, packing, secret_scan, simhash, toxicity
from relaykit.llm.keys import keyed, unkeyed
from relaykit.session import fresh_dir, intermediates, remove_own_folder

#: Pieces packed by one task, which holds their token ids in memory.
PIECES_PER_TASK = 20_000


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return toxicity.remove_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates. Texts that differ are
    told apart also where their ids are null or equal."""
    rows, text = keyed(docs), F.col("doc_id.text_hash")
    groups = simhash.near_duplicates(rows.withColumn("doc_id", text)).select(
        F.col("doc_id").alias("text_hash"), "component_id").distinct()
    first = (rows.groupBy(text.alias("text_hash")).agg(F.min("doc_id").alias("doc_id")).join(groups, "text_hash")
             .groupBy("component_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    return unkeyed(rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that share a passage with the benchmark."""
    rows = keyed(docs)
    found = decontamination.contaminated_spans(rows, spark.read.parquet(f"{base}/benchmark.parquet"))
    return unkeyed(rows.join(found.select("doc_id"), "doc_id", "left_anti")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces the secrets in each text by a mark, and updates the length of the text."""
    return secret_scan.redact(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places the tokens of every document in training sequences. A sequence is made of the ``ids`` of
    its rows, in the order of ``offset``."""
    return packing.pack(packing.token_pieces(docs, with_ids=True), per_task=PIECES_PER_TASK).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents in ``base``."""
    docs, before = spark.read.parquet(f"{base}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with intermediates(spark):
            stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_own_folder(spark, before)
        before = path
    return docs
