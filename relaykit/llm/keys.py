"""Keys that tell documents apart when ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed(docs: DataFrame) -> DataFrame:
    """The same rows with a key in the place of ``doc_id``, made of the id and a hash of the text. Keys
    are equal for rows of one id and text only, also where the id is null, and are ordered by id, with
    null ids last."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("doc_id", F.struct(
        F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(text).alias("text_hash")))


def unkeyed(rows: DataFrame) -> DataFrame:
    """The same rows with the ids that ``keyed`` replaced."""
    return rows.withColumn("doc_id", F.col("doc_id.doc_id"))
