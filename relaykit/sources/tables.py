"""Readers for the raw telemetry tables.

``read_raw`` returns rows exactly as stored; ``read_table`` collapses redelivered copies on the
table's record key. Both read Parquet with the declared schema, so the scan prunes columns and takes
pushed-down filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.session import folder_exists
from relaykit.sources.schemas import TABLES

#: The tables whose records are put in the order of their source.
ORDERED = ("logs", "exceptions", "span_marks", "tag_updates")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All stored rows of table ``name`` under folder ``base``, with the declared schema."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


#: What the rows of a table are nested into. Copies are collapsed where those rows meet, so one shuffle does for both.
OWNER = {"attachments": ("source_id", "seq"), "frames": ("source_id", "seq", "exc_idx"),
         "span_marks": ("source_id", "span_id")}


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Collapse rows that repeat a record key of table ``name`` (they are copies of one record)."""
    _, key = TABLES[name]
    if name not in OWNER:
        return df.dropDuplicates(list(key))
    # Copies are equal in every column, so they have the same owner. The rows are wide: numbering them costs far less than
    # an aggregate over all columns, and leaves them sorted for what groups them by their owner.
    order = Window.partitionBy(*OWNER[name]).orderBy(*[k for k in key if k not in OWNER[name]])
    numbered = df.repartition(*OWNER[name]).withColumns({"__first": F.rank().over(order), "__row": F.row_number().over(order)})
    return numbered.where("__row = __first").drop("__row", "__first")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One row per record of table ``name``: stored rows with redelivered copies collapsed."""
    return dedupe(read_raw(spark, base, name), name)


class Tables:
    """Lazy access to the de-duplicated tables of one folder, e.g. ``Tables(spark, base).logs``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def where(self, name: str, condition) -> DataFrame:
        """Records of ``name`` that satisfy ``condition``, filtered before copies are collapsed.

        Copies of a record are equal in every column, so filtering first gives the same rows,
        and the filter reaches the Parquet scan instead of waiting behind the de-duplication."""
        return dedupe(self.raw(name).where(condition), name)

    def orders(self) -> DataFrame:
        """``source_id`` and ``seq`` of all stored rows that jobs put in order, of the tables that the folder holds."""
        found = [name for name in ORDERED if folder_exists(self.spark, table_path(self.base, name))]
        return reduce(DataFrame.union, [self.raw(name).select("source_id", "seq") for name in found])
