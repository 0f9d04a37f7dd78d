"""Tables kept current by merging each run's new rows by key.

A merged table is a folder of versions, ``v000001``, ``v000002``, ...; each run reads the latest
complete version, merges its new rows and writes the next version, which becomes visible only once
fully written (Spark's ``_SUCCESS`` marker). A failed run leaves the previous version in force, and
a rerun of the same input produces an equal next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators.delivery import ledger_status
from relaykit.operators.events import capture_exceptions, capture_messages
from relaykit.operators.transactions import transaction_rows
from relaykit.session import folder_exists, materialise
from relaykit.sources.schemas import TABLES
from relaykit.sources.tables import dedupe


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version of the table at ``path``, or None."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p)
                   if s.isDirectory() and s.getPath().getName().startswith("v"))
    for name in reversed(names):
        marker, _ = _fs(spark, f"{path}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{path}/{name}"
    return None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    folder = latest_version(spark, path)
    return spark.read.parquet(folder) if folder else None


def commit_version(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as the next version of the table at ``path`` and returns it read back."""
    spark = df.sparkSession
    current = latest_version(spark, path)
    n = int(current.rsplit("/v", 1)[1]) + 1 if current else 1
    folder = f"{path}/v{n:06d}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


# Delivery ledger --------------------------------------------------------------------------------

LEDGER_COLUMNS = ("event_id", "revision", "status", "http_status", "error")


def merge_ledger(ledger: DataFrame | None, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The ledger after one run: its rows, plus new requests, updated by the responses seen.

    ``requests`` has ``event_id, revision``; ``responses`` the server's rows (repeats allowed).
    A key never leaves the ledger, a new request is inserted as pending, and a response moves a
    key to delivered or failed; a key with a response never returns to pending. Responses naming
    no request are ignored.
    """
    empty = requests.sparkSession.createDataFrame(
        [], "event_id string, revision int, status string, http_status int, error string")
    base = ledger if ledger is not None else empty
    keys = (base.select("event_id", "revision")
            .unionByName(requests.select("event_id", F.col("revision").cast("int")))
            .distinct())
    resp = (responses.dropDuplicates(["event_id"])
            .select("event_id", F.col("revision").cast("int").alias("revision"),
                    F.col("status").alias("__rs"), F.col("error").alias("__re"),
                    F.lit(True).alias("__has")))
    old = base.select("event_id", "revision", F.col("status").alias("__os"),
                      F.col("http_status").alias("__oh"), F.col("error").alias("__oe"))
    merged = (keys.join(old, ["event_id", "revision"], "left")
              .join(resp, ["event_id", "revision"], "left"))
    has = F.coalesce(F.col("__has"), F.lit(False))
    return merged.select(
        "event_id", "revision",
        F.when(has, ledger_status(F.col("__rs"), F.lit(True)))
        .otherwise(F.coalesce(F.col("__os"), F.lit("pending"))).alias("status"),
        F.when(has, F.col("__rs")).otherwise(F.col("__oh")).alias("http_status"),
        F.when(has, F.col("__re")).otherwise(F.col("__oe")).alias("error"))


def upsert_ledger(spark: SparkSession, path: str, requests: DataFrame,
                  responses: DataFrame) -> DataFrame:
    """Merges one run into the ledger table at ``path`` and returns the new version."""
    return commit_version(merge_ledger(read_current(spark, path), requests, responses), path)


# Transactions -----------------------------------------------------------------------------------

def _store(spark: SparkSession, path: str, name: str, arrived: DataFrame) -> DataFrame:
    """Adds newly arrived raw rows to those kept at ``path`` and returns all of them, without copies. Records that are
    there already are not written again."""
    folder = f"{path}/{name}"
    arrived = dedupe(arrived, name)
    if folder_exists(spark, folder):
        arrived = arrived.join(spark.read.schema(TABLES[name][0]).parquet(folder), list(TABLES[name][1]), "left_anti")
    arrived.write.mode("append").parquet(folder)
    return dedupe(spark.read.schema(TABLES[name][0]).parquet(folder), name)


class _Arrived:
    """The raw rows that some sources have sent so far, in the place of the tables of a folder."""

    def __init__(self, span_marks: DataFrame, config_log: DataFrame) -> None:
        self.span_marks, self.config_log = span_marks, config_log

    def raw(self, name: str) -> DataFrame:
        return getattr(self, name)

    def where(self, name: str, condition) -> DataFrame:
        return self.raw(name).where(condition)

    def orders(self) -> DataFrame:
        return self.span_marks.select("source_id", "seq")


def upsert_transactions(spark: SparkSession, path: str, span_marks: DataFrame, config_log: DataFrame,
                        seed: int = 42) -> DataFrame:
    """Keeps the table of kept transactions in their final state at ``path`` current as files of span marks and
    settings arrive, in any order, with overlaps and repeats. Returns the new version.

    A late row can change which span encloses another, which configuration was in force and where a
    transaction ends, but only within its source. So the transactions of the sources named by the new
    rows are built again from all rows that have arrived, and replace, extend or remove the stored ones.
    """
    from relaykit.plans.chain import Chain

    touched = materialise(span_marks.select("source_id").union(config_log.select("source_id")).distinct(), "touched")
    marks, settings = (_store(spark, f"{path}/raw", name, rows).join(touched, "source_id", "left_semi")
                       for name, rows in (("span_marks", span_marks), ("config_log", config_log)))
    chain = Chain(spark, path, seed=seed, tables=_Arrived(marks, settings))
    rebuilt = transaction_rows(chain.latest_transactions).drop("seq")
    stored = read_current(spark, f"{path}/table")
    if stored is not None:
        rebuilt = stored.join(touched, "source_id", "left_anti").unionByName(rebuilt)
    return commit_version(rebuilt, f"{path}/table")


# Captured events --------------------------------------------------------------------------------

CAPTURED_COLUMNS = ("source_id", "seq", "kind", "event_id", "timestamp", "level")


def captured_rows(logs: DataFrame, exceptions: DataFrame, frames: DataFrame) -> DataFrame:
    """Message and error events of one batch of raw rows, in the captured-events shape."""
    msgs = capture_messages(logs.dropDuplicates(["source_id", "seq"]))
    errs = capture_exceptions(exceptions.dropDuplicates(["source_id", "seq", "exc_idx"]),
                              frames.dropDuplicates(["source_id", "seq", "exc_idx", "frame_idx"]))
    return (msgs.select("source_id", "seq", F.lit("message").alias("kind"), "event_id", "timestamp",
                        "level")
            .unionByName(errs.select("source_id", "seq", F.lit("error").alias("kind"), "event_id",
                                     "timestamp", "level")))


def merge_captured(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The table after one batch: new keys inserted, existing ones kept; an error capture seen
    again takes the earliest timestamp over all of its rows so far."""
    if table is None:
        return batch
    b = batch.select("source_id", "seq", F.col("kind").alias("__bk"),
                     F.col("event_id").alias("__be"), F.col("timestamp").alias("__bt"),
                     F.col("level").alias("__bl"))
    j = table.join(b, ["source_id", "seq"], "full")
    has_old = F.col("kind").isNotNull()
    ts = (F.when(~has_old, F.col("__bt"))
          .when((F.col("kind") == "error") & F.col("__bt").isNotNull(),
                F.least(F.col("timestamp"), F.col("__bt")))
          .otherwise(F.col("timestamp")))
    return j.select("source_id", "seq",
                    F.when(has_old, F.col("kind")).otherwise(F.col("__bk")).alias("kind"),
                    F.when(has_old, F.col("event_id")).otherwise(F.col("__be")).alias("event_id"),
                    ts.alias("timestamp"),
                    F.when(has_old, F.col("level")).otherwise(F.col("__bl")).alias("level"))


def upsert_captured_events(spark: SparkSession, path: str, logs: DataFrame, exceptions: DataFrame,
                           frames: DataFrame) -> DataFrame:
    """Merges one batch of newly arrived raw rows into the captured-events table at ``path``."""
    batch = captured_rows(logs, exceptions, frames)
    return commit_version(merge_captured(read_current(spark, path), batch), path)
