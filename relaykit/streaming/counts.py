"""Streaming message counts per level and environment, updated as log calls arrive.

The state store keeps the keys of the records counted so far, so repeated rows count once. Each
micro-batch routes its new records, looks up their environment, and writes its counts to
``counts/batch_id=<n>`` in overwrite mode; a retried batch replaces its own rows. The running result is
the sum over the batch tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators import events as ev
from relaykit.plans.messages import level_environment_counts
from relaykit.session import ensure_utc, materialise
from relaykit.sources.schemas import LOGS
from relaykit.streaming.batches import start_batches


def start_message_counts_stream(spark: SparkSession, configs: DataFrame, tag_updates: DataFrame,
                                logs_dir: str, out: str, checkpoint: str, drain: bool = True,
                                max_files_per_trigger: int | None = None):
    """Starts the counting query over the log files landing in ``logs_dir`` and returns it.

    ``configs`` are validated settings; ``tag_updates`` holds one row per update.
    """
    ensure_utc(spark)
    configs = materialise(configs, "stream-configs")
    tag_updates = materialise(tag_updates.where(F.col("key") == "environment"), "stream-tags")

    def handle(batch: DataFrame, batch_id: int) -> None:
        level_environment_counts(ev.capture_messages(batch), configs, tag_updates).write.mode(
            "overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    reader = spark.readStream.schema(LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_batches(reader.parquet(logs_dir).dropDuplicates(["source_id", "seq"]), handle, checkpoint, drain)


def read_message_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts so far: the per-batch counts summed."""
    return (spark.read.parquet(f"{out}/counts").groupBy("level", "environment")
            .agg(F.sum("messages").cast("long").alias("messages")))
