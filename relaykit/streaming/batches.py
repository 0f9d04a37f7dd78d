"""How the delivery and counting streams run: state in RocksDB, and every micro-batch stored before it is used.

Repeated rows are found by Spark's own state store, so a batch never reads what earlier ones wrote. The
number of state partitions is the ``spark.sql.shuffle.partitions`` of a stream's first start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from relaykit.session import fresh_dir, remove_own_folder

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  drain: bool = True, processing_time: str = "10 seconds"):
    """Starts a query that passes each micro-batch to ``handle(batch, batch_id)``, and returns it.

    The batch is a table that lasts until ``handle`` returns: reading the stream's own batch twice would run
    its stateful operators twice. With ``drain`` the query stops once the backlog is done.
    """
    spark = stream.sparkSession

    def stored(batch: DataFrame, batch_id: int) -> None:
        path = fresh_dir(spark, "stream-batch")
        try:
            batch.write.parquet(path)
            handle(spark.read.schema(batch.schema).parquet(path), batch_id)
        finally:
            remove_own_folder(spark, path)

    writer = stream.writeStream.foreachBatch(stored).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=processing_time)
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_PROVIDER, before)
