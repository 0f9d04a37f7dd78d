"""Session settings and shared work folders.

All jobs assume a UTC session: dates, minutes and the envelope time format are UTC by definition.
Folders that jobs write (archives, checkpoints of iterative operators, streaming state, upserted
tables) live under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs rely on, and sensible defaults for large inputs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC; every timestamp rule of the jobs is stated in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "relaykit needs a shared folder for its intermediate and output tables: "
            "set spark.checkpoint.dir to a location every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one run of one job."""
    return f"{shared_root(spark)}/relaykit/{name}-{uuid.uuid4().hex}"


#: Folders of intermediate tables that this process has written and not removed.
_intermediate: list[str] = []


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table, which ``intermediates`` removes."""
    _intermediate.append(fresh_dir(spark, name))
    return _intermediate[-1]


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end of the block, the intermediate tables that jobs wrote inside it. Write or
    collect all results within the block: DataFrames made there can't be read any more after it."""
    before = len(_intermediate)
    try:
        yield
    finally:
        for folder in _intermediate[before:]:
            remove_own_folder(spark, folder)
        del _intermediate[before:]


def job_dir(spark: SparkSession, name: str, *inputs: object) -> str:
    """The output folder of a job under the shared root: the same for every run on the same inputs, so
    that a rerun replaces what the last one wrote."""
    digest = hashlib.md5(repr(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/relaykit/{name}-{digest}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table in a new folder under the shared root and returns a plan
    that reads it back: one job, a short lineage, and file statistics for adaptive planning."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists, in any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that a job of this run created under the shared root (and nothing else)."""
    if not folder.startswith(shared_root(spark) + "/relaykit/"):
        raise ValueError(f"refusing to remove {folder}: not made by relaykit in the shared folder")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "relaykit",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (for development and tests)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ensure_utc(spark)
    return spark
