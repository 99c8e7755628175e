"""Session settings and table access shared by every job."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "fleetwatch",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the library expects: UTC, adaptive execution, no UI.

    On a cluster, pass no ``checkpoint_dir`` and let the cluster's own
    ``spark.checkpoint.dir`` stand.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs that cut lineage use it."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path


def store(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in a new folder below the checkpoint folder. Unlike after
    ``checkpoint``, each reader takes only the columns and rows that it needs."""
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the data folder ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of ``root`` as a file stream (new files of the table arrive as new batches)."""
    schema = spark.read.parquet(os.path.join(root, f"{name}.parquet")).schema
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a glob keeps the source a directory listing even when the table is a single file
    return reader.parquet(os.path.join(root, f"{name}.parqu[e]t"))
