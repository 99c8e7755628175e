"""Helpers for idempotent per-batch outputs on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows under folder/batch_id=<id>, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written so far (optionally only by batches before ``before``)."""
    full = schema + ", batch_id long"
    try:
        df = spark.read.schema(full).option("basePath", folder).parquet(f"{folder}/batch_id=*")
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col("batch_id") < before)
