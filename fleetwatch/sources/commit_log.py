"""Tables that jobs add to, safe for jobs that are repeated or run at the same time.

A log is a folder. Each write puts its rows into a new subfolder, then one small file of
commits: the keys that it wrote. Readers take one write for each key and ignore the others, so
a write counts as a whole or not at all, nothing is ever overwritten or deleted, and a job that
runs twice adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "log_key string, committed_at timestamp, attempt string"


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_log(rows: DataFrame, folder: str, keys: DataFrame | None = None) -> None:
    """Write ``rows``, whose column ``log_key`` says what each belongs to.

    ``keys`` (log_key) lists what the write settles; give it where a key may have no rows. Null keys
    are not allowed.
    """
    attempt = f"w{uuid.uuid4().hex}"
    path = f"{folder}/rows/attempt={attempt}"
    rows.write.parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path).select("log_key")
    keys = written if keys is None else keys.select("log_key").unionByName(written)
    # one file, so that all keys appear in the same instant
    keys.distinct().select("log_key", F.current_timestamp().alias("committed_at")).coalesce(1).write.parquet(
        f"{folder}/commits/attempt={attempt}")


def read_log(spark: SparkSession, folder: str, schema: str, latest: bool = False, key: str | None = None) -> DataFrame:
    """The rows of a log: for each key those of its first write, or of its latest one. An absent
    log is empty. ``schema`` names the columns besides ``log_key``; ``key`` asks for one key only."""
    order = F.struct("committed_at", "attempt")
    chosen = _stored(spark, f"{folder}/commits", COMMITS).groupBy("log_key").agg(
        (F.max(order) if latest else F.min(order)).alias("by")).select("log_key", F.col("by.attempt").alias("attempt"))
    rows = _stored(spark, f"{folder}/rows", f"log_key string, {schema}, attempt string")
    if key is not None:
        rows, chosen = rows.where(F.col("log_key") == key), chosen.where(F.col("log_key") == key)
    return rows.join(chosen, ["log_key", "attempt"], "left_semi").drop("attempt", "log_key")
