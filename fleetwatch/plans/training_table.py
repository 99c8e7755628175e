"""The next training table: census records and production records whose true outcome has arrived."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ..contract import CENSUS, NEGATIVE_LABEL, POSITIVE_LABEL
from ..operators.split import fingerprint
from ..session import checkpoint_root, read_table
from ..sources.logs import labelled_traffic
from .census_jobs import clean

SOURCE_KEY = ("origin", "source_id")


def labelled_records(census: DataFrame, log: DataFrame, labels: DataFrame) -> DataFrame:
    """Development rows of the cleaned ``census`` and labelled log rows under one schema, each with
    the column rules that it breaks as ``faults``. Rows of both keep the id of their source."""
    landed = census.where(F.col("source") == "development").select(
        F.lit("census").alias("origin"), F.col("line_id").alias("source_id"), F.lit(None).cast("string").alias("model_name"),
        *CENSUS.names, "label")
    served = labelled_traffic(log, labels, CENSUS.names).select(
        F.lit("production").alias("origin"), F.col("id").alias("source_id"), "model_name", *CENSUS.names, "label")
    income = F.when(F.col("label") == 1, POSITIVE_LABEL).otherwise(NEGATIVE_LABEL)
    return landed.unionByName(served).select(
        *SOURCE_KEY, "model_name", *CENSUS.names, income.alias("income"), F.col("label").cast("int").alias("label"),
        CENSUS.faults().alias("faults"))


def content_version(rows: DataFrame) -> DataFrame:
    """One row: the number of ``rows`` and an id that changes with any of their values, not with their order."""
    digest = F.xxhash64(fingerprint(rows.columns)).cast("decimal(38,0)")
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(digest), F.lit(0)).alias("total")).select(
        F.substring(F.sha2(F.concat_ws(":", "rows", "total"), 256), 1, 16).alias("dataset_id"), "rows")


def write_training_table(records: DataFrame, out_dir: str) -> DataFrame:
    """Write ``records`` to the new folder ``out_dir`` and return the accepted rows as stored.

    ``records/accepted=true`` holds the rows without faults, ``records/accepted=false`` the
    quarantined ones with theirs, and ``version`` the identity of the accepted rows. A refresh is a
    whole snapshot in its own folder, so labels that arrived or changed since the last one are in
    it once; an existing folder raises an error.
    """
    records.withColumn("accepted", F.size("faults") == 0).write.partitionBy("accepted").parquet(f"{out_dir}/records")
    stored = records.sparkSession.read.schema(StructType([*records.schema, StructField("accepted", BooleanType())]))
    table = stored.parquet(f"{out_dir}/records").where("accepted").drop("accepted", "faults")
    content_version(table).write.parquet(f"{out_dir}/version")
    return table


def refresh_training_data(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build, store and return the training table; ``out_dir`` is a new folder below the session's
    checkpoint folder unless given."""
    records = labelled_records(clean(spark, root), read_table(spark, root, "prediction_log"), read_table(spark, root, "outcome_labels"))
    return write_training_table(records, out_dir or f"{checkpoint_root(spark)}/training-table-{uuid.uuid4().hex}")
