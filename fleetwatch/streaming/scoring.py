"""Scoring inbound request bodies as a stream with each model's production version.

Per micro-batch, requests are checked exactly as in batch parsing and one version per model is
chosen: the target of its production alias. If that version is not in the model store, the one
that the model served in the batch before stays. The choice is stored with the batch, so a
restart goes on with the same versions. Requests of a model without a production version, or
with none that ever loaded, are rejected as ``model_not_loaded``. Scored records and rejected
requests are written under the batch id: a replayed batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS, NEGATIVE_LABEL, POSITIVE_LABEL
from ..operators.stored_model import pack_versions, score_versions
from ..sources.requests import accepted_records, request_status
from .batches import read_batches, write_batch

SERVING = "model_name string, version int"
PREDICTIONS = ("request_id string, position int, model_name string, model_version string, probability double, "
               f"prediction int, label string, batch_size int, {CENSUS.ddl}")
REJECTIONS = "request_id string, kind string, status_code int, detail string"


def choose_versions(production: DataFrame, store: DataFrame, before: DataFrame) -> DataFrame:
    """(model_name, version) to serve, for models whose production alias is set.

    ``production`` and ``before`` hold (model_name, version): the alias targets, and what was served last.
    """
    stored = store.select("model_name", "version").distinct().withColumn("_stored", F.lit(True))
    last = before.select("model_name", F.col("version").alias("_last"))
    return (production.where(F.col("version").isNotNull()).join(stored, ["model_name", "version"], "left")
            .join(last, "model_name", "left")
            .select("model_name", F.when(F.col("_stored"), F.col("version")).otherwise(F.col("_last")).cast("int").alias("version"))
            .where(F.col("version").isNotNull()))


def score_request_stream(payloads: DataFrame, production: Callable[[], DataFrame], store: Callable[[], DataFrame],
                         out_dir: str, checkpoint: str, threshold: float = 0.5):
    """``production()`` gives (model_name, version) and ``store()`` the model store, both as of now."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = read_batches(spark, f"{out_dir}/serving", SERVING, before=batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        terms = store()
        write_batch(choose_versions(production(), terms, earlier.where(F.col("batch_id") == F.lit(last))),
                    f"{out_dir}/serving", batch_id)
        serving = read_batches(spark, f"{out_dir}/serving", SERVING).where(F.col("batch_id") == batch_id).drop("batch_id")
        status = request_status(batch).checkpoint()
        scored = score_versions(accepted_records(status), pack_versions(terms.join(serving, ["model_name", "version"])))
        predicted = F.col("probability") >= threshold
        write_batch(scored.select(
            "request_id", "position", "model_name", F.col("version").cast("string").alias("model_version"), "probability",
            predicted.cast("int").alias("prediction"), F.when(predicted, POSITIVE_LABEL).otherwise(NEGATIVE_LABEL).alias("label"),
            "batch_size", *CENSUS.names), f"{out_dir}/predictions", batch_id)
        refused = status.where(F.col("status") != "accepted").select(
            "request_id", F.col("status").alias("kind"), "status_code", F.to_json("errors").alias("detail"))
        unserved = status.where(F.col("status") == "accepted").join(serving, "model_name", "left_anti").select(
            "request_id", F.lit("model_not_loaded").alias("kind"), F.lit(503).alias("status_code"),
            F.lit(None).cast("string").alias("detail"))
        write_batch(refused.unionByName(unserved), f"{out_dir}/events", batch_id)

    return payloads.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prediction log that the stream has written so far."""
    return read_batches(spark, f"{out_dir}/predictions", PREDICTIONS).drop("batch_id", *CENSUS.names)


def rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/events", REJECTIONS).drop("batch_id")
