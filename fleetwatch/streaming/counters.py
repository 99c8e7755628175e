"""Running service and prediction counters over log streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round6
from ..operators.logs import SCORE_EDGES, request_counts
from .batches import read_batches, write_batch


def prediction_counts_stream(log_stream: DataFrame, out_dir: str, checkpoint: str):
    """Per-version record counts and cumulative score histogram, counting each id once.

    Replayed ids are dropped by Spark's streaming de-duplication, whose state (every id
    seen, kept on disk by the RocksDB store) survives restarts through the checkpoint.
    The complete result is rewritten per batch, so a replayed batch changes nothing.
    """
    p = F.col("probability")
    counts = log_stream.dropDuplicates(["id"]).groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("prediction") == 0, 1).otherwise(0)).alias("class_0"),
        F.sum(F.when(F.col("prediction") == 1, 1).otherwise(0)).alias("class_1"),
        *[F.sum(F.when(p <= e, 1).otherwise(0)).alias(f"le_{i}") for i, e in enumerate(SCORE_EDGES)],
        F.sum(p).alias("score_sum"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    return (counts.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint))


def prediction_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    c = spark.read.parquet(f"{out_dir}/counts")
    le = [F.col(f"le_{i}") for i in range(len(SCORE_EDGES))] + [F.col("records")]
    return c.select("model_name", "model_version", F.col("records").cast("long"), F.col("class_0").cast("long"),
                    F.col("class_1").cast("long"), F.array(*[x.cast("long") for x in le]).alias("le_counts"),
                    round6(F.col("score_sum")).alias("score_sum"))


REQUEST_SCHEMA = "request_id string, endpoint string, method string, status_code int"
EVENT_SCHEMA = "request_id string, kind string"
COUNTER_SCHEMA = ("counter string, endpoint string, method string, status string, error_type string, "
                  "outcome string, count long")


def request_counts_stream(requests: DataFrame, events: DataFrame, out_dir: str, checkpoint: str):
    """Service counters kept current per micro-batch over the request and event streams.

    Each batch lands its narrow request and event rows under its batch id. Request and
    load counters are merged incrementally into the previous batch's counters; error
    counters are rebuilt from the landed events (a few per hundred requests) joined to
    the endpoints of their requests, so an event whose request arrives later moves from
    'unknown' to its endpoint.
    """
    spark = requests.sparkSession
    tagged = requests.select(F.lit("r").alias("src"), "request_id", "endpoint", "method", "status_code",
                             F.lit(None).cast("string").alias("kind")).unionByName(
        events.select(F.lit("e").alias("src"), "request_id", F.lit(None).cast("string").alias("endpoint"),
                      F.lit(None).cast("string").alias("method"), F.col("status_code"), "kind"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        req = batch.where(F.col("src") == "r").select("request_id", "endpoint", "method", "status_code")
        ev = batch.where(F.col("src") == "e").select("request_id", "kind")
        write_batch(req, f"{out_dir}/requests", batch_id)
        write_batch(ev, f"{out_dir}/events", batch_id)
        fresh = request_counts(req, ev.where(F.col("request_id").isNull()).select(
            "request_id", "kind")).where(F.col("counter") != "errors")
        prev = read_batches(spark, f"{out_dir}/counters", COUNTER_SCHEMA, before=batch_id)
        last = prev.agg(F.max("batch_id")).first()[0]
        keys = ["counter", "endpoint", "method", "status", "error_type", "outcome"]
        base = prev.where((F.col("batch_id") == last) & (F.col("counter") != "errors")).drop("batch_id") \
            if last is not None else fresh.limit(0)
        merged = base.unionByName(fresh).groupBy(*keys).agg(F.sum("count").alias("count"))
        all_req = read_batches(spark, f"{out_dir}/requests", REQUEST_SCHEMA).drop("batch_id")
        all_ev = read_batches(spark, f"{out_dir}/events", EVENT_SCHEMA).drop("batch_id")
        errors = request_counts(all_req.join(all_ev.select("request_id").distinct(), "request_id", "left_semi"),
                                all_ev).where(F.col("counter") == "errors")
        write_batch(merged.unionByName(errors).withColumn("count", F.col("count").cast("long")),
                    f"{out_dir}/counters", batch_id)

    return tagged.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def request_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    c = read_batches(spark, f"{out_dir}/counters", COUNTER_SCHEMA)
    last = c.agg(F.max("batch_id")).first()[0]
    return c.where(F.col("batch_id") == last).drop("batch_id")
