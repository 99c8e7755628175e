"""Streaming input-drift monitor: a verdict per model and UTC day as each day closes.

Rows are not kept. Each micro-batch adds how often its new rows have each value, per window, and
a window's verdict sums these counts once, when its day closes: when the largest event time
passes the day's end plus ``allowed_lateness``. A row is late, and ignored, when its event time is
more than that before the largest one among the rows read before it. Ids are looked up among
those of open days only, since a repeated row of a closed day is late. So a batch costs what
its own rows and the windows that it closes cost, however long the stream has run. ``finish``
reports the days still open at the end of input. Replaying a batch rewrites only its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS
from ..functions.columns import utc_day
from ..functions.ordered import earlier_maximum
from ..operators import drift
from .batches import read_batches, write_batch

KEYS = ["model_name", "day"]
ID_SCHEMA = "id long, day date"
COUNT_SCHEMA = "model_name string, day date, feature string, value double, level string, count long"
MAX_SCHEMA = "max_ts timestamp"
REPORT_SCHEMA = ("model_name string, day date, current_rows long, n_drifted int, drifted_features array<string>, "
                 "max_psi double, drift_detected boolean")


def _open_from(top: dt.datetime | None, allowed_lateness: dt.timedelta) -> dt.date:
    """The first day that is still open once ``top`` is the largest event time."""
    return dt.date(1000, 1, 1) if top is None else (top - allowed_lateness).date()


def _largest_time(spark: SparkSession, out_dir: str, before: int | None = None) -> dt.datetime | None:
    return read_batches(spark, f"{out_dir}/max", MAX_SCHEMA, before=before).agg(F.max("max_ts")).first()[0]


def drift_stream(log_stream: DataFrame, baseline: drift.Baseline, out_dir: str, checkpoint: str,
                 allowed_lateness: dt.timedelta = dt.timedelta(days=4)):
    spark = log_stream.sparkSession
    lateness_us = int(allowed_lateness.total_seconds() * 1_000_000)

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev_max = _largest_time(spark, out_dir, before=batch_id)
        open_from = _open_from(prev_max, allowed_lateness)
        seen = read_batches(spark, f"{out_dir}/ids", ID_SCHEMA, before=batch_id).where(F.col("day") >= F.lit(open_from)).select("id")
        ordered = earlier_maximum(batch, F.date_trunc("minute", "logged_at"), [F.col("logged_at"), F.col("id")], "ts",
                                  "_before")
        before = F.greatest(F.col("_before"), F.lit(prev_max).cast("timestamp")) if prev_max else F.col("_before")
        late = F.unix_micros("ts") < F.unix_micros(before) - F.lit(lateness_us)
        fresh = ordered.where(~F.coalesce(late, F.lit(False))).dropDuplicates(["id"]).join(seen, "id", "left_anti")
        rows = fresh.select("id", "model_name", utc_day(F.col("ts")).alias("day"), *CENSUS.names).checkpoint()
        write_batch(drift.count_table(rows, KEYS), f"{out_dir}/counts", batch_id)
        write_batch(rows.select("id", "day"), f"{out_dir}/ids", batch_id)
        new_max = batch.agg(F.max("ts")).first()[0]
        top = max([t for t in (prev_max, new_max) if t is not None], default=None)
        write_batch(spark.createDataFrame([(top,)], MAX_SCHEMA), f"{out_dir}/max", batch_id)
        _emit(spark, baseline, out_dir, batch_id, open_from, _open_from(top, allowed_lateness))

    return log_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def _emit(spark: SparkSession, baseline: drift.Baseline, out_dir: str, batch_id: int, first: dt.date, end: dt.date) -> None:
    """Report the windows of the days from ``first`` up to, not including, ``end``."""
    due = read_batches(spark, f"{out_dir}/counts", COUNT_SCHEMA, before=batch_id + 1).where(
        (F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(end)))
    counts = due.groupBy(*KEYS, "feature", "value", "level").agg(F.sum("count").alias("count")).checkpoint()
    if counts.isEmpty():
        return
    write_batch(drift.find_drift(counts, baseline, KEYS).report.select(
        *KEYS, "current_rows", "n_drifted", "drifted_features", "max_psi", "drift_detected"), f"{out_dir}/reports", batch_id)


def finish(spark: SparkSession, baseline: drift.Baseline, out_dir: str, allowed_lateness: dt.timedelta = dt.timedelta(days=4)) -> None:
    """At the end of input, report the windows that are still open."""
    last = read_batches(spark, f"{out_dir}/max", MAX_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is not None:
        _emit(spark, baseline, out_dir, last + 1, _open_from(_largest_time(spark, out_dir), allowed_lateness), dt.date.max)


def drift_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/reports", REPORT_SCHEMA).drop("batch_id")
