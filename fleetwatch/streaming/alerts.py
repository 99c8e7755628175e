"""Five-minute service alerts raised while the request, event and prediction logs stream in.

Per micro-batch, each table's rows are taken in file order (the prediction log in
logged_at order); a row is late, and ignored, when its time is more than the allowed
lateness older than the largest time of its table among the rows read before it.
Prediction ids already seen are dropped. Non-late rows are landed under the batch id.
A window is final once every table has read past its end plus the allowed lateness;
final windows not yet emitted get their alerts appended under the batch id. Score-shift
alerts also wait until the score baseline period has closed, so emitted rows never
change. ``finish`` emits the remaining windows at the end of input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ordered import earlier_maximum
from ..operators.logs import service_alerts
from .batches import read_batches, write_batch

REQ = "request_id string, endpoint string, status_code int, started_at timestamp, finished_at timestamp, " \
      "duration_ms double, n_records int, model_name string, model_version string"
EV = "id long, ts timestamp, request_id string, kind string, status_code int"
PRED = "id long, ts timestamp, model_name string, probability double"
FRONTIER = "table_name string, max_time timestamp"
ALERTS = "window_start timestamp, signal string, model_name string, level string, value double"
MARK = "emitted_until timestamp, scores_until timestamp"
BLOCK_ROWS = 50_000  # rows of a file that are ordered in one task
# naive UTC, as timestamps come back from a UTC session
BASELINE_END = dt.datetime(2026, 3, 15)


def _fresh(batch: DataFrame, time_col: str, slot, order: list, prev_max, lateness: dt.timedelta) -> DataFrame:
    """Rows that are not late: time >= (largest earlier time) - lateness."""
    batch = earlier_maximum(batch, slot, order, time_col, "_before")
    before = F.col("_before")
    if prev_max is not None:
        before = F.greatest(before, F.lit(prev_max).cast("timestamp"))
    late = F.col(time_col) < before - F.make_dt_interval(secs=F.lit(lateness.total_seconds()))
    return batch.withColumn("_late", F.coalesce(late, F.lit(False))).where(~F.col("_late")).drop("_late", "_before")


def service_alerts_stream(requests: DataFrame, events: DataFrame, log: DataFrame, out_dir: str, checkpoint: str,
                          lateness: dt.timedelta = dt.timedelta(minutes=10)):
    spark = requests.sparkSession
    file_order = [F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                  F.col("_metadata.row_index")]
    file_block = F.struct(*file_order[:2], F.floor(F.col("_metadata.row_index") / BLOCK_ROWS).alias("block"))

    def land(kind: str, schema: str, time_col: str, slot, order: list, dedupe: bool):
        cols = [c.split()[0] for c in schema.split(", ")]

        def sink(batch: DataFrame, batch_id: int) -> None:
            prev = read_batches(spark, f"{out_dir}/frontier_{kind}", FRONTIER, before=batch_id).agg(
                F.max("max_time")).first()[0]
            rows = _fresh(batch, time_col, slot, order, prev, lateness).select(*cols)
            if dedupe:
                seen = read_batches(spark, f"{out_dir}/{kind}", schema, before=batch_id).select("id")
                rows = rows.dropDuplicates(["id"]).join(seen, "id", "left_anti")
            write_batch(rows, f"{out_dir}/{kind}", batch_id)
            top = batch.agg(F.max(time_col)).first()[0]
            top = max([t for t in (prev, top) if t is not None], default=None)
            write_batch(spark.createDataFrame([(kind, top)], FRONTIER), f"{out_dir}/frontier_{kind}", batch_id)
            emit(spark, out_dir, lateness)

        return sink

    writers = [
        requests.select("*", "_metadata").writeStream.foreachBatch(
            land("requests", REQ, "started_at", file_block, file_order, False)).option("checkpointLocation", f"{checkpoint}/r"),
        events.select("*", "_metadata").writeStream.foreachBatch(
            land("events", EV, "ts", file_block, file_order, False)).option("checkpointLocation", f"{checkpoint}/e"),
        log.writeStream.foreachBatch(
            land("predictions", PRED, "ts", F.date_trunc("minute", "logged_at"), [F.col("logged_at"), F.col("id")], True)).option(
            "checkpointLocation", f"{checkpoint}/p"),
    ]
    return writers


def _landed(spark: SparkSession, out_dir: str):
    return (read_batches(spark, f"{out_dir}/requests", REQ).drop("batch_id"),
            read_batches(spark, f"{out_dir}/events", EV).drop("batch_id"),
            read_batches(spark, f"{out_dir}/predictions", PRED).drop("batch_id"))


def emit(spark: SparkSession, out_dir: str, lateness: dt.timedelta, final: bool = False) -> None:
    """Append alerts of windows that became final since the last emission."""
    tops = {}
    for kind in ("requests", "events", "predictions"):
        tops[kind] = read_batches(spark, f"{out_dir}/frontier_{kind}", FRONTIER).agg(F.max("max_time")).first()[0]
    if not final and any(t is None for t in tops.values()):
        return
    marks = read_batches(spark, f"{out_dir}/marks", MARK)
    last = marks.agg(F.max("batch_id")).first()[0]
    prev = marks.where(F.col("batch_id") == last).first() if last is not None else None
    done_until = prev["emitted_until"] if prev else None
    scores_until = prev["scores_until"] if prev else None
    if final:
        until = dt.datetime(9999, 1, 1)
    else:
        until = min(tops.values()) - lateness
    baseline_closed = final or until >= BASELINE_END
    req, ev, pred = _landed(spark, out_dir)
    if req.limit(1).count() == 0:
        return
    alerts = service_alerts(req, ev, pred)
    end = F.col("window_start") + F.expr("INTERVAL 5 MINUTES")
    service = alerts.where(F.col("signal") != "score_shift")
    scores = alerts.where(F.col("signal") == "score_shift")
    due = service.where(end <= F.lit(until))
    if done_until is not None:
        due = due.where(end > F.lit(done_until))
    out = due
    new_scores_until = scores_until
    if baseline_closed:
        s = scores.where(end <= F.lit(until))
        if scores_until is not None:
            s = s.where(end > F.lit(scores_until))
        out = out.unionByName(s)
        new_scores_until = until
    batch = (last + 1) if last is not None else 0
    write_batch(out, f"{out_dir}/alerts", batch)
    write_batch(spark.createDataFrame([(until, new_scores_until)], MARK), f"{out_dir}/marks", batch)


def finish(spark: SparkSession, out_dir: str, lateness: dt.timedelta = dt.timedelta(minutes=10)) -> None:
    emit(spark, out_dir, lateness, final=True)


def service_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/alerts", ALERTS).drop("batch_id")
