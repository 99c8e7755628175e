"""Streaming jobs run to completion over a table folder (available-now triggers).

Each job reads its tables as file streams, runs until all present input is processed,
and returns the final result table. State and outputs live under the session's
checkpoint folder, in a fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.drift import prepare_baseline
from ..operators.registry import alias_state
from ..session import checkpoint_root, read_stream, read_table
from ..streaming import alerts, counters, drift_monitor, scoring
from .drift_jobs import development_baseline


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def prediction_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _run_dir(spark, "prediction-counts")
    _run(counters.prediction_counts_stream(read_stream(spark, root, "prediction_log"), f"{base}/out", f"{base}/chk"))
    return counters.prediction_counts_result(spark, f"{base}/out")


def request_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _run_dir(spark, "request-counts")
    _run(counters.request_counts_stream(read_stream(spark, root, "http_requests"),
                                        read_stream(spark, root, "service_events"), f"{base}/out", f"{base}/chk"))
    return counters.request_counts_result(spark, f"{base}/out")


def drift_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _run_dir(spark, "drift-stream")
    baseline = prepare_baseline(development_baseline(spark, root))
    _run(drift_monitor.drift_stream(read_stream(spark, root, "prediction_log"), baseline, f"{base}/out",
                                    f"{base}/chk"))
    drift_monitor.finish(spark, baseline, f"{base}/out")
    return drift_monitor.drift_stream_result(spark, f"{base}/out")


def service_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    base = _run_dir(spark, "service-alerts")
    writers = alerts.service_alerts_stream(read_stream(spark, root, "http_requests"),
                                           read_stream(spark, root, "service_events"),
                                           read_stream(spark, root, "prediction_log"), f"{base}/out", f"{base}/chk")
    for w in writers:
        _run(w)
    alerts.finish(spark, f"{base}/out")
    return alerts.service_alerts_result(spark, f"{base}/out")


def score_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score all present request bodies with the production versions of the model store."""
    base = _run_dir(spark, "score-requests")

    def production() -> DataFrame:
        return alias_state(read_table(spark, root, "alias_moves"), read_table(spark, root, "model_versions")).where(
            F.col("alias") == "production").select("model_name", "version")

    _run(scoring.score_request_stream(read_stream(spark, root, "request_payloads"), production,
                                      lambda: read_table(spark, root, "model_store"), f"{base}/out", f"{base}/chk"))
    return scoring.scored_requests(spark, f"{base}/out")
