"""Fleet drift monitoring over the census baseline and the prediction log.

Windows are (model_name, UTC day of ts) over the de-duplicated prediction log; the
baseline is the development part of the ingested census files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS
from ..operators import drift
from ..session import checkpoint_root, read_table, store
from ..sources.commit_log import append_log, read_log
from ..sources.census import clean_census
from ..sources.logs import dedupe_prediction_log, dedupe_windows

WINDOW_KEYS = ["model_name", "day"]
SCORE_BASELINE_END = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def development_baseline(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_census(read_table(spark, root, "census_lines"))
    return clean.where(F.col("source") == "development")


def traffic(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_prediction_log(read_table(spark, root, "prediction_log"))


def _feature_windows(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_windows(read_table(spark, root, "prediction_log"), CENSUS.names).drop("id")


def baseline_profile(spark: SparkSession, root: str) -> DataFrame:
    return drift.baseline_profile(development_baseline(spark, root).select(*CENSUS.numeric))


def _numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    return drift.numeric_statistics(_feature_windows(spark, root), development_baseline(spark, root),
                                    WINDOW_KEYS, CENSUS.numeric)


def _categorical_stats(spark: SparkSession, root: str) -> DataFrame:
    return drift.categorical_statistics(_feature_windows(spark, root), development_baseline(spark, root),
                                        WINDOW_KEYS, CENSUS.categorical)


def numeric_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.numeric_drift_from(_numeric_stats(spark, root), WINDOW_KEYS)


def categorical_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.categorical_drift_from(_categorical_stats(spark, root), WINDOW_KEYS)


def psi_quantile(spark: SparkSession, root: str) -> DataFrame:
    return numeric_drift(spark, root).where(F.col("kind") == "quantile").select(
        *WINDOW_KEYS, "feature", "reference_n", "current_n", "psi")


def psi_discrete(spark: SparkSession, root: str) -> DataFrame:
    s = _numeric_stats(spark, root).where(F.col("kind") == "discrete")
    empty = (F.col("reference_n") == 0) | (F.col("current_n") == 0)
    return s.select(*WINDOW_KEYS, "feature", "n_bins",
                    F.when(empty, F.lit(float("inf"))).otherwise(F.round("psi_raw", 6)).alias("psi"))


def psi_categorical(spark: SparkSession, root: str) -> DataFrame:
    s = _categorical_stats(spark, root)
    empty = (F.col("reference_n") == 0) | (F.col("current_n") == 0)
    return s.select(*WINDOW_KEYS, "feature", "n_levels",
                    F.when(empty, F.lit(float("inf"))).otherwise(F.round("psi_raw", 6)).alias("psi"))


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    return numeric_drift(spark, root).select(*WINDOW_KEYS, "feature", "statistic", "p_value")


def wasserstein(spark: SparkSession, root: str) -> DataFrame:
    return numeric_drift(spark, root).select(*WINDOW_KEYS, "feature", "wasserstein")


def chi_square(spark: SparkSession, root: str) -> DataFrame:
    s = _categorical_stats(spark, root)
    ok = (F.col("reference_n") > 0) & (F.col("current_n") > 0)
    return s.select(*WINDOW_KEYS, "feature", F.when(ok, F.round("chi_raw", 6)).alias("statistic"), "dof",
                    F.when(ok, F.col("p_raw")).alias("p_value"), "n_pooled")


def schema_failures(spark: SparkSession, root: str) -> DataFrame:
    return drift.schema_failures(_feature_windows(spark, root), WINDOW_KEYS, CENSUS.names).drop("all_null")


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    cur = _feature_windows(spark, root)
    return drift.drift_report(cur, development_baseline(spark, root), WINDOW_KEYS)


def drift_by_window(spark: SparkSession, root: str) -> DataFrame:
    found = drift.find_drift(drift.count_table(_feature_windows(spark, root), WINDOW_KEYS).checkpoint(),
                             drift.prepare_baseline(development_baseline(spark, root)), WINDOW_KEYS)
    return drift.psi_matrix(found.features, found.failures, WINDOW_KEYS)


def before_cutoff() -> Column:
    """True for the days whose scores are the baseline of their model."""
    return F.col("day") < F.lit(SCORE_BASELINE_END.date())


def score_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per model and later day, output drift against the model's scores before the cut-off."""
    log = dedupe_windows(read_table(spark, root, "prediction_log"), ["probability"])
    return drift.prediction_drift(log, WINDOW_KEYS, ["model_name"], before_cutoff())


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    return score_windows(spark, root)


BASELINE_COUNTS = "feature string, value double, level string, count long"


def stored_baseline(spark: SparkSession, root: str, folder: str) -> drift.Baseline:
    """The baseline kept in ``folder``; the first job that needs it computes and stores it. New
    training data needs a new folder."""
    read = lambda: read_log(spark, f"{folder}/counts", BASELINE_COUNTS)
    if read().isEmpty():
        made = drift.prepare_baseline(development_baseline(spark, root))
        key = F.lit("baseline").alias("log_key")
        append_log(made.profile.select("*", key), f"{folder}/profile")
        append_log(made.counts.select(*[F.col(c) for c in ("feature", "value", "level", "count")], key), f"{folder}/counts")
    profile = "feature string, n long, mean double, vmin double, vmax double, edges array<double>, discrete boolean, " \
              "kept array<double>, inner array<double>, n_bins int, ref_bins array<long>"
    return drift.Baseline(read(), read_log(spark, f"{folder}/profile", profile))


REPORTS = ("model_name string, day date, reference_rows long, current_rows long, n_features int, n_drifted int, "
           "drifted_features array<string>, input_drift boolean, output_drift boolean, alert boolean, payload string")


def report_windows(found: drift.Findings, output: DataFrame) -> DataFrame:
    """One report for each window: the summary and, as JSON, everything that was found."""
    listed = lambda df, name, columns: df.groupBy(*WINDOW_KEYS).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))
    features = listed(found.features, "features", ["feature", "kind", "psi", "statistic", "p_value", "drifted", "severity"])
    failures = listed(found.failures, "schema_failures", ["feature", "failure", "null_rate"])
    scores = output.select(*WINDOW_KEYS, F.struct(*[c for c in output.columns if c not in WINDOW_KEYS]).alias("output"))
    joined = found.report.join(features, WINDOW_KEYS, "left").join(failures, WINDOW_KEYS, "left").join(scores, WINDOW_KEYS, "left")
    drifted = F.col("output.drifted")
    return joined.select(
        *WINDOW_KEYS, "reference_rows", "current_rows", "n_features", "n_drifted", "drifted_features",
        F.col("drift_detected").alias("input_drift"), drifted.alias("output_drift"),
        (F.col("drift_detected") | F.coalesce(drifted, F.lit(False))).alias("alert"),
        F.to_json(F.struct("features", F.coalesce("schema_failures", F.array()).alias("schema_failures"), "output")).alias("payload"))


def stored_reports(spark: SparkSession, report_dir: str) -> DataFrame:
    """The latest report of each window."""
    return read_log(spark, f"{report_dir}/reports", REPORTS, latest=True)


def daily_drift_check(spark: SparkSession, root: str, report_dir: str | None = None, day: dt.date | None = None) -> DataFrame:
    """Input and output verdict per model and day, one row per window with traffic.

    Each window's report is added to ``report_dir``, where a later run of the same day replaces it;
    the baseline is computed by the first run and kept there. ``day`` limits the run to one day. The
    folder is a new one below the session's checkpoint folder unless given.
    """
    report_dir = report_dir or f"{checkpoint_root(spark)}/drift-{uuid.uuid4().hex}"
    of_day = F.lit(True) if day is None else F.col("day") == F.lit(day)
    # scores are counted along with the features, so the log is read once
    log = dedupe_windows(read_table(spark, root, "prediction_log"), [*CENSUS.names, "probability"])
    counts = store(drift.count_table(log.where(of_day | before_cutoff()), WINDOW_KEYS, scores=["probability"]))
    is_score = F.col("feature") == "probability"
    found = drift.find_drift(counts.where(of_day & ~is_score), stored_baseline(spark, root, f"{report_dir}/baseline"), WINDOW_KEYS)
    scores = counts.where(is_score & F.col("value").isNotNull()).select(*WINDOW_KEYS, "value", "count")
    output = drift.score_drift(scores, WINDOW_KEYS, ["model_name"], before_cutoff())
    reports = report_windows(found, output.where(of_day)).withColumn("log_key", F.col("day").cast("string")).checkpoint()
    append_log(reports, f"{report_dir}/reports", keys=None if day is None else spark.createDataFrame([(str(day),)], "log_key string"))
    return reports.select(*WINDOW_KEYS, "current_rows", "n_drifted", "drifted_features", "input_drift", "output_drift", "alert")


def detection_delay(spark: SparkSession, root: str) -> DataFrame:
    return drift.detection_delay(read_table(spark, root, "drift_reports"))


def detector_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return drift.detector_scorecard(read_table(spark, root, "drift_reports"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the verdict-log summaries and schema failures.

DETECTION_DELAY_SQL = """
WITH s AS (
  SELECT scenario, series,
    MIN(CASE WHEN drift_detected = 1 AND window_index BETWEEN 1 AND 10 THEN window_index END) AS delay
  FROM drift_reports GROUP BY scenario, series)
SELECT scenario, CAST(COUNT(*) AS BIGINT) AS series, CAST(COUNT(delay) AS BIGINT) AS detected,
  CAST(COUNT(*) - COUNT(delay) AS BIGINT) AS never_detected, ROUND(AVG(delay), 3) AS mean_delay,
  CAST(MAX(delay) AS INTEGER) AS max_delay
FROM s GROUP BY scenario
"""

SCHEMA_FAILURES_SQL = """
WITH d AS (SELECT DISTINCT ON (id) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM prediction_log),
n AS (
  """ + " UNION ALL ".join(
    f"SELECT model_name, day, '{f}' AS feature, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {f} IS NULL"
    f"{' OR isnan(' + f + ')' if f in CENSUS.numeric else ''}) AS nulls FROM d GROUP BY model_name, day"
    for f in CENSUS.names) + """)
SELECT model_name, day, feature, 'null_values' AS failure, ROUND(nulls / rows, 6) AS null_rate
FROM n WHERE nulls > 0
"""
