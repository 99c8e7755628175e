"""Jobs over the serving logs and the registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS
from ..functions.columns import utc_week
from ..operators import logs, metrics, registry, split
from ..session import read_table
from ..sources import logs as log_source


def _log(spark, root):
    return log_source.dedupe_prediction_log(read_table(spark, root, "prediction_log"))


def _labelled(spark, root, extra=None):
    return log_source.labelled_traffic(read_table(spark, root, "prediction_log"),
                                       read_table(spark, root, "outcome_labels"), extra)


def dedupe_prediction_log(spark: SparkSession, root: str) -> DataFrame:
    return _log(spark, root)


def merge_outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    return log_source.merge_outcome_labels(read_table(spark, root, "outcome_labels"))


def labelled_traffic(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(_labelled(spark, root), ["model_name"])


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_precision(_labelled(spark, root), ["model_name"])


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_metrics(_labelled(spark, root), ["model_name"])


def calibration_losses(spark: SparkSession, root: str) -> DataFrame:
    return metrics.calibration_losses(_labelled(spark, root), ["model_name"])


def evaluate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.evaluate(_labelled(spark, root), ["model_name", "model_version"]).drop("positives")


def performance_by_window(spark: SparkSession, root: str) -> DataFrame:
    lab = _labelled(spark, root, CENSUS.names).withColumn("week", utc_week(F.col("ts")))
    return metrics.performance_by_window(lab, ["model_name"], "week", CENSUS.names)


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    return logs.recent_predictions(_log(spark, root))


def traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    return logs.traffic_summary(_log(spark, root))


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    return logs.request_counts(read_table(spark, root, "http_requests"), read_table(spark, root, "service_events"))


def prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    return logs.prediction_counts(_log(spark, root))


def value_histograms(spark: SparkSession, root: str) -> DataFrame:
    return logs.value_histograms(_log(spark, root))


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return logs.latency_histogram(read_table(spark, root, "http_requests"))


def service_alerts(spark: SparkSession, root: str) -> DataFrame:
    return logs.service_alerts(read_table(spark, root, "http_requests"), read_table(spark, root, "service_events"),
                               _log(spark, root))


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    return logs.latency_summary(read_table(spark, root, "http_requests"))


def latency_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    return logs.latency_summary(read_table(spark, root, "http_requests"), approximate=True)


def latency_ratio(spark: SparkSession, root: str) -> DataFrame:
    return logs.latency_ratio(read_table(spark, root, "http_requests"))


def switch_traffic(spark: SparkSession, root: str) -> DataFrame:
    return logs.switch_traffic(read_table(spark, root, "http_requests"), read_table(spark, root, "alias_moves"))


def serving_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return logs.serving_data_quality(_log(spark, root))


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    return split.sample_exact(read_table(spark, root, "prediction_log"), n=2000, seed=7).select(
        "id", "model_name", "ts", "probability")


def band_feature(spark: SparkSession, root: str) -> DataFrame:
    from ..operators.features import hours_band
    return _log(spark, root).select("id", "hours_per_week", hours_band(F.col("hours_per_week")).alias("hours_band"))


def run_history(spark: SparkSession, root: str) -> DataFrame:
    return registry.run_history(read_table(spark, root, "training_runs"))


def best_run(spark: SparkSession, root: str) -> DataFrame:
    return registry.best_run(read_table(spark, root, "training_runs"))


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """The two most recent finished runs of the busiest model, compared key by key."""
    runs = read_table(spark, root, "training_runs")
    pair = (runs.where(F.col("status") == "FINISHED").groupBy("model_name")
            .agg(F.count(F.lit(1)).alias("n"), F.max_by("run_id", "started_at").alias("a"))
            .orderBy(F.col("n").desc(), "model_name").first())
    other = (runs.where((F.col("model_name") == pair["model_name"]) & (F.col("run_id") != pair["a"]))
             .orderBy(F.col("started_at").desc(), "run_id").select("run_id").first())
    return registry.compare_runs(runs, pair["a"], other[0] if other else pair["a"])


def alias_state(spark: SparkSession, root: str) -> DataFrame:
    return registry.alias_state(read_table(spark, root, "alias_moves"), read_table(spark, root, "model_versions"))


def production_timeline(spark: SparkSession, root: str) -> DataFrame:
    return registry.production_timeline(read_table(spark, root, "alias_moves"))


def served_version_audit(spark: SparkSession, root: str) -> DataFrame:
    return registry.served_version_audit(read_table(spark, root, "http_requests"), read_table(spark, root, "alias_moves"))


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    return registry.promotion_gate(read_table(spark, root, "gate_evidence"))


def production_model_card(spark: SparkSession, root: str) -> DataFrame:
    """Per model: production version, its run's metrics, last-7-day traffic and live ROC-AUC."""
    state = registry.alias_state(read_table(spark, root, "alias_moves"), read_table(spark, root, "model_versions"))
    prod = state.where((F.col("alias") == "production") & F.col("version").isNotNull()).select("model_name", "version")
    versions = read_table(spark, root, "model_versions").dropDuplicates(["model_name", "version"]).select(
        "model_name", "version", "run_id", "registered_at", "estimator")
    runs = read_table(spark, root, "training_runs").select(
        "run_id", F.col("metrics")["validation_roc_auc"].alias("v"), F.col("metrics")["test_roc_auc"].alias("t"))
    runs = runs.select("run_id", F.when(~F.isnan("v"), F.col("v")).alias("validation_roc_auc"),
                       F.when(~F.isnan("t"), F.col("t")).alias("test_roc_auc"))
    card = prod.join(versions, ["model_name", "version"], "left").join(runs, "run_id", "left")
    log = _log(spark, root)
    last = log.agg(F.max("ts")).first()[0]
    recent = log.where(F.col("ts") >= F.lit(last) - F.expr("INTERVAL 7 DAYS")).groupBy(
        "model_name", "model_version").agg(F.count(F.lit(1)).alias("rows_7d"),
                                           F.round(F.avg("probability"), 6).alias("mean_probability_7d"))
    live = metrics.roc_auc(_labelled(spark, root), ["model_name", "model_version"]).select(
        "model_name", "model_version", F.col("rows").alias("labelled_rows"), F.col("roc_auc").alias("live_roc_auc"))
    key = ["model_name", F.col("version").cast("string").alias("model_version")]
    card = card.select("*", *key[1:])
    out = card.join(recent, ["model_name", "model_version"], "left").join(live, ["model_name", "model_version"], "left")
    return out.select("model_name", F.col("version").cast("int"), "run_id", "registered_at", "estimator",
                      "validation_roc_auc", "test_roc_auc", F.coalesce("rows_7d", F.lit(0)).cast("long").alias("rows_7d"),
                      "mean_probability_7d", F.coalesce("labelled_rows", F.lit(0)).cast("long").alias("labelled_rows"),
                      "live_roc_auc")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return; the tests compare
# each job with it over the same tables.

_DEDUPED = "(SELECT DISTINCT ON (id) * FROM prediction_log)"
_LATEST_LABELS = r"""
  (SELECT * FROM (
     SELECT prediction_id, request_id, position, labelled_at, label,
       COUNT(*) OVER (PARTITION BY prediction_id) AS n_labels,
       MIN(label) OVER (PARTITION BY prediction_id) <> MAX(label) OVER (PARTITION BY prediction_id) AS changed,
       ROW_NUMBER() OVER (PARTITION BY prediction_id ORDER BY labelled_at DESC, label DESC,
                          request_id DESC, position DESC) AS rn
     FROM (SELECT *, CASE regexp_replace(regexp_replace(income, '^\s+|\s+$', '', 'g'), '\.+$', '')
                       WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS label FROM outcome_labels)
     WHERE label IS NOT NULL) WHERE rn = 1)
"""

MERGE_OUTCOME_LABELS_SQL = f"""
SELECT prediction_id, request_id, position, CAST(label AS INTEGER) AS label, labelled_at,
  CAST(n_labels AS BIGINT) AS n_labels, changed
FROM {_LATEST_LABELS}
"""

LABELLED_TRAFFIC_SQL = f"""
SELECT d.id, d.model_name, d.model_version, d.ts, d.probability, d.prediction, CAST(l.label AS INTEGER) AS label,
  l.labelled_at
FROM {_DEDUPED} d JOIN {_LATEST_LABELS} l ON l.prediction_id = d.id
"""

_SCORED = f"""
  s AS (SELECT model_name, probability AS s, SUM(label) AS pos, SUM(1 - label) AS neg
        FROM ({LABELLED_TRAFFIC_SQL}) GROUP BY 1, 2),
  r AS (SELECT *,
          COALESCE(SUM(neg) OVER (PARTITION BY model_name ORDER BY s
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
          SUM(pos) OVER (PARTITION BY model_name ORDER BY s DESC) AS pos_ge,
          SUM(pos + neg) OVER (PARTITION BY model_name ORDER BY s DESC) AS all_ge
        FROM s)
"""

ROC_AUC_SQL = f"""
WITH {_SCORED}
SELECT model_name, CAST(SUM(pos + neg) AS BIGINT) AS rows, CAST(SUM(pos) AS BIGINT) AS positives,
  CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
       THEN ROUND(SUM(pos * (neg_below + neg / 2.0)) / (SUM(pos) * SUM(neg)), 6) END AS roc_auc
FROM r GROUP BY model_name
"""

AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED}
SELECT model_name, CAST(SUM(pos + neg) AS BIGINT) AS rows, CAST(SUM(pos) AS BIGINT) AS positives,
  CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN ROUND(SUM(pos * pos_ge / all_ge) / SUM(pos), 6) END AS pr_auc
FROM r GROUP BY model_name
"""

CONFUSION_METRICS_SQL = f"""
WITH t AS ({LABELLED_TRAFFIC_SQL}),
c AS (SELECT model_name,
        COUNT(*) FILTER (WHERE probability < 0.5 AND label = 0) AS tn,
        COUNT(*) FILTER (WHERE probability >= 0.5 AND label = 0) AS fp,
        COUNT(*) FILTER (WHERE probability < 0.5 AND label = 1) AS fn,
        COUNT(*) FILTER (WHERE probability >= 0.5 AND label = 1) AS tp FROM t GROUP BY model_name)
SELECT model_name, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CAST(tp AS BIGINT) AS tp,
  ROUND(CASE WHEN tp + tn + fp + fn = 0 THEN 0 ELSE (tp + tn) / (tp + tn + fp + fn) END, 6) AS accuracy,
  ROUND(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 6) AS precision,
  ROUND(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 6) AS recall,
  ROUND(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 6) AS f1
FROM c
"""

CALIBRATION_LOSSES_SQL = f"""
WITH t AS ({LABELLED_TRAFFIC_SQL}),
q AS (SELECT *, least(greatest(probability, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS q FROM t)
SELECT model_name, CAST(COUNT(*) AS BIGINT) AS rows,
  ROUND(AVG((probability - label) * (probability - label)), 6) AS brier,
  CASE WHEN MIN(label) <> MAX(label)
       THEN ROUND(-AVG(label * ln(q) + (1 - label) * ln(1 - q)), 6) END AS log_loss
FROM q GROUP BY model_name
"""

PREDICTION_COUNTS_SQL = f"""
SELECT model_name, model_version, CAST(COUNT(*) AS BIGINT) AS records,
  CAST(COUNT(*) FILTER (WHERE prediction = 0) AS BIGINT) AS class_0,
  CAST(COUNT(*) FILTER (WHERE prediction = 1) AS BIGINT) AS class_1,
  [{", ".join(f"CAST(COUNT(*) FILTER (WHERE probability <= {e}) AS BIGINT)" for e in logs.SCORE_EDGES)},
   CAST(COUNT(*) AS BIGINT)] AS le_counts,
  ROUND(SUM(probability), 6) AS score_sum
FROM {_DEDUPED} GROUP BY model_name, model_version
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH e(le) AS (VALUES {", ".join(f"({float(x)})" for x in logs.LATENCY_EDGES_SECONDS)}, ('Infinity'::DOUBLE))
SELECT r.endpoint, e.le, CAST(COUNT(*) FILTER (WHERE r.duration_ms / 1000.0 <= e.le) AS BIGINT) AS count,
  ROUND((SELECT SUM(duration_ms / 1000.0) FROM http_requests x WHERE x.endpoint = r.endpoint), 6) AS sum_seconds
FROM http_requests r CROSS JOIN e GROUP BY r.endpoint, e.le
"""

REQUEST_COUNTS_SQL = """
SELECT 'requests' AS counter, endpoint, method, CAST(status_code AS VARCHAR) AS status, NULL AS error_type,
  NULL AS outcome, CAST(COUNT(*) AS BIGINT) AS count
FROM http_requests GROUP BY endpoint, method, status_code
UNION ALL
SELECT 'errors', COALESCE(r.endpoint, 'unknown'), NULL, NULL, e.kind, NULL, CAST(COUNT(*) AS BIGINT)
FROM service_events e LEFT JOIN http_requests r USING (request_id)
WHERE e.request_id IS NOT NULL GROUP BY 2, 5
UNION ALL
SELECT 'loads', NULL, NULL, NULL, NULL, outcome, CAST(COUNT(*) AS BIGINT) FROM (
  SELECT CASE WHEN status_code = 200 THEN 'success' ELSE 'failure' END AS outcome
  FROM http_requests WHERE endpoint = '/admin/reload'
  UNION ALL SELECT 'failure' FROM service_events WHERE kind = 'model_load_failed') GROUP BY outcome
"""

PROMOTION_GATE_SQL = """
WITH e AS (
  SELECT *, CASE WHEN isnan(candidate_metric) THEN NULL ELSE candidate_metric END AS cand FROM gate_evidence),
d AS (
  SELECT *, ROUND(cand - incumbent_metric, 6) AS delta,
    CASE WHEN candidate_p50_ms IS NOT NULL AND candidate_p50_ms <> 0 AND incumbent_p50_ms IS NOT NULL
              AND incumbent_p50_ms <> 0 THEN candidate_p50_ms / incumbent_p50_ms
         WHEN candidate_p95_ms IS NOT NULL AND candidate_p95_ms <> 0 AND incumbent_p95_ms IS NOT NULL
              AND incumbent_p95_ms <> 0 THEN candidate_p95_ms / incumbent_p95_ms END AS latency_ratio
  FROM e),
f AS (
  SELECT *, list_filter([
    CASE WHEN validation_errors > 0 THEN 'require_clean_validation' END,
    CASE WHEN training_rows < 5000 THEN 'min_training_rows' END,
    CASE WHEN cand IS NULL OR cand < 0.85 THEN 'min_candidate_roc_auc' END,
    CASE WHEN latency_ratio > 1.5 THEN 'max_latency_ratio' END,
    CASE WHEN latency_ratio IS NULL AND candidate_p95_ms > 50 THEN 'max_p95_latency_ms' END,
    CASE WHEN delta IS NOT NULL AND delta < 0 THEN 'max_allowed_degradation'
         WHEN delta IS NOT NULL AND delta < 0.002 THEN 'min_absolute_improvement' END], lambda x: x IS NOT NULL)
    AS failed_criteria
  FROM d)
SELECT evidence_id, model_name, candidate_version, delta, latency_ratio, failed_criteria,
  CASE WHEN len(failed_criteria) > 0 THEN 'reject' ELSE 'promote' END AS decision
FROM f
"""

ALIAS_STATE_SQL = """
WITH m AS (SELECT DISTINCT ON (move_id) * FROM alias_moves),
l AS (SELECT model_name, alias, arg_max(version, (moved_at, move_id)) AS version,
        arg_max(move_id, (moved_at, move_id)) AS move_id, MAX(moved_at) AS moved_at,
        arg_max(action, (moved_at, move_id)) AS action, COUNT(*) AS moves
      FROM m GROUP BY model_name, alias)
SELECT l.model_name, l.alias, CAST(l.version AS INTEGER) AS version, l.move_id, l.moved_at, l.action,
  CAST(l.moves AS BIGINT) AS moves,
  CASE WHEN l.version IS NULL THEN NULL ELSE EXISTS (
    SELECT 1 FROM model_versions v WHERE v.model_name = l.model_name AND v.version = l.version) END AS registered
FROM l
"""

PRODUCTION_TIMELINE_SQL = """
WITH p AS (SELECT DISTINCT ON (move_id) * FROM alias_moves WHERE alias = 'production')
SELECT model_name, move_id, action, CAST(version AS INTEGER) AS version,
  CAST(LAG(version) OVER w AS INTEGER) AS prior_version, moved_at AS valid_from, LEAD(moved_at) OVER w AS valid_to,
  COALESCE(version = LAG(version) OVER w, false) AS noop
FROM p WINDOW w AS (PARTITION BY model_name ORDER BY moved_at, move_id)
"""

BEST_RUN_SQL = """
WITH c AS (
  SELECT model_name, run_id, started_at, params['estimator'] AS estimator, metrics['validation_roc_auc'] AS value
  FROM training_runs
  WHERE status = 'FINISHED' AND metrics['validation_roc_auc'] IS NOT NULL AND NOT isnan(metrics['validation_roc_auc'])),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name ORDER BY value DESC, started_at DESC, run_id) AS rn,
        COUNT(*) OVER (PARTITION BY model_name) AS n FROM c)
SELECT model_name, run_id, 'validation_roc_auc' AS metric, value, started_at, estimator,
  CAST(n AS BIGINT) AS n_candidates
FROM r WHERE rn = 1
"""

BAND_FEATURE_SQL = f"""
SELECT id, hours_per_week,
  CASE WHEN hours_per_week IS NULL OR isnan(hours_per_week) THEN 'nan' WHEN hours_per_week <= 34 THEN 'part_time'
       WHEN hours_per_week <= 44 THEN 'full_time' ELSE 'overtime' END AS hours_band
FROM {_DEDUPED}
"""

DEDUPE_PREDICTION_LOG_SQL = """
SELECT DISTINCT ON (id) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM prediction_log
"""


def _quality_sql(f) -> str:
    null = f"{f} IS NULL" + (f" OR isnan({f})" if f in CENSUS.bounds else "")
    if f in CENSUS.bounds:
        oor = f"COUNT(*) FILTER (WHERE NOT ({null}) AND ({f} < {CENSUS.bounds[f][0]} OR {f} > {CENSUS.bounds[f][1]}))"
        unk = "0"
    else:
        levels = ", ".join("'" + v.replace("'", "''") + "'" for v in CENSUS.levels[f])
        oor = "0"
        unk = f"COUNT(*) FILTER (WHERE NOT ({null}) AND {f} NOT IN ({levels}))"
    return (f"SELECT model_name, day, '{f}' AS feature, CAST(COUNT(*) AS BIGINT) AS rows, "
            f"CAST(COUNT(*) FILTER (WHERE {null}) AS BIGINT) AS n_null, CAST({oor} AS BIGINT) AS n_out_of_range, "
            f"CAST({unk} AS BIGINT) AS n_unknown, ROUND(COUNT(*) FILTER (WHERE {null}) / COUNT(*), 6) AS null_rate "
            f"FROM d GROUP BY model_name, day")


SERVING_DATA_QUALITY_SQL = (
    "WITH d AS (SELECT DISTINCT ON (id) *, CAST(timezone('UTC', ts) AS DATE) AS day FROM prediction_log)\n"
    + "\nUNION ALL\n".join(_quality_sql(f) for f in CENSUS.names))

TRAFFIC_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (id) * FROM prediction_log),
w AS (SELECT * FROM d WHERE ts <= (SELECT MAX(ts) FROM d))
SELECT m.model_name, NULL AS model_version, CAST(COUNT(w.id) AS BIGINT) AS rows,
  ROUND(AVG(w.probability), 6) AS mean_probability, MIN(w.probability) AS min_probability,
  MAX(w.probability) AS max_probability,
  ROUND(AVG(CASE WHEN w.latency_ms IS NOT NULL THEN w.latency_ms / w.batch_size END), 6) AS mean_latency_per_record
FROM (SELECT DISTINCT model_name FROM d) m LEFT JOIN w USING (model_name) GROUP BY m.model_name
UNION ALL
SELECT model_name, model_version, CAST(COUNT(*) AS BIGINT), ROUND(AVG(probability), 6), MIN(probability),
  MAX(probability), ROUND(AVG(CASE WHEN latency_ms IS NOT NULL THEN latency_ms / batch_size END), 6)
FROM w GROUP BY model_name, model_version
"""

SERVED_VERSION_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT ON (move_id) * FROM alias_moves WHERE alias = 'production'),
t AS (SELECT model_name, version, moved_at AS valid_from,
        LEAD(moved_at) OVER (PARTITION BY model_name ORDER BY moved_at, move_id) AS valid_to FROM p),
r AS (SELECT * FROM http_requests WHERE endpoint = '/predict' AND status_code = 200 AND model_version IS NOT NULL),
j AS (SELECT r.*, t.version AS expected FROM r LEFT JOIN t
        ON t.model_name = r.model_name AND r.started_at >= t.valid_from
       AND (t.valid_to IS NULL OR r.started_at < t.valid_to))
SELECT model_name, CAST(timezone('UTC', started_at) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS requests,
  CAST(COUNT(*) FILTER (WHERE expected IS NOT NULL AND model_version = CAST(expected AS VARCHAR)) AS BIGINT)
    AS matching,
  CAST(COUNT(*) FILTER (WHERE expected IS NOT NULL AND model_version <> CAST(expected AS VARCHAR)) AS BIGINT)
    AS mismatching,
  CAST(COUNT(*) FILTER (WHERE expected IS NULL) AS BIGINT) AS unresolved,
  ROUND(COUNT(*) FILTER (WHERE expected IS NOT NULL AND model_version <> CAST(expected AS VARCHAR)) / COUNT(*), 6)
    AS mismatch_rate
FROM j GROUP BY 1, 2
"""
