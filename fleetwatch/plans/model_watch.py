"""Jobs that follow models in production: promotions, reloads, concept drift and its causes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS
from ..operators import concept, impact, registry, served
from ..session import checkpoint_root, read_table
from ..sources.commit_log import append_log
from ..sources.logs import labelled_traffic
from .drift_jobs import SCORE_BASELINE_END, daily_drift_check, development_baseline, traffic
from .monitoring_jobs import PRODUCTION_TIMELINE_SQL, PROMOTION_GATE_SQL


def promotion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each version promoted to production had passed the gate before, and what it scored since."""
    return served.promotion_audit(*[read_table(spark, root, t) for t in ("alias_moves", "gate_evidence", "prediction_log")])


def model_reloads(spark: SparkSession, root: str, event_dir: str | None = None) -> DataFrame:
    """The reload after each production move. Each failed one adds an event to the log in ``event_dir``,
    once however often the job runs; the folder is a new one below the session's checkpoint folder
    unless given."""
    reloads = served.model_reloads(*[read_table(spark, root, t) for t in ("alias_moves", "model_store", "prediction_log")]).checkpoint()
    events = served.failed_reload_events(reloads)
    append_log(events.withColumn("log_key", F.col("id").cast("string")), event_dir or f"{checkpoint_root(spark)}/reload-events-{uuid.uuid4().hex}")
    return reloads


def drift_impact(spark: SparkSession, root: str) -> DataFrame:
    """Which features moved each model's output, per day, by the terms of its production version."""
    serving = registry.alias_state(read_table(spark, root, "alias_moves"), read_table(spark, root, "model_versions")).where(
        (F.col("alias") == "production") & F.col("version").isNotNull()).select("model_name", "version")
    windows = traffic(spark, root).select("model_name", "day", *CENSUS.names)
    return impact.drift_impact(windows, development_baseline(spark, root).select(*CENSUS.names), read_table(spark, root, "model_store"), serving)


def concept_drift_check(spark: SparkSession, root: str, report_dir: str | None = None, start: dt.datetime = SCORE_BASELINE_END) -> DataFrame:
    """Weeks in which a model's live quality fell, and whether the daily drift check said so. The reports
    of that check are kept in ``report_dir``."""
    labelled = labelled_traffic(read_table(spark, root, "prediction_log"), read_table(spark, root, "outcome_labels"))
    return concept.concept_drift(labelled, daily_drift_check(spark, root, report_dir), start)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

PROMOTION_AUDIT_SQL = f"""
WITH t AS ({PRODUCTION_TIMELINE_SQL}), g AS ({PROMOTION_GATE_SQL}), p AS (SELECT * FROM t WHERE action = 'promote'),
e AS (
  SELECT p.move_id, arg_max(x.evidence_id, (x.evaluated_at, x.evidence_id)) AS evidence_id, MAX(x.evaluated_at) AS evaluated_at
  FROM p JOIN gate_evidence x ON x.model_name = p.model_name AND x.candidate_version = p.version AND x.evaluated_at <= p.valid_from
  GROUP BY p.move_id),
n AS (
  SELECT p.move_id, COUNT(DISTINCT l.id) AS records
  FROM p JOIN prediction_log l ON l.model_name = p.model_name AND l.model_version = CAST(p.version AS VARCHAR)
    AND l.ts >= p.valid_from AND (p.valid_to IS NULL OR l.ts < p.valid_to)
  GROUP BY p.move_id)
SELECT p.move_id, p.model_name, p.version, p.valid_from AS promoted_at, e.evidence_id, e.evaluated_at, g.decision, g.failed_criteria,
  CASE WHEN p.version = p.prior_version THEN 'unchanged' WHEN g.decision = 'promote' THEN 'passed' WHEN g.decision = 'reject' THEN 'rejected'
       WHEN p.prior_version IS NULL THEN 'initial' ELSE 'no_evidence' END AS finding, COALESCE(n.records, 0) AS records
FROM p LEFT JOIN e USING (move_id) LEFT JOIN g ON g.evidence_id = e.evidence_id LEFT JOIN n USING (move_id)
"""

MODEL_RELOADS_SQL = f"""
WITH t AS ({PRODUCTION_TIMELINE_SQL}),
r AS (
  SELECT *, version IS NOT NULL AND EXISTS (SELECT 1 FROM model_store s WHERE s.model_name = t.model_name AND s.version = t.version) AS loaded FROM t),
b AS (
  SELECT *, last_value(CASE WHEN loaded THEN version END IGNORE NULLS) OVER (
    PARTITION BY model_name ORDER BY valid_from, move_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS served_before FROM r),
n AS (
  SELECT t.move_id, COUNT(DISTINCT l.id) AS records
  FROM t JOIN prediction_log l ON l.model_name = t.model_name AND l.ts >= t.valid_from AND (t.valid_to IS NULL OR l.ts < t.valid_to)
  GROUP BY t.move_id)
SELECT move_id, model_name, version, valid_from, valid_to, loaded, served_before,
  CASE WHEN loaded THEN version ELSE served_before END AS served_after,
  CASE WHEN loaded THEN version ELSE served_before END IS DISTINCT FROM served_before AS changed,
  CASE WHEN loaded THEN NULL WHEN version IS NULL THEN 'alias_not_set' ELSE 'model_missing' END AS reason, COALESCE(records, 0) AS records
FROM b LEFT JOIN n USING (move_id)
"""
