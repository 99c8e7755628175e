"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from fleetwatch.plans import census_jobs as C
from fleetwatch.plans import drift_jobs as D
from fleetwatch.plans import model_watch as W
from fleetwatch.plans import monitoring_jobs as M

CASES = [
    ("read_raw_lines", C.read_raw_lines, C.RAW_LINES_SQL, ["line_id"]),
    ("ingest_census", C.ingest_census, C.CLEAN_CENSUS_SQL, ["line_id"]),
    ("verify_landing_files", C.verify_landing_files, C.VERIFY_LANDING_FILES_SQL, ["file_name"]),
    ("check_nulls", C.check_nulls, C.CHECK_NULLS_SQL, ["source", "feature"]),
    ("check_duplicates", C.check_duplicates, C.CHECK_DUPLICATES_SQL, ["source"]),
    ("check_ranges", C.check_ranges, C.CHECK_RANGES_SQL, ["source", "feature", "check"]),
    ("check_types", C.check_types, C.CHECK_TYPES_SQL, ["source", "feature"]),
    ("check_levels", C.check_levels, C.CHECK_LEVELS_SQL, ["source", "feature"]),
    ("traffic_summary", M.traffic_summary, M.TRAFFIC_SUMMARY_SQL, ["model_name", "model_version"]),
    ("served_version_audit", M.served_version_audit, M.SERVED_VERSION_AUDIT_SQL, ["model_name", "day"]),
    ("dedupe_prediction_log", M.dedupe_prediction_log, M.DEDUPE_PREDICTION_LOG_SQL, ["id"]),
    ("serving_data_quality", M.serving_data_quality, M.SERVING_DATA_QUALITY_SQL, ["model_name", "day", "feature"]),
    ("derive_features", C.derive_features, C.DERIVE_FEATURES_SQL, ["line_id"]),
    ("merge_outcome_labels", M.merge_outcome_labels, M.MERGE_OUTCOME_LABELS_SQL, ["prediction_id"]),
    ("labelled_traffic", M.labelled_traffic, M.LABELLED_TRAFFIC_SQL, ["id"]),
    ("roc_auc", M.roc_auc, M.ROC_AUC_SQL, ["model_name"]),
    ("average_precision", M.average_precision, M.AVERAGE_PRECISION_SQL, ["model_name"]),
    ("confusion_metrics", M.confusion_metrics, M.CONFUSION_METRICS_SQL, ["model_name"]),
    ("calibration_losses", M.calibration_losses, M.CALIBRATION_LOSSES_SQL, ["model_name"]),
    ("prediction_counts", M.prediction_counts, M.PREDICTION_COUNTS_SQL, ["model_name", "model_version"]),
    ("latency_histogram", M.latency_histogram, M.LATENCY_HISTOGRAM_SQL, ["endpoint", "le"]),
    ("request_counts", M.request_counts, M.REQUEST_COUNTS_SQL,
     ["counter", "endpoint", "method", "status", "error_type", "outcome"]),
    ("promotion_gate", M.promotion_gate, M.PROMOTION_GATE_SQL, ["evidence_id"]),
    ("alias_state", M.alias_state, M.ALIAS_STATE_SQL, ["model_name", "alias"]),
    ("production_timeline", M.production_timeline, M.PRODUCTION_TIMELINE_SQL, ["move_id"]),
    ("promotion_audit", W.promotion_audit, W.PROMOTION_AUDIT_SQL, ["move_id"]),
    ("model_reloads", W.model_reloads, W.MODEL_RELOADS_SQL, ["move_id"]),
    ("best_run", M.best_run, M.BEST_RUN_SQL, ["model_name"]),
    ("band_feature", M.band_feature, M.BAND_FEATURE_SQL, ["id"]),
    ("detection_delay", D.detection_delay, D.DETECTION_DELAY_SQL, ["scenario"]),
    ("schema_failures", D.schema_failures, D.SCHEMA_FAILURES_SQL, ["model_name", "day", "feature"]),
]


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, tables, name, job, sql, keys):
    got = job(spark, tables)
    cols = got.columns
    want = duck.execute(sql).fetchdf()
    assert set(want.columns) == set(cols), set(want.columns) ^ set(cols)
    g = sorted(([_norm(r[c]) for c in cols] for r in got.collect()), key=lambda r: [str(r[cols.index(k)]) for k in keys])
    w = sorted(([_norm(x) for x in row] for row in want[cols].itertuples(index=False, name=None)),
               key=lambda r: [str(r[cols.index(k)]) for k in keys])
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            assert _same(x, y), (name, c, a, b)
