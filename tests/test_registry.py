import datetime as dt

from fleetwatch.operators import registry

EVIDENCE_SCHEMA = ("evidence_id long, model_name string, candidate_version int, metric_name string, "
                   "candidate_metric double, incumbent_metric double, candidate_p50_ms double, "
                   "candidate_p95_ms double, incumbent_p50_ms double, incumbent_p95_ms double, training_rows long, "
                   "validation_errors int, training_seconds double, evaluated_at timestamp")


def _ev(i, cand, inc, rows=26000, errors=0, c95=None, i95=None):
    return (i, "m", 2, "roc_auc", cand, inc, None, c95, None, i95, rows, errors, 1.0, dt.datetime(2026, 3, 1))


def test_gate_cases(spark):
    ev = spark.createDataFrame([
        _ev(1, 0.94, 0.92), _ev(2, 0.922, 0.92), _ev(3, 0.9205, 0.92), _ev(4, 0.90, 0.92),
        _ev(5, 0.80, 0.60), _ev(6, 0.94, 0.92, c95=400.0, i95=395.0), _ev(7, float("nan"), None),
        _ev(8, 0.85, None, rows=5000), _ev(9, 0.95, None, rows=4999, errors=2, c95=60.0)], EVIDENCE_SCHEMA)
    got = {r.evidence_id: r for r in registry.promotion_gate(ev).collect()}
    assert got[1].decision == "promote" and got[2].decision == "promote"
    assert got[3].failed_criteria == ["min_absolute_improvement"]
    assert got[4].failed_criteria == ["max_allowed_degradation"]
    assert got[5].failed_criteria == ["min_candidate_roc_auc"]
    assert got[6].decision == "promote"
    assert got[7].failed_criteria == ["min_candidate_roc_auc"]
    assert got[8].decision == "promote"
    assert got[9].failed_criteria == ["require_clean_validation", "min_training_rows", "max_p95_latency_ms"]


def test_alias_state_and_timeline(spark):
    t = dt.datetime
    moves = spark.createDataFrame([
        (1, "m", "production", 1, "promote", t(2026, 3, 1), "ops"),
        (2, "m", "production", 2, "promote", t(2026, 3, 5), "ops"),
        (3, "m", "previous", 1, "promote", t(2026, 3, 5), "ops"),
        (3, "m", "previous", 1, "promote", t(2026, 3, 5), "ops"),  # logged twice
        (4, "m", "production", 1, "rollback", t(2026, 3, 9), "ops"),
        (5, "m", "candidate", None, "delete_candidate", t(2026, 3, 9), "ops"),
    ], "move_id long, model_name string, alias string, version int, action string, moved_at timestamp, actor string")
    versions = spark.createDataFrame([("m", 1), ("m", 2)], "model_name string, version int")
    st = {r.alias: r for r in registry.alias_state(moves, versions).collect()}
    assert st["production"].version == 1 and st["production"].moves == 3 and st["production"].registered
    assert st["previous"].moves == 1
    assert st["candidate"].version is None and st["candidate"].registered is None
    early = {r.alias: r for r in registry.alias_state(moves, versions, as_of=t(2026, 3, 6)).collect()}
    assert early["production"].version == 2
    tl = {r.move_id: r for r in registry.production_timeline(moves).collect()}
    assert tl[2].prior_version == 1 and tl[2].valid_to == t(2026, 3, 9) and tl[4].valid_to is None
