import datetime as dt

from fleetwatch.operators.alias_requests import append_applied, apply_alias_requests
from fleetwatch.plans import fleet_jobs

DAY = dt.datetime(2026, 3, 2, 12)


def test_alias_requests_follow_the_rules(spark, tmp_path):
    asked = [  # (action, version) in order, and what becomes of it
        (("rollback", 1), ("refused", "no_current", None, None, None)),
        (("promote", 9), ("refused", "unknown_version", None, None, None)),
        (("promote", 1), ("applied", None, 1, None, None)),
        (("rollback", None), ("refused", "no_previous", 1, None, None)),
        (("set_candidate", 2), ("applied", None, 1, None, 2)),
        (("promote", 2), ("applied", None, 2, 1, 2)),
        (("promote", 2), ("unchanged", None, 2, 1, 2)),
        (("rollback", 2), ("refused", "same_version", 2, 1, 2)),
        (("rollback", None), ("applied", None, 1, 2, 2)),
        (("delete_candidate", None), ("applied", None, 1, 2, None))]
    rows = [(i, "m", "candidate" if a.endswith("candidate") else "production", v, a, DAY) for i, ((a, v), _) in enumerate(asked)]
    moves = spark.createDataFrame(rows + rows[:4], "move_id long, model_name string, alias string, version int, action string, moved_at timestamp")
    versions = spark.createDataFrame([("m", 1), ("m", 2)], "model_name string, version int")
    outcomes = apply_alias_requests(moves, versions)
    got = {r.move_id: (r.outcome, r.reason, r.production, r.previous, r.candidate) for r in outcomes.collect()}
    assert got == {i: want for i, (_, want) in enumerate(asked)}
    log = str(tmp_path / "log")
    append_applied(outcomes, log, None)
    append_applied(outcomes, log, spark.read.parquet(log))
    assert spark.read.parquet(log).count() == 5


def test_reconcile_and_rejections(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    table("http_requests", [
        ("a", "/predict", 200, DAY, "m", 2, "c"), ("b", "/predict", 200, DAY, "m", 1, "c"),
        ("d", "/predict", 422, DAY, None, 1, "c"), ("e", "/predict", 500, DAY, None, 1, "c"), ("f", "/health", 200, DAY, None, None, "c")],
        "request_id string, endpoint string, status_code int, started_at timestamp, model_name string, n_records int, client string")
    table("prediction_log", [(1, "a"), (1, "a"), (2, "b"), (3, "b"), (4, "z"), (5, None)], "id long, request_id string")
    table("service_events", [  # made-up error details
        (1, DAY, "d", "validation_error", '{"errors": [{"loc": ["body", 0, "age"]}, {"loc": ["age"]}, {"loc": [3]}]}'),
        (2, DAY, None, "model_load_failed", None)], "id long, ts timestamp, request_id string, kind string, detail string")
    got = {r.model_name: r for r in fleet_jobs.reconcile_logs(spark, str(tmp_path)).collect()}
    m, none = got["m"], got[None]
    assert (m.requests, m.expected_records, m.logged_records, m.missing_records, m.surplus_records, m.repeated_rows) == (2, 3, 3, 1, 1, 1)
    assert not m.ok and (none.requests, none.silent_failures, none.ok) == (2, 1, False)
    assert {r.id for r in fleet_jobs.unclaimed_log_rows(spark, str(tmp_path)).collect()} == {4, 5}
    causes = sorted((r.field, r.events, r.requests, r.share) for r in fleet_jobs.rejection_causes(spark, str(tmp_path)).collect())
    assert causes == [("3", 1, 1, 0.5), ("age", 1, 1, 0.5)]
