"""Promotions, reloads, drift by feature and concept drift on small made-up logs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import concept, impact, served
from fleetwatch.sources.commit_log import append_log, read_log

MOVES = "move_id long, model_name string, alias string, version int, action string, moved_at timestamp"
LOG = "id long, model_name string, model_version string, ts timestamp"


def day(n, hour=0):
    return dt.datetime(2026, 3, n, hour)


@pytest.fixture()
def moves(spark):
    rows = [(1, "m", "production", 1, "promote", day(1)), (2, "m", "production", 2, "promote", day(5)),
            (3, "m", "production", 3, "promote", day(5)),  # the same instant: version 2 never served
            (4, "m", "production", 3, "promote", day(8)), (5, "m", "production", None, "rollback", day(9)),
            (6, "m", "production", 4, "promote", day(10)), (7, "n", "production", 1, "promote", day(2))]
    return spark.createDataFrame(rows + rows[:2], MOVES)  # two rows logged twice


@pytest.fixture()
def log(spark):
    rows = [(1, "m", "1", day(1)), (2, "m", "1", day(4, 23)), (3, "m", "3", day(5)), (4, "m", "2", day(5)), (5, "m", "3", day(9, 1)),
            (6, "m", "4", day(20)), (7, "n", "1", day(1)), (8, "m", "1", day(4)), (9, "other", "1", day(4))]
    return spark.createDataFrame(rows + rows[:3], LOG)


def test_promotion_audit(spark, moves, log):
    good, bad = dict(m=0.95, rows=9000), dict(m=0.5, rows=9000)
    ev = [(1, 2, bad, day(4)), (2, 2, good, day(5)), (3, 2, bad, day(6)), (4, 3, good, day(4)), (5, 3, bad, day(4)), (6, 4, good, day(11))]
    evidence = spark.createDataFrame(
        [(i, "m", v, e["m"], None, None, None, None, None, e["rows"], 0, at) for i, v, e, at in ev],
        "evidence_id long, model_name string, candidate_version int, candidate_metric double, incumbent_metric double, candidate_p50_ms double, "
        "candidate_p95_ms double, incumbent_p50_ms double, incumbent_p95_ms double, training_rows long, validation_errors int, evaluated_at timestamp")
    got = {r.move_id: (r.evidence_id, r.finding, r.records) for r in served.promotion_audit(moves, evidence, log).collect()}
    assert got == {1: (None, "initial", 3), 2: (2, "passed", 0), 3: (5, "rejected", 1), 4: (5, "unchanged", 0),
                   6: (None, "initial", 1), 7: (None, "initial", 0)}


def test_failed_reloads_keep_the_old_model(spark, moves, log, tmp_path):
    store = spark.createDataFrame([("m", 1), ("m", 1), ("m", 3)], "model_name string, version int")
    reloads = served.model_reloads(moves, store, log).checkpoint()
    got = {r.move_id: (r.served_before, r.served_after, r.changed, r.reason, r.records) for r in reloads.collect()}
    assert got == {1: (None, 1, True, None, 3), 2: (1, 1, False, "model_missing", 0), 3: (1, 3, True, None, 2), 4: (3, 3, False, None, 0),
                   5: (3, 3, False, "alias_not_set", 1), 6: (3, 3, False, "model_missing", 1), 7: (None, None, False, "model_missing", 0)}
    events = served.failed_reload_events(reloads).withColumn("log_key", F.col("id").cast("string"))
    for _ in range(2):
        append_log(events, str(tmp_path / "events"))
    schema = "id long, ts timestamp, request_id string, kind string, status_code int, detail string"
    assert sorted(r.detail for r in read_log(spark, str(tmp_path / "events"), schema).collect()) == ["alias_not_set"] + ["model_missing"] * 3


def test_no_moves(spark, log):
    none = spark.createDataFrame([], MOVES)
    assert served.model_reloads(none, spark.createDataFrame([], "model_name string, version int"), log).count() == 0


RECORD = ("age double, workclass string, education_num double, marital_status string, occupation string, relationship string, race string, sex string, "
          "capital_gain double, capital_loss double, hours_per_week double, native_country string")


def person(age=30.0, sex="Male", hours=40.0):
    return (age, "Private", 9.0, "Divorced", "Sales", "Husband", "White", sex, 0.0, 0.0, hours, "Cuba")


def test_shifts_add_up_to_the_change_of_log_odds(spark):
    terms = [(1, "constant", "intercept", None, None, -1.0), (2, "linear", "age", None, None, 0.1), (3, "step", "age", None, 35.0, 2.0),
             (4, "level", "sex", "Female", None, 0.5), (5, "level", "sex", None, None, 9.0), (6, "level", "hours_band", "overtime", None, 1.0)]
    store = spark.createDataFrame([(i, "m", 2, *t) for i, *t in terms] + [(9, "m", 1, "linear", "age", None, None, 7.0)],
                                  "term_id long, model_name string, version int, kind string, feature string, level string, threshold double, weight double")
    baseline = spark.createDataFrame([person(), person(40.0), person(None)], RECORD)
    now = [("m", dt.date(2026, 3, 1), *person(50.0, "Female")), ("m", dt.date(2026, 3, 1), *person(30.0, hours=60.0)),
           ("m", dt.date(2026, 3, 1), *person(90.0, None)), ("no terms", dt.date(2026, 3, 1), *person())]
    windows = spark.createDataFrame(now, "model_name string, day date, " + RECORD)
    versions = spark.createDataFrame([("m", 2), ("no terms", 1)], "model_name string, version int")
    got = [tuple(r)[2:] for r in impact.drift_impact(windows, baseline, store, versions).orderBy("rank").collect()]
    assert got == [(2, "age", 2, 4.5, 5.0, 0.5, 1), (2, "hours_band", 2, 0.0, 0.5, 0.5, 2), (2, "sex", 2, 0.0, 0.25, 0.25, 3)]


def test_concept_drift(spark):
    def traffic(model, at, right, wrong):
        return [(model, at, 0.9, 1)] * right + [(model, at, 0.5, 0)] * wrong  # 0.5 counts as positive
    rows = (traffic("m", day(2), 90, 10) + traffic("m", day(17), 60, 40) + traffic("m", day(24), 60, 40) + traffic("m", day(31), 90, 10)
            + traffic("new", day(17), 5, 5) + traffic("tiny", day(2), 3, 0) + traffic("tiny", day(17), 0, 3))
    labelled = spark.createDataFrame(rows, "model_name string, ts timestamp, probability double, label int")
    alerts = spark.createDataFrame([("m", day(17).date(), True), ("m", day(18).date(), False), ("m", day(24).date(), True), ("m", day(31).date(), True)],
                                   "model_name string, day date, alert boolean")
    found = concept.concept_drift(labelled, alerts, dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)).collect()
    got = {(r.model_name, r.week.day): (r.error_rate, r.quality_drift, r.drift_alert, r.diagnosis) for r in found}
    assert got == {("m", 16): (0.4, True, False, "concept"), ("m", 23): (0.4, True, True, "harmful"), ("m", 30): (0.1, False, True, "harmless"),
                   ("new", 16): (0.5, None, False, None), ("tiny", 16): (1.0, False, False, "none")}
    # 2 x 2 table of 10 and 40 errors in 100 rows each: chi-square 24, one degree of freedom
    p = next(r.p_value for r in found if r.model_name == "m" and r.week.day == 16)
    assert abs(p - math.erfc(math.sqrt(24 / 2))) < 1e-6
