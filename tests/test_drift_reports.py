"""Stored drift reports: one for each window, however often a day is checked."""

import json
import uuid

from fleetwatch.operators import drift
from fleetwatch.plans import drift_jobs


def test_reports_are_replaced_not_repeated(spark, tables, scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    rows = drift_jobs.daily_drift_check(spark, tables, folder).collect()
    stored = {(r.model_name, r.day): r for r in drift_jobs.stored_reports(spark, folder).collect()}
    assert len(rows) == len(stored) > 5
    verdicts = {(r.model_name, r.day): r for r in drift_jobs.drift_report(spark, tables).collect()}
    assert {k: (r.input_drift, r.n_drifted, r.current_rows) for k, r in stored.items()} == {
        k: (r.drift_detected, r.n_drifted, r.current_rows) for k, r in verdicts.items()}
    full = json.loads(stored[rows[0].model_name, rows[0].day].payload)
    assert len(full["features"]) == 12 and {"psi", "p_value", "drifted"} <= full["features"][0].keys()

    def no_baseline(*_):
        raise AssertionError("the stored baseline must be used")

    monkeypatch.setattr(drift, "prepare_baseline", no_baseline)
    day = rows[0].day
    again = drift_jobs.daily_drift_check(spark, tables, folder, day).collect()
    assert sorted(again) == sorted(r for r in rows if r.day == day)
    assert drift_jobs.stored_reports(spark, folder).count() == len(rows)
