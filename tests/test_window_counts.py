"""Counting a log by model and day in one pass."""

import datetime as dt

from pyspark.sql import functions as F

from fleetwatch.sources import logs


def _log(spark):
    # made-up log: 40 ids over two models and two days, each written twice
    rows = [(i, f"m{i % 2}", dt.datetime(2026, 3, 1 + i % 4 // 2, 12, tzinfo=dt.timezone.utc), i / 100) for i in range(40)] * 2
    return spark.createDataFrame(rows, "id long, model_name string, ts timestamp, probability double")


def test_counts_per_day_take_one_shuffle(spark):
    counts = logs.dedupe_windows(_log(spark), ["probability"]).groupBy("model_name", "day", "probability").count()
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r["count"] for r in counts.collect()) == [1] * 40


def test_busy_days_are_cut_into_slices(spark, monkeypatch):
    monkeypatch.setattr(logs, "WINDOW_ROWS", 5)
    kept = logs.dedupe_windows(_log(spark), ["probability"])
    assert "pmod" in kept._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.model_name, r.day.day): (r.n, round(r.p, 9)) for r in kept.groupBy("model_name", "day").agg(
        F.count("id").alias("n"), F.sum("probability").alias("p")).collect()}
    assert got == {(f"m{m}", 1 + d): (10, round(sum(i / 100 for i in range(40) if i % 2 == m and i % 4 // 2 == d), 9))
                   for m in (0, 1) for d in (0, 1)}
