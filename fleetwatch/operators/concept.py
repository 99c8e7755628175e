"""Concept drift: live quality falls although the inputs look as before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round6, utc_week
from ..functions.pvalues import chi2_pvalue

LEAST_EXPECTED = 5  # a smaller expected count makes the test unreliable
SIGNIFICANCE = 0.01


def shares_differ(wrong: Column, rows: Column, base_wrong: Column, base_rows: Column) -> Column:
    """P-value of the chi-square test that two error rates are equal; 1 where neither outcome is frequent
    enough, or only one occurs."""
    n, m, a, b = (c.cast("double") for c in (base_rows, rows, base_wrong, wrong))
    bad, good, total = a + b, (n - a) + (m - b), n + m
    rare = lambda level: F.least(n, m) * level / total < LEAST_EXPECTED
    statistic = total * F.pow(a * (m - b) - b * (n - a), F.lit(2)) / (n * m * bad * good)
    return chi2_pvalue(F.when((bad == 0) | (good == 0) | (rare(bad) & rare(good)), 0.0).otherwise(statistic), F.lit(1))


def concept_drift(labelled: DataFrame, alerts: DataFrame, start: dt.datetime) -> DataFrame:
    """Per model and week from ``start`` on, whether the error rate rose against the rows before ``start``
    and whether drift alerts (model_name, day, alert) held on most days of that week.

    ``diagnosis`` is ``concept`` for worse quality without alerts, ``harmful`` with them, ``harmless`` for
    alerts alone, else ``none``. Models without earlier rows get no verdict.
    """
    wrong = F.count_if(F.col("label") != (F.col("probability") >= 0.5).cast("int"))
    rows = labelled.select("model_name", "label", "probability", F.when(F.col("ts") >= F.lit(start), utc_week(F.col("ts"))).alias("week"))
    counts = rows.groupBy("model_name", "week").agg(F.count(F.lit(1)).alias("rows"), wrong.alias("wrong")).checkpoint()
    before = counts.where("week is null").select("model_name", F.col("rows").alias("_rows"), F.col("wrong").alias("_wrong"))
    day = F.col("day")
    weekly = alerts.where(day >= F.lit(start.date())).groupBy("model_name", F.date_sub(day, F.weekday(day)).alias("week")).agg(
        (F.count_if("alert") * 2 > F.count(F.lit(1))).alias("drift_alert"))
    found = counts.where("week is not null").join(before, "model_name", "left").join(weekly, ["model_name", "week"], "left").select(
        "model_name", "week", "rows", round6(F.col("wrong") / F.col("rows")).alias("error_rate"),
        round6(F.col("_wrong") / F.col("_rows")).alias("baseline_error_rate"),
        F.when(F.col("_rows").isNotNull(), round6(shares_differ(F.col("wrong"), F.col("rows"), F.col("_wrong"), F.col("_rows")))).alias("p_value"),
        F.coalesce("drift_alert", F.lit(False)).alias("drift_alert"))
    worse, alert = F.col("quality_drift"), F.col("drift_alert")
    return found.withColumn("quality_drift", (F.col("error_rate") > F.col("baseline_error_rate")) & (F.col("p_value") < SIGNIFICANCE)).select(
        "model_name", "week", "rows", "error_rate", "baseline_error_rate", "p_value", "quality_drift", "drift_alert",
        F.when(worse.isNull(), None).when(worse & ~alert, "concept").when(worse, "harmful").when(alert, "harmless").otherwise("none").alias("diagnosis"))
