"""Serving logs: compaction of the prediction log and late-arriving ground truth.

The prediction log is written by an at-least-once sink, so an id may appear more than
once (always as identical rows). Every monitoring job reads it through
``dedupe_prediction_log``; in production that table is compacted once per day
partition and the jobs read the compacted copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..contract import NEGATIVE_LABEL, POSITIVE_LABEL
from ..functions.columns import utc_day

WINDOW_ROWS = 500_000


def dedupe_prediction_log(log: DataFrame) -> DataFrame:
    """One row per log id, with the UTC scoring day of ``ts`` added.

    Copies of an id are identical, so any copy may be kept; the shuffle is on id with a
    map-side partial de-duplication first.
    """
    return log.dropDuplicates(["id"]).withColumn("day", utc_day(F.col("ts")))


def dedupe_windows(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(id, model_name, day, columns...): one row per log id, the rows of a model's day side by side.

    What is then counted per model and day needs no further shuffle. Where a day has more than
    WINDOW_ROWS rows, each day is cut by id into slices, so that no task gets a whole busy day.
    """
    keys = ["model_name", "day"]
    rows = log.select("id", "model_name", utc_day(F.col("ts")).alias("day"), *columns)
    busiest = rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    slices = 1 + busiest // WINDOW_ROWS
    cut = [F.pmod("id", F.lit(slices))] if slices > 1 else []
    return rows.repartition(*keys, *cut).dropDuplicates(["id", *keys])


def write_partitioned_by_day(df: DataFrame, path: str) -> None:
    """Overwrite only the day partitions present in ``df``: reruns replace, never append."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def usable_labels(labels: DataFrame) -> DataFrame:
    """Label rows whose income reads as a class after trimming and removing trailing dots."""
    income = F.regexp_replace(F.regexp_replace(F.col("income"), r"^\s+|\s+$", ""), r"\.+$", "")
    label = F.when(income == POSITIVE_LABEL, 1).when(income == NEGATIVE_LABEL, 0)
    return labels.select("prediction_id", "request_id", "position", "labelled_at",
                         label.cast("int").alias("label")).where(F.col("label").isNotNull())


def merge_label_events(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Union a batch of usable label rows into the stored ones.

    A label row is identified by (prediction_id, labelled_at), so applying a batch twice
    or in any order leaves the same set.
    """
    rows = usable_labels(batch)
    if existing is not None:
        rows = existing.unionByName(rows)
    return rows.dropDuplicates(["prediction_id", "labelled_at"])


def latest_labels(events: DataFrame) -> DataFrame:
    """Latest usable label per prediction: greatest labelled_at, ties to the larger label."""
    best = F.max(F.struct("labelled_at", "label", "request_id", "position"))
    return events.groupBy("prediction_id").agg(
        best.alias("b"), F.count(F.lit(1)).alias("n_labels"),
        (F.min("label") != F.max("label")).alias("changed"),
    ).select("prediction_id", "b.request_id", "b.position", "b.label", "b.labelled_at",
             F.col("n_labels").cast("long"), "changed")


def merge_outcome_labels(labels: DataFrame) -> DataFrame:
    """The latest valid label of each prediction from the raw label rows."""
    return latest_labels(usable_labels(labels))


def labelled_traffic(log: DataFrame, labels: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each distinct logged prediction joined to its latest usable label (on id only). Copies are
    dropped after the join, when only labelled rows are left."""
    cols = ["id", "model_name", "model_version", "ts", "probability", "prediction"] + list(extra or [])
    latest = merge_outcome_labels(labels).select(F.col("prediction_id").alias("id"), "label", "labelled_at")
    return log.select(*cols).join(latest, "id").dropDuplicates(["id"])
