"""Why a model's output moved: the change of its mean log-odds, split by feature.

A stored model is a sum of terms on single features, so a feature's part in the mean log-odds
depends only on how often each of its values occurs. Rows are counted by value first, and terms
are applied to distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round6
from .features import MODEL_CATEGORICAL, MODEL_NUMERIC, derive_features
from .model import complete_rows


def feature_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, feature, number, level, n): how often each value of a model input occurs in complete rows."""
    number = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("level")) for c in MODEL_NUMERIC]
    level = [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("level")) for c in MODEL_CATEGORICAL]
    return derive_features(complete_rows(rows)).select(*keys, F.inline(F.array(*number, *level))).groupBy(
        *keys, "feature", "number", "level").agg(F.count(F.lit(1)).alias("n"))


def feature_terms(store: DataFrame, versions: DataFrame) -> DataFrame:
    """(model_name, version, feature, terms) of each model's version in ``versions``; the constant is left out."""
    return store.dropDuplicates(["term_id"]).where(F.col("kind") != "constant").join(versions, ["model_name", "version"]).groupBy(
        "model_name", "version", "feature").agg(F.sort_array(F.collect_list(
            F.struct("term_id", "kind", "level", "threshold", F.col("weight").cast("double").alias("weight")))).alias("terms"))


def mean_contributions(values: DataFrame, terms: DataFrame, keys: Sequence[str], on: Sequence[str], name: str) -> DataFrame:
    """Per keys and feature, the mean of what the feature adds to the log-odds, and the rows behind it."""
    part = F.aggregate("terms", F.lit(0.0), lambda total, t: total + F.coalesce(
        F.when(t["kind"] == "linear", t["weight"] * F.col("number"))
        .when((t["kind"] == "step") & (F.col("number") > t["threshold"]), t["weight"])
        .when((t["kind"] == "level") & (F.col("level") == t["level"]), t["weight"]), F.lit(0.0)))
    return values.join(terms, list(on)).withColumn("_part", part).groupBy(*keys, "version", "feature").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("_part") * F.col("n")) / F.sum("n")).alias(name))


def drift_impact(windows: DataFrame, baseline: DataFrame, store: DataFrame, versions: DataFrame) -> DataFrame:
    """The shift of a model's mean log-odds against the baseline, one row per (model_name, day) and feature.

    ``versions`` (model_name, version) says which version explains each model; models without terms are
    absent. Rows with a null feature count on neither side. A window's shifts add up to the change of
    its mean log-odds.
    """
    terms = feature_terms(store, versions).checkpoint()
    window = ["model_name", "day"]
    reference = mean_contributions(feature_values(baseline, []), terms, ["model_name"], ["feature"], "reference").drop("rows")
    current = mean_contributions(feature_values(windows, window), terms, window, ["model_name", "feature"], "current")
    shift = round6(F.col("current") - F.col("reference"))
    largest = Window.partitionBy(*window).orderBy(F.desc(F.abs("shift")), "feature")
    return current.join(reference, ["model_name", "version", "feature"]).select(
        *window, F.col("version").cast("int").alias("version"), "feature", "rows", round6(F.col("reference")).alias("reference_mean"),
        round6(F.col("current")).alias("current_mean"), shift.alias("shift")).withColumn("rank", F.row_number().over(largest))
