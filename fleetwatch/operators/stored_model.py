"""Scoring with stored models: a registered version is a sum of terms, so it scores as one
column expression and nothing is trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .features import MODEL_CATEGORICAL, MODEL_NUMERIC, derive_features

KINDS = ("constant", "linear", "step", "level")


def load_terms(store: DataFrame, model_name: str, version: int) -> list[Row]:
    """The terms of one version (some hundred at most), in id order; empty when its artifact was lost."""
    return (store.where((F.col("model_name") == model_name) & (F.col("version") == version))
            .dropDuplicates(["term_id"]).orderBy("term_id").collect())


def log_odds(terms: list[Row]) -> Column:
    """Sum of the terms over the columns of a record with its derived features. A step counts when
    the value exceeds its threshold, a level when the value equals it; nulls add nothing."""
    total = F.lit(0.0)
    for t in terms:
        if t.kind not in KINDS:
            raise ValueError(f"unknown kind of term: {t.kind!r}")
        weight = F.lit(float(t.weight))
        if t.kind == "constant":
            total = total + weight
        elif t.kind == "linear":
            total = total + F.coalesce(weight * F.col(t.feature), F.lit(0.0))
        else:
            holds = F.col(t.feature) > F.lit(t.threshold) if t.kind == "step" else F.col(t.feature) == F.lit(t.level)
            total = total + F.when(holds, weight).otherwise(0.0)
    return total


def score_stored(rows: DataFrame, terms: list[Row]) -> DataFrame:
    """``rows`` with ``probability`` of the positive class and ``prediction`` (1 from 0.5 on)."""
    return score_odds(rows, log_odds(terms))


def score_odds(rows: DataFrame, odds: Column) -> DataFrame:
    """As ``score_stored``, for log-odds given as a column over ``rows`` with derived features."""
    scored = derive_features(rows).withColumn("probability", 1 / (1 + F.exp(-odds)))
    return scored.select(*rows.columns, "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def pack_versions(store: DataFrame) -> DataFrame:
    """(model_name, version, terms): the terms of each stored version as one array, in id order."""
    slot = F.coalesce(F.array_position(F.array(*map(F.lit, MODEL_NUMERIC)), F.col("feature")), F.lit(0))
    text_slot = F.coalesce(F.array_position(F.array(*map(F.lit, MODEL_CATEGORICAL)), F.col("feature")), F.lit(0))
    at = F.when(F.col("kind") == "level", text_slot).otherwise(slot).cast("int")
    checked = F.when(F.col("kind").isin(*KINDS) & ((F.col("kind") == "constant") | (at > 0)), at).otherwise(
        F.raise_error(F.concat_ws(" ", F.lit("unknown term:"), "kind", "feature")).cast("int"))
    return store.dropDuplicates(["term_id"]).groupBy("model_name", "version").agg(F.sort_array(F.collect_list(
        F.struct("term_id", "kind", checked.alias("at"), "level", "threshold", F.col("weight").cast("double").alias("weight"))
    )).alias("terms"))


def score_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Each row scored by every version of its ``model_name`` in ``versions`` (from ``pack_versions``).

    Adds ``version`` and ``probability``; rows of a model without versions go. It gives what
    ``score_stored`` gives for one version, in a single pass for any number of models.
    """
    inputs = derive_features(rows).select(
        *rows.columns, F.array(*[F.col(c).cast("double") for c in MODEL_NUMERIC]).alias("_numbers"),
        F.array(*MODEL_CATEGORICAL).alias("_texts"))

    def add(total, t):
        number = F.get("_numbers", t["at"] - 1)
        return total + F.coalesce(
            F.when(t["kind"] == "constant", t["weight"]).when(t["kind"] == "linear", t["weight"] * number)
            .when((t["kind"] == "step") & (number > t["threshold"]), t["weight"])
            .when((t["kind"] == "level") & (F.get("_texts", t["at"] - 1) == t["level"]), t["weight"]), F.lit(0.0))

    odds = F.aggregate("terms", F.lit(0.0), add)
    return inputs.join(versions, "model_name").select(*rows.columns, "version", (1 / (1 + F.exp(-odds))).alias("probability"))
