"""Jobs that judge a whole fleet of models: subgroups, backtests, log reconciliation, rejections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..contract import CENSUS
from ..functions.columns import round6, utc_day
from ..operators import alias_requests, metrics, model, registry
from ..operators.stored_model import pack_versions, score_versions
from ..session import read_table
from ..sources.logs import labelled_traffic


def _labelled(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return labelled_traffic(read_table(spark, root, "prediction_log"), read_table(spark, root, "outcome_labels"), columns)


def apply_alias_requests(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of each queued alias request, and the aliases after it."""
    return alias_requests.apply_alias_requests(read_table(spark, root, "alias_moves"), read_table(spark, root, "model_versions"))


def subgroup_performance(spark: SparkSession, root: str) -> DataFrame:
    """Live quality of each model per sex and race group, with selection rates against the best group."""
    rows = _labelled(spark, root, ["sex", "race"]).unpivot(
        ["model_name", "probability", "label"], ["sex", "race"], "attribute", "level")
    group = ["model_name", "attribute", "level"]
    m = metrics.evaluate_counts(metrics.score_counts(rows, group), group)
    share = lambda a, b: F.when(b > 0, a / b)
    rated = m.withColumn("selection_rate", (F.col("tp") + F.col("fp")) / F.col("rows"))
    highest = F.max("selection_rate").over(Window.partitionBy("model_name", "attribute"))
    return rated.select(
        *group, "rows", round6(F.col("positive_rate")).alias("positive_rate"),
        round6(F.col("selection_rate")).alias("selection_rate"),
        round6(share(F.col("tp"), F.col("tp") + F.col("fn"))).alias("true_positive_rate"),
        round6(share(F.col("fp"), F.col("fp") + F.col("tn"))).alias("false_positive_rate"),
        round6(F.col("roc_auc")).alias("roc_auc"), round6(share(F.col("selection_rate"), highest)).alias("selection_ratio"))


def backtest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version of a model on all its labelled traffic, ranked by ROC-AUC."""
    rows = model.complete_rows(_labelled(spark, root, CENSUS.names)).select("model_name", "label", *CENSUS.names)
    scored = score_versions(rows, pack_versions(read_table(spark, root, "model_store"))).select(
        "model_name", "version", "label", round6(F.col("probability")).alias("probability"))
    group = ["model_name", "version"]
    m = metrics.evaluate_counts(metrics.score_counts(scored, group), group).select(
        "model_name", F.col("version").cast("int").alias("version"), "rows",
        *[round6(F.col(c)).alias(c) for c in ("roc_auc", "accuracy", "brier")])
    serving = registry.alias_state(read_table(spark, root, "alias_moves"), read_table(spark, root, "model_versions")).where(
        (F.col("alias") == "production") & F.col("version").isNotNull()).select("model_name", "version", F.lit(True).alias("_p"))
    of_model = Window.partitionBy("model_name")
    production_auc = F.max(F.when(F.col("is_production"), F.col("roc_auc"))).over(of_model)
    return m.join(serving, group, "left").withColumn("is_production", F.coalesce("_p", F.lit(False))).select(
        *group, "rows", "roc_auc", "accuracy", "brier", "is_production",
        F.row_number().over(of_model.orderBy(F.desc_nulls_last("roc_auc"), F.desc("version"))).alias("rank"),
        round6(F.col("roc_auc") - production_auc).alias("gap"))


def request_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per scoring request: records expected and logged, repeated log rows, and whether a failure left no event."""
    ids = read_table(spark, root, "prediction_log").groupBy("request_id", "id").agg(F.count(F.lit(1)).alias("n"))
    logged = ids.groupBy("request_id").agg(F.count(F.lit(1)).alias("logged"), F.sum(F.col("n") - 1).alias("repeated"))
    events = read_table(spark, root, "service_events").where(F.col("request_id").isNotNull()).select(
        "request_id").distinct().withColumn("_event", F.lit(True))
    answered = F.col("status_code") == 200
    return read_table(spark, root, "http_requests").where(F.col("endpoint") == "/predict").join(
        logged, "request_id", "left").join(events, "request_id", "left").select(
        "request_id", "model_name", utc_day(F.col("started_at")).alias("day"),
        F.when(answered, F.coalesce("n_records", F.lit(0))).otherwise(0).cast("long").alias("expected"),
        F.coalesce("logged", F.lit(0)).alias("logged"), F.coalesce("repeated", F.lit(0)).alias("repeated"),
        (~answered & F.col("_event").isNull()).alias("silent"))


def unclaimed_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the prediction log whose request_id is null or belongs to no request."""
    return read_table(spark, root, "prediction_log").join(
        read_table(spark, root, "http_requests").select("request_id"), "request_id", "left_anti")


def reconcile_logs(spark: SparkSession, root: str) -> DataFrame:
    """Daily check that each scored record was logged once and each failed request left an event.
    ``request_balance`` lists the single requests, ``unclaimed_log_rows`` the log rows without one."""
    gap = F.col("expected") - F.col("logged")
    total = lambda c, name: F.sum(c).cast("long").alias(name)
    return request_balance(spark, root).groupBy("model_name", "day").agg(
        F.count(F.lit(1)).alias("requests"), total("expected", "expected_records"), total("logged", "logged_records"),
        total(F.greatest(gap, F.lit(0)), "missing_records"), total(F.greatest(-gap, F.lit(0)), "surplus_records"),
        total("repeated", "repeated_rows"), F.count_if("silent").alias("silent_failures")).withColumn(
        "ok", F.col("missing_records") + F.col("surplus_records") + F.col("silent_failures") == 0)


def rejection_causes(spark: SparkSession, root: str) -> DataFrame:
    """Why each client's scoring requests fail: kinds of error and offending fields, with their share."""
    asked = read_table(spark, root, "http_requests").where(F.col("endpoint") == "/predict").select(
        "request_id", "client", "model_name")
    errors = F.try_variant_get(F.try_parse_json("detail"), "$.errors", "array<variant>")
    last = F.transform(errors, lambda e: F.try_element_at(F.try_variant_get(e, "$.loc", "array<string>"), F.lit(-1)))
    fields = F.array_distinct(F.array_compact(last))
    found = read_table(spark, root, "service_events").join(asked, "request_id").select(
        "client", "model_name", "kind", "request_id", "ts", F.explode_outer(fields).alias("field"))
    causes = found.groupBy("client", "model_name", "kind", "field").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("request_id").alias("requests"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")).alias("c")
    traffic = asked.groupBy("client", "model_name").agg(F.count(F.lit(1)).alias("asked")).alias("t")
    same = F.col("c.client").eqNullSafe(F.col("t.client")) & F.col("c.model_name").eqNullSafe(F.col("t.model_name"))
    return causes.join(traffic, same).select(
        "c.client", "c.model_name", "kind", "field", "events", "requests",
        round6(F.col("requests") / F.col("asked")).alias("share"), "first_seen", "last_seen")
