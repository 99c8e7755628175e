"""Run history, model registry state and the promotion gate, over history tables.

Training runs, registered versions and alias moves are append-only tables keyed by
model_name, so every query here covers a whole fleet of models at once. An alias is
never stored as mutable state: its target is the last move in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, round6, utc_day
from ..functions.ordered import interval_lookup

SPLITS = ("train", "validation", "test")
RUN_METRICS = ("roc_auc", "pr_auc", "accuracy", "f1", "brier", "log_loss")


def best_run(runs: DataFrame, metric: str = "validation_roc_auc") -> DataFrame:
    """Per model, the finished run with the highest value of ``metric``.

    Ties go to the later started_at, then the smaller run_id. Two aggregates and a join,
    so no model's runs are sorted in one task.
    """
    value = nan_to_null(F.col("metrics")[metric])
    cand = runs.where((F.col("status") == "FINISHED") & value.isNotNull()).select(
        "model_name", "run_id", "started_at", F.col("params")["estimator"].alias("estimator"), value.alias("value"))
    top = cand.groupBy("model_name").agg(
        F.max(F.struct("value", "started_at")).alias("top"), F.count(F.lit(1)).alias("n_candidates"))
    tied = cand.join(top, "model_name").where(
        (F.col("value") == F.col("top.value")) & (F.col("started_at") == F.col("top.started_at")))
    pick = tied.groupBy("model_name").agg(F.min("run_id").alias("run_id"), F.first("n_candidates").alias("n"))
    return pick.join(cand, ["model_name", "run_id"]).select(
        "model_name", "run_id", F.lit(metric).alias("metric"), "value", "started_at", "estimator",
        F.col("n").cast("long").alias("n_candidates"))


def run_history(runs: DataFrame, metric: str = "validation_roc_auc") -> DataFrame:
    """One row per run and split with metrics, flagged on each model's selected run."""
    def metric_value(split, m):
        return nan_to_null(F.col("metrics")[f"{split}_{m}"])

    parts = F.array(*[F.struct(F.lit(s).alias("split"),
                               *[metric_value(s, m).alias(m) for m in RUN_METRICS]) for s in SPLITS])
    rows = runs.select(
        "run_id", "model_name", "status", "started_at", F.col("params")["estimator"].alias("estimator"),
        F.col("params")["seed"].alias("seed"), F.col("tags")["dataset_id"].alias("dataset_id"),
        F.col("tags")["git_commit"].alias("git_commit"), F.col("metrics")["train_seconds"].alias("train_seconds"),
        F.explode(parts).alias("p"))
    # a split is present when any of its metrics holds a non-NaN value
    present = F.coalesce(*[F.col(f"p.{m}").isNotNull() for m in RUN_METRICS[:1]], F.lit(False))
    for m in RUN_METRICS[1:]:
        present = present | F.col(f"p.{m}").isNotNull()
    rows = rows.where(present)
    chosen = best_run(runs, metric).select("run_id", F.lit(True).alias("_sel"))
    return rows.join(F.broadcast(chosen), "run_id", "left").select(
        "run_id", F.col("p.split").alias("split"), "model_name", "status", "started_at", "estimator", "seed",
        "dataset_id", "git_commit", *[F.col(f"p.{m}").alias(m) for m in RUN_METRICS], "train_seconds",
        F.coalesce("_sel", F.lit(False)).alias("selected"))


def export_run_history(history: DataFrame, out_dir: str) -> None:
    """Write the flattened history as CSV (with header) and as JSON lines."""
    history.write.mode("overwrite").option("header", True).csv(f"{out_dir}/csv")
    history.write.mode("overwrite").json(f"{out_dir}/json")


def compare_runs(runs: DataFrame, run_a: str, run_b: str, tolerance: float = 1e-9) -> DataFrame:
    """Metric-by-metric comparison of two runs, with an overall '*' row."""
    found = {r[0] for r in runs.where(F.col("run_id").isin(run_a, run_b)).select("run_id").distinct().collect()}
    missing = [r for r in (run_a, run_b) if r not in found]
    if missing:
        raise ValueError(f"unknown run id(s): {missing}")

    def side(run, name):
        return runs.where(F.col("run_id") == run).select(F.explode("metrics").alias("key", "v")).select(
            "key", nan_to_null(F.col("v")).alias(name))

    j = side(run_a, "value_a").join(side(run_b, "value_b"), "key", "full")
    diff = F.abs(F.col("value_a") - F.col("value_b"))
    rows = j.select("key", "value_a", "value_b", diff.alias("abs_diff"),
                    F.coalesce(diff <= tolerance, F.lit(False)).alias("agree"))
    total = rows.groupBy().agg(F.max("abs_diff").alias("abs_diff"), F.bool_and("agree").alias("agree")).select(
        F.lit("*").alias("key"), F.lit(None).cast("double").alias("value_a"), F.lit(None).cast("double").alias("value_b"),
        "abs_diff", F.coalesce("agree", F.lit(True)).alias("agree"))
    return rows.unionByName(total)


def alias_state(moves: DataFrame, versions: DataFrame, as_of=None) -> DataFrame:
    """Each model alias resolved to its current version from the move log."""
    m = moves.dropDuplicates(["move_id"])
    if as_of is not None:
        m = m.where(F.col("moved_at") <= F.lit(as_of).cast("timestamp"))
    last = m.groupBy("model_name", "alias").agg(
        F.max_by(F.struct("version", "move_id", "moved_at", "action"), F.struct("moved_at", "move_id")).alias("l"),
        F.count(F.lit(1)).alias("moves"))
    reg = versions.select("model_name", "version", F.lit(True).alias("_reg")).dropDuplicates(["model_name", "version"])
    out = last.select("model_name", "alias", "l.*", "moves").join(reg, ["model_name", "version"], "left")
    return out.select("model_name", "alias", F.col("version").cast("int"), "move_id", "moved_at", "action",
                      F.col("moves").cast("long"),
                      F.when(F.col("version").isNotNull(), F.coalesce("_reg", F.lit(False))).alias("registered"))


def production_timeline(moves: DataFrame) -> DataFrame:
    """Intervals [valid_from, valid_to) during which each version held production."""
    p = moves.where(F.col("alias") == "production").dropDuplicates(["move_id"])
    w = Window.partitionBy("model_name").orderBy("moved_at", "move_id")
    return p.select(
        "model_name", "move_id", "action", F.col("version").cast("int"),
        F.lag("version").over(w).cast("int").alias("prior_version"),
        F.col("moved_at").alias("valid_from"), F.lead("moved_at").over(w).alias("valid_to")).withColumn(
        "noop", F.coalesce(F.col("version") == F.col("prior_version"), F.lit(False)))


def served_version_audit(requests: DataFrame, moves: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Share of successful '/predict' requests answered by the version holding production."""
    ok = requests.where((F.col("endpoint") == "/predict") & (F.col("status_code") == 200)
                        & F.col("model_version").isNotNull())
    pts = ok.select("request_id", "model_name", "model_version", "started_at",
                    F.unix_micros("started_at").alias("t"))
    last = ok.agg(F.max("started_at")).first()[0]
    tl = production_timeline(moves)
    end = F.unix_micros(F.coalesce(F.col("valid_to"), F.lit(last).cast("timestamp"))) + 1 \
        if last is not None else F.unix_micros(F.col("valid_to"))
    iv = tl.select("model_name", F.col("version").alias("expected"), F.unix_micros("valid_from").alias("lo"),
                   F.when(F.col("valid_to").isNull(), end).otherwise(F.unix_micros("valid_to")).alias("hi"))
    iv = iv.where(F.col("hi") > F.col("lo"))
    hit = interval_lookup(pts, iv, ["model_name"], "t", "lo", "hi", float(bucket_seconds) * 1e6, how="left",
                          hi_inclusive=False)
    exp = F.col("expected").cast("string")
    return hit.groupBy("model_name", utc_day(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(exp.isNotNull() & (F.col("model_version") == exp)).alias("matching"),
        F.count_if(exp.isNotNull() & (F.col("model_version") != exp)).alias("mismatching"),
        F.count_if(exp.isNull()).alias("unresolved")).select(
        "model_name", "day", F.col("requests").cast("long"), F.col("matching").cast("long"),
        F.col("mismatching").cast("long"), F.col("unresolved").cast("long"),
        round6(F.col("mismatching") / F.col("requests")).alias("mismatch_rate"))


GATE_RULES = {
    "min_training_rows": 5000,
    "min_candidate_roc_auc": 0.85,
    "max_latency_ratio": 1.5,
    "max_p95_latency_ms": 50.0,
    "max_allowed_degradation": 0.0,
    "min_absolute_improvement": 0.002,
}


def promotion_gate(evidence: DataFrame, rules: dict | None = None) -> DataFrame:
    """Promote or reject each candidate, listing every failed criterion in reporting order."""
    r = {**GATE_RULES, **(rules or {})}
    cand = nan_to_null(F.col("candidate_metric"))
    delta = round6(cand - F.col("incumbent_metric"))

    def usable(c):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    ratio = (F.when(usable("candidate_p50_ms") & usable("incumbent_p50_ms"),
                    F.col("candidate_p50_ms") / F.col("incumbent_p50_ms"))
             .when(usable("candidate_p95_ms") & usable("incumbent_p95_ms"),
                   F.col("candidate_p95_ms") / F.col("incumbent_p95_ms")))
    e = evidence.select("*", delta.alias("delta"), ratio.alias("latency_ratio"), cand.alias("_cand"))
    d, lr = F.col("delta"), F.col("latency_ratio")
    checks = F.array(
        F.when(F.col("validation_errors") > 0, F.lit("require_clean_validation")),
        F.when(F.col("training_rows") < r["min_training_rows"], F.lit("min_training_rows")),
        F.when(F.col("_cand").isNull() | (F.col("_cand") < r["min_candidate_roc_auc"]), F.lit("min_candidate_roc_auc")),
        F.when(lr > r["max_latency_ratio"], F.lit("max_latency_ratio")),
        F.when(lr.isNull() & (F.col("candidate_p95_ms") > r["max_p95_latency_ms"]), F.lit("max_p95_latency_ms")),
        F.when(d.isNotNull() & (d < -r["max_allowed_degradation"]), F.lit("max_allowed_degradation"))
        .when(d.isNotNull() & (d < r["min_absolute_improvement"]), F.lit("min_absolute_improvement")))
    failed = F.filter(checks, lambda x: x.isNotNull())
    return e.select("evidence_id", "model_name", "candidate_version", "delta", "latency_ratio",
                    failed.alias("failed_criteria")).withColumn(
        "decision", F.when(F.size("failed_criteria") > 0, "reject").otherwise("promote"))
