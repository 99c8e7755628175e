"""Composite jobs: scenario stress tests, the daily fleet report and the retraining cycle."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS
from ..functions.columns import round6, utc_day
from ..functions.ordered import exact_quantiles_wide, interval_lookup
from ..operators import drift, metrics, model, perturb, registry, validate
from ..operators.stored_model import score_odds
from ..session import checkpoint_root, read_table
from ..sources import logs as log_source
from ..sources import model_registry
from . import drift_jobs, model_jobs
from .census_jobs import clean

EXPECT_DRIFT = ("large", "missing_feature", "covariate")


def _shift(rows: DataFrame, column: str, op: str, amount: float, lo: float, hi: float, fraction: float = 1.0,
           seed: int = 0) -> DataFrame:
    moved = perturb.shift_numeric(rows, column, op, amount, lo, hi, fraction, seed).select(
        "line_id", F.col("shifted").alias("_v"))
    return rows.join(moved, "line_id").withColumn(column, F.col("_v")).drop("_v")


def _resample(rows: DataFrame, weight, seed: int) -> DataFrame:
    draws = perturb.weighted_resample(rows, weight, seed=seed, keep=())
    return draws.join(rows, "line_id").drop("draw")


def scenario_tables(holdout: DataFrame, seed: int = 7) -> DataFrame:
    """The holdout under seven drift scenarios, stacked with a ``scenario`` column."""
    h = holdout.select("line_id", *CENSUS.names, "label")
    small = _shift(_shift(h, "age", "add", 2, 17, 90), "hours_per_week", "add", 3, 1, 99, 0.12, seed)
    large = _shift(_shift(_shift(h, "age", "add", 12, 17, 90), "hours_per_week", "add", 12, 1, 99),
                   "capital_gain", "multiply", 3, 0, 99999)
    large = _resample(large, F.when(F.col("occupation").isin("Exec-managerial", "Prof-specialty"), 4.0)
                      .otherwise(1.0), seed)
    missing = perturb.inject_missing(h, "occupation", "hours_per_week", 0.3, seed).withColumn(
        "occupation", F.lit(None).cast("string"))
    concept = h.join(perturb.relabel(h, seed).select("line_id", F.col("new_label").alias("_l")), "line_id").withColumn(
        "label", F.col("_l")).drop("_l")
    covariate = _resample(_shift(h, "education_num", "add", 2, 1, 16),
                          F.when(F.col("workclass").isin("Self-emp-inc", "Self-emp-not-inc"), 6.0).otherwise(1.0), seed)
    prior = perturb.rebalance_classes(h, seed).select("line_id").join(h, "line_id")
    parts = {"none": h, "small": small, "large": large, "missing_feature": missing, "concept": concept,
             "covariate": covariate, "prior": prior}
    out = None
    for name, df in parts.items():
        df = df.select(F.lit(name).alias("scenario"), "line_id", *CENSUS.names, "label")
        out = df if out is None else out.unionByName(df)
    return out


def stress_test_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Input-drift verdict of each scenario against the development baseline."""
    rows = clean(spark, root)
    # scenarios start from complete holdout rows, so only injected faults count as schema failures
    cur = scenario_tables(model.complete_rows(rows.where(F.col("source") == "holdout")).checkpoint()).checkpoint()
    report = drift.drift_report(cur.select("scenario", *CENSUS.names), rows.where(F.col("source") == "development"),
                                ["scenario"])
    return report.withColumn("expect_drift", F.col("scenario").isin(*EXPECT_DRIFT))


def fleet_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model and UTC day: traffic, failed scoring requests, batch-1 p95 latency, input and
    output drift, live accuracy from delayed labels, and the version holding production."""
    log = log_source.dedupe_windows(read_table(spark, root, "prediction_log"), ["probability"])
    traffic = log.groupBy("model_name", "day").agg(F.count(F.lit(1)).alias("records"),
                                                    round6(F.avg("probability")).alias("mean_probability")).checkpoint()
    req = read_table(spark, root, "http_requests").where(F.col("endpoint") == "/predict").withColumn(
        "day", utc_day(F.col("started_at")))
    errs = req.groupBy("model_name", "day").agg(F.count(F.lit(1)).alias("requests"),
                                                F.count_if(F.col("status_code") != 200).alias("failed_requests"))
    lat = exact_quantiles_wide(req.where(F.col("n_records") == 1), ["model_name", "day"], "duration_ms",
                               [("p95_ms", 95, 100)])
    verdict = drift_jobs.daily_drift_check(spark, root).select("model_name", "day", "input_drift", "output_drift",
                                                               "n_drifted")
    lab = log_source.labelled_traffic(read_table(spark, root, "prediction_log"),
                                      read_table(spark, root, "outcome_labels")).withColumn("day", utc_day(F.col("ts")))
    live = metrics.evaluate(lab, ["model_name", "day"]).select(
        "model_name", "day", F.col("rows").alias("labelled_rows"), F.col("accuracy").alias("live_accuracy"),
        F.col("roc_auc").alias("live_roc_auc"))
    tl = registry.production_timeline(read_table(spark, root, "alias_moves"))
    days = traffic.select("model_name", "day", F.unix_micros(F.to_timestamp(F.date_add("day", 1))).alias("_t"))
    last = days.agg(F.max("_t")).first()[0] or 0
    iv = tl.select("model_name", F.col("version").alias("production_version"),
                   F.unix_micros("valid_from").alias("lo"),
                   F.coalesce(F.unix_micros("valid_to"), F.lit(last + 1)).alias("hi")).where(F.col("hi") > F.col("lo"))
    prod = interval_lookup(days, iv, ["model_name"], "_t", "lo", "hi", 86_400_000_000.0, how="left",
                           hi_inclusive=False).select("model_name", "day", "production_version")
    keys = ["model_name", "day"]
    out = (traffic.join(errs, keys, "left").join(lat, keys, "left").join(verdict, keys, "left")
           .join(live, keys, "left").join(prod, keys, "left"))
    return out.select(*keys, "records", "mean_probability", F.coalesce("requests", F.lit(0)).alias("requests"),
                      F.coalesce("failed_requests", F.lit(0)).alias("failed_requests"), F.round("p95_ms", 3).alias(
                          "p95_ms"), "input_drift", "output_drift", "n_drifted", "labelled_rows", "live_accuracy",
                      "live_roc_auc", "production_version")


EVIDENCE_SCHEMA = ("evidence_id long, model_name string, candidate_version int, metric_name string, "
                   "candidate_metric double, incumbent_metric double, candidate_p50_ms double, candidate_p95_ms double, "
                   "incumbent_p50_ms double, incumbent_p95_ms double, training_rows long, validation_errors int, "
                   "training_seconds double, evaluated_at timestamp")


OUTCOME_SCHEMA = ("model_name string, drift_detected boolean, forced boolean, drifted_features array<string>, "
                  "candidate_version int, decision string, failed_criteria array<string>, error string, candidate_roc_auc double, "
                  "incumbent_roc_auc double, delta double")


def recent_drift(spark: SparkSession, root: str, model_name: str, window_days: int) -> tuple[bool, list[str]]:
    """Whether the model's last days of traffic, as one window, drifted from the development rows, and in what."""
    log = drift_jobs.traffic(spark, root).where(F.col("model_name") == model_name)
    last = log.agg(F.max("ts")).first()[0]
    recent = log.where(F.col("ts") > F.lit(last) - F.expr(f"INTERVAL {int(window_days)} DAYS")).withColumn("window", F.lit("recent"))
    report = drift.drift_report(recent.select("window", *CENSUS.names), drift_jobs.development_baseline(spark, root), ["window"]).first()
    return (bool(report["drift_detected"]), list(report["drifted_features"])) if report else (False, [])


def retrain_cycle(spark: SparkSession, root: str, model_name: str | None = None, force: bool = False, window_days: int = 7,
                  seed: int = 42, registry_dir: str | None = None, gate_rules: dict | None = None) -> DataFrame:
    """On input drift (or ``force``): validate, fit a candidate, compare it with the incumbent on the
    holdout, and gate it. Returns one outcome row.

    The candidate uses the incumbent's estimator and hyper-parameters with a new seed, trained on
    development rows that satisfy the contract. Its run and version are added to the registry
    folder whatever the gate says; the production alias moves only when the decision is ``promote``. A
    fit that fails is recorded as a failed run and gives no version. The folder is a new one below
    the session's checkpoint folder unless given.
    """
    model_name = model_name or model_jobs.busiest_served_model(spark, root)
    registry_dir = registry_dir or f"{checkpoint_root(spark)}/registry-{uuid.uuid4().hex}"
    drifted, features = recent_drift(spark, root, model_name, window_days)

    def outcome(decision: str, **found) -> DataFrame:
        row = {"model_name": model_name, "drift_detected": drifted, "forced": force, "drifted_features": features,
               "decision": decision, "failed_criteria": [], **found}
        return spark.createDataFrame([row], OUTCOME_SCHEMA)

    if not (drifted or force):
        return outcome("skipped")
    incumbent = model_registry.production_version(spark, root, registry_dir, model_name)
    estimator, hyper = (model.LOGISTIC, {}) if incumbent is None else model_jobs.training_recipe(
        spark, root, registry_dir, model_name, incumbent)
    rows = clean(spark, root)
    train = rows.where((F.col("source") == "development") & (F.size(CENSUS.faults()) == 0)).checkpoint()
    errors = validate.validate_training_data(train).where(F.col("severity") == "error").count()
    started = dt.datetime.now(dt.timezone.utc)
    try:
        candidate = model.fit(estimator, train, seed=seed, params=hyper)
    except (ValueError, PySparkException) as error:
        model_registry.append_run(spark, registry_dir, {
            "run_id": uuid.uuid4().hex, "model_name": model_name, "status": "FAILED", "started_at": started,
            "ended_at": dt.datetime.now(dt.timezone.utc), "params": {"estimator": estimator, "seed": str(seed)}, "metrics": {},
            "tags": {"triggered_by": "retrain-job"}})
        return outcome("reject", failed_criteria=["retraining_failed"], error=str(error))
    seconds = (dt.datetime.now(dt.timezone.utc) - started).total_seconds()
    holdout = model.complete_rows(rows.where(F.col("source") == "holdout"))
    scored = model.score(candidate, holdout, keep=("line_id", "label")).select(
        F.lit("candidate").alias("role"), "label", "probability")
    odds = None if incumbent is None else model_registry.served_odds(spark, root, registry_dir, model_name, incumbent)
    if odds is not None:
        scored = scored.unionByName(score_odds(holdout, odds).select(F.lit("incumbent").alias("role"), "label", "probability"))
    found = {r["role"]: r for r in metrics.evaluate(scored.checkpoint(), ["role"]).collect()}
    auc = {role: r["roc_auc"] for role, r in found.items()}
    run_id, artifact = model_jobs.record_run(
        train, candidate, registry_dir, model_name, estimator, seed, {**model.PARAMS[estimator], **hyper},
        {f"test_{m}": found["candidate"][m] for m in registry.RUN_METRICS} if "candidate" in found else {}, started, "retrain-job")
    version = model_registry.register_version(spark, root, registry_dir, model_name, run_id, estimator, artifact)
    # a candidate that has served nothing has no latency yet
    evidence = spark.createDataFrame([(1, model_name, version, "roc_auc", auc.get("candidate"), auc.get("incumbent"), None, None,
                                       None, None, train.count(), errors, seconds, dt.datetime.now(dt.timezone.utc))], EVIDENCE_SCHEMA)
    gate = registry.promotion_gate(evidence, gate_rules).first()
    if gate["decision"] == "promote":
        model_registry.move_production(spark, root, registry_dir, model_name, version, "retrain-job")
    return outcome(gate["decision"], candidate_version=version, failed_criteria=gate["failed_criteria"], delta=gate["delta"],
                   candidate_roc_auc=auc.get("candidate"), incumbent_roc_auc=auc.get("incumbent"))
