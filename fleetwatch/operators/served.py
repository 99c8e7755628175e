"""What each move of the production alias meant: its evidence, whether the model loaded, its traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordered import even_slot, last_start
from .registry import production_timeline, promotion_gate


def traffic_by_move(log: DataFrame, timeline: DataFrame) -> DataFrame:
    """(move_id, model_version, records): distinct log ids scored while each production move was the
    model's latest one. ``timeline`` is read several times and should be stored."""
    micros = F.unix_micros
    held = timeline.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))  # the others contain no time
    first, last = held.agg(F.min(micros("valid_from"))).first()[0], log.agg(F.max(micros("ts"))).first()[0]
    slot = even_slot(F.col("at") - F.lit(first or 0), F.lit((last or 0) - (first or 0) + 1)).alias("slot")
    # the records of a request share their time
    scored = log.select("id", "model_name", "model_version", micros("ts").alias("at")).dropDuplicates(["id"]).groupBy(
        "model_name", "model_version", "at").agg(F.count(F.lit(1)).alias("n"))
    starts = held.select("model_name", "move_id", micros("valid_from").alias("at")).select("*", slot).withColumnRenamed("at", "since")
    return last_start(scored.select("*", slot), starts, ["model_name"], "at", "since", "slot").where(
        F.col("move_id").isNotNull()).groupBy("move_id", "model_version").agg(F.sum("n").alias("records"))


def latest_evidence(promotions: DataFrame, evidence: DataFrame) -> DataFrame:
    """(move_id, evidence_id, evaluated_at): the last evidence on the promoted version that was there at the
    time. Both tables are read once in order of time, so moves and evidence are never paired."""
    key = ["model_name", "version"]
    known = evidence.select("model_name", F.col("candidate_version").cast("int").alias("version"), F.col("evaluated_at").alias("at"), "evidence_id")
    asked = promotions.where(F.col("version").isNotNull()).select(*key, F.col("valid_from").alias("at"), "move_id")
    order = Window.partitionBy(*key).orderBy("at", F.col("move_id").isNotNull(), "evidence_id").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last(F.when(F.col("evidence_id").isNotNull(), F.struct("evidence_id", "at")), ignorenulls=True).over(order)
    return known.unionByName(asked, allowMissingColumns=True).withColumn("_last", last).where(F.col("move_id").isNotNull()).select(
        "move_id", "_last.evidence_id", F.col("_last.at").alias("evaluated_at"))


def promotion_audit(moves: DataFrame, evidence: DataFrame, log: DataFrame) -> DataFrame:
    """Each promotion to production with the gate's verdict on the evidence known then, and the records
    that the promoted version scored while it held production.

    ``finding`` is ``unchanged`` when the version held production already, ``passed`` or ``rejected`` by
    the verdict, and without evidence ``initial`` for a model's first version, else ``no_evidence``.
    """
    timeline = production_timeline(moves).checkpoint()
    promotions = timeline.where(F.col("action") == "promote")
    evidence = evidence.dropDuplicates(["evidence_id"])
    verdicts = promotion_gate(evidence).select("evidence_id", "decision", "failed_criteria")
    judged = latest_evidence(promotions, evidence).join(verdicts, "evidence_id", "left")
    traffic = traffic_by_move(log, timeline).withColumnRenamed("model_version", "_scored_by")
    served = promotions.select("move_id", F.col("version").cast("string").alias("_scored_by")).join(traffic, ["move_id", "_scored_by"]).drop("_scored_by")
    finding = (F.when(F.col("noop"), "unchanged").when(F.col("decision") == "promote", "passed").when(F.col("decision").isNotNull(), "rejected")
               .when(F.col("prior_version").isNull(), "initial").otherwise("no_evidence"))
    return promotions.join(judged, "move_id", "left").join(served, "move_id", "left").select(
        "move_id", "model_name", "version", F.col("valid_from").alias("promoted_at"), "evidence_id", "evaluated_at", "decision",
        "failed_criteria", finding.alias("finding"), F.coalesce("records", F.lit(0)).alias("records"))


def model_reloads(moves: DataFrame, store: DataFrame, log: DataFrame) -> DataFrame:
    """The service's reload after each production move, with the records scored until the next move.

    A version loads when ``store`` holds terms of it. A reload that fails leaves the model in place that
    the last successful one brought.
    """
    stored = store.select("model_name", F.col("version").cast("int").alias("version"), F.lit(True).alias("_stored")).distinct()
    timeline = production_timeline(moves).checkpoint()
    before = Window.partitionBy("model_name").orderBy("valid_from", "move_id").rowsBetween(Window.unboundedPreceding, -1)
    loaded = F.col("loaded")
    reloads = timeline.join(stored, ["model_name", "version"], "left").withColumn("loaded", F.coalesce("_stored", F.lit(False))).withColumn(
        "served_before", F.last(F.when(loaded, F.col("version")), ignorenulls=True).over(before)).withColumn(
        "served_after", F.when(loaded, F.col("version")).otherwise(F.col("served_before")))
    traffic = traffic_by_move(log, timeline).groupBy("move_id").agg(F.sum("records").alias("records"))
    return reloads.join(traffic, "move_id", "left").select(
        "move_id", "model_name", "version", "valid_from", "valid_to", "loaded", "served_before", "served_after",
        (~F.col("served_after").eqNullSafe(F.col("served_before"))).alias("changed"),
        F.when(~loaded, F.when(F.col("version").isNull(), "alias_not_set").otherwise("model_missing")).alias("reason"),
        F.coalesce("records", F.lit(0)).alias("records"))


def failed_reload_events(reloads: DataFrame) -> DataFrame:
    """One service event for each reload that failed, in the columns of ``service_events``."""
    return reloads.where(~F.col("loaded")).select(
        F.xxhash64(F.lit("model_reload_failed"), "move_id").alias("id"), F.col("valid_from").alias("ts"), F.lit(None).cast("string").alias("request_id"),
        F.lit("model_reload_failed").alias("kind"), F.lit(503).alias("status_code"), F.col("reason").alias("detail"))
