"""Queued alias requests applied to a model registry in order, under its rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ("move_id long, model_name string, action string, outcome string, reason string, "
            "production int, previous int, candidate int")


def decide(action: str, version: int | None, known: bool, state: tuple) -> tuple[str, str | None, tuple]:
    """(outcome, reason, new state) of one request; a state is (production, previous, candidate)."""
    production, previous, candidate = state
    if action == "delete_candidate":
        return "applied", None, (production, previous, None)
    if action == "rollback":
        if production is None:
            return "refused", "no_current", state
        if version is None:
            if previous is None:
                return "refused", "no_previous", state
            version, known = previous, True  # it held production before
    if version is None or not known:
        return "refused", "unknown_version", state
    if action == "set_candidate":
        return "applied", None, (production, previous, version)
    if version == production:
        return ("refused", "same_version", state) if action == "rollback" else ("unchanged", None, state)
    return "applied", None, (version, previous if production is None else production, candidate)


def apply_alias_requests(moves: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per promote, rollback or candidate request with its outcome and the aliases after it.

    Each request depends on those before it, so a model's requests are read in order by one task,
    a batch at a time; only the aliases of the model at hand are kept in memory.
    """
    alias, action = F.col("alias"), F.col("action")
    asked = moves.dropDuplicates(["move_id"]).where(
        ((alias == "production") & action.isin("promote", "rollback"))
        | ((alias == "candidate") & action.isin("set_candidate", "delete_candidate")))
    registered = versions.select("model_name", "version").distinct().withColumn("known", F.lit(True))
    rows = asked.join(registered, ["model_name", "version"], "left").select(
        "model_name", "moved_at", "move_id", "action", F.col("version").cast("int").alias("version"),
        F.coalesce("known", F.lit(False)).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, state = None, (None, None, None)
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["model_name"] != model:
                    model, state = r["model_name"], (None, None, None)
                outcome, reason, state = decide(r["action"], r["version"], r["known"], state)
                out.append((r["move_id"], model, r["action"], outcome, reason, *state))
            if out:
                types = [pa.int64(), *[pa.string()] * 4, *[pa.int32()] * 3]
                names = [c.split()[0] for c in OUTCOMES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return rows.repartition("model_name").sortWithinPartitions("model_name", "moved_at", "move_id").mapInArrow(run, OUTCOMES)


def append_applied(outcomes: DataFrame, log_dir: str, logged: DataFrame | None) -> None:
    """Append the applied requests to the log at ``log_dir``, but for those already in ``logged``."""
    applied = outcomes.where(F.col("outcome") == "applied")
    if logged is not None:
        applied = applied.join(logged.select("move_id"), "move_id", "left_anti")
    applied.write.mode("append").parquet(log_dir)
