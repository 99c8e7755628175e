"""The model registry as logs that jobs add to: runs, versions, alias moves and fitted models.

A registry folder extends the tables of a data folder; every function reads both. Fitted models
are kept by the run that trained them, and a version names its run. The version is committed
last, so it never points to a model that is not there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import registry
from ..operators.model_rows import NODES, TERMS, additive_terms, tree_nodes, tree_odds
from ..operators.stored_model import load_terms, log_odds
from ..session import read_table
from .commit_log import append_log, read_log

SCHEMAS = {
    "training_runs": "run_id string, model_name string, status string, started_at timestamp, ended_at timestamp, "
                     "params map<string,string>, metrics map<string,double>, tags map<string,string>",
    "model_versions": "model_name string, version int, run_id string, registered_at timestamp, source_uri string, "
                      "estimator string, tags map<string,string>",
    "alias_moves": "move_id long, model_name string, alias string, version int, action string, moved_at timestamp, actor string",
}


def registry_table(spark: SparkSession, root: str, registry_dir: str | None, name: str) -> DataFrame:
    """A table of ``root`` together with what jobs have added to the registry folder."""
    stored = read_table(spark, root, name)
    if registry_dir is None:
        return stored
    return stored.unionByName(read_log(spark, f"{registry_dir}/{name}", SCHEMAS[name]))


def added_versions(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The versions that jobs have registered in the folder."""
    return read_log(spark, f"{registry_dir}/model_versions", SCHEMAS["model_versions"])


def production_alias(spark: SparkSession, root: str, registry_dir: str | None, model_name: str) -> Row | None:
    """The state of the model's production alias, with ``version`` and the ``move_id`` that set it."""
    moves = registry_table(spark, root, registry_dir, "alias_moves").where(F.col("model_name") == model_name)
    return registry.alias_state(moves, registry_table(spark, root, registry_dir, "model_versions")).where("alias = 'production'").first()


def production_version(spark: SparkSession, root: str, registry_dir: str | None, model_name: str) -> int | None:
    """The version that the model's production alias points to."""
    row = production_alias(spark, root, registry_dir, model_name)
    return row["version"] if row else None


def append_run(spark: SparkSession, registry_dir: str, run: dict) -> None:
    """Add a training run; a run id that is there already adds nothing."""
    rows = spark.createDataFrame([run], SCHEMAS["training_runs"])
    append_log(rows.withColumn("log_key", F.col("run_id")), f"{registry_dir}/training_runs")


def store_model(fitted: PipelineModel, artifact: str, train: DataFrame, registry_dir: str, run_id: str) -> None:
    """Keep the rows of a fitted pipeline, which was saved to ``artifact``, under its run."""
    key = F.lit(run_id).alias("log_key")
    append_log(tree_nodes(train.sparkSession, artifact, fitted).select("*", key), f"{registry_dir}/model_nodes")
    append_log(additive_terms(fitted, train).select("*", key), f"{registry_dir}/model_terms")


def register_version(spark: SparkSession, root: str, registry_dir: str, model_name: str, run_id: str, estimator: str,
                     source_uri: str, tags: dict[str, str] | None = None) -> int:
    """Give the run's model the next free version number of ``model_name`` and return it.

    A run that is registered already keeps its number. When another job takes the number first,
    the next one is tried.
    """
    while True:
        versions = registry_table(spark, root, registry_dir, "model_versions").where(F.col("model_name") == model_name)
        own, last = versions.agg(F.min(F.when(F.col("run_id") == run_id, F.col("version"))), F.max("version")).first()
        if own is not None:
            return own
        row = (model_name, (last or 0) + 1, run_id, dt.datetime.now(dt.timezone.utc), source_uri, estimator, tags or {})
        append_log(spark.createDataFrame([row], SCHEMAS["model_versions"]).withColumn(
            "log_key", F.concat_ws(":", "model_name", "version")), f"{registry_dir}/model_versions")


def move_production(spark: SparkSession, root: str, registry_dir: str, model_name: str, version: int, actor: str,
                    only_unset: bool = False) -> bool:
    """Point the production alias to ``version``, and ``previous`` to what it pointed to. With
    ``only_unset``, a model that has a production version keeps it. Says whether this call moved it."""
    state = production_alias(spark, root, registry_dir, model_name)
    current = state["version"] if state else None
    if current == version or only_unset and current is not None:
        return False
    now = dt.datetime.now(dt.timezone.utc)
    moves = [("production", version)] + [("previous", current)] * (current is not None)
    rows = spark.createDataFrame([(None, model_name, alias, v, "promote", now, actor) for alias, v in moves], SCHEMAS["alias_moves"])
    # both rows are one write, and of several jobs that saw the same last move, one goes next
    key = F.lit(f"{model_name} after {state['move_id'] if state else None}").alias("log_key")
    append_log(rows.withColumn("move_id", F.xxhash64("model_name", "alias", "version", "moved_at")).select("*", key), f"{registry_dir}/alias_moves")
    after = production_alias(spark, root, registry_dir, model_name)
    return after["version"] == version and after["moved_at"].timestamp() == now.timestamp()


def served_odds(spark: SparkSession, root: str, registry_dir: str | None, model_name: str, version: int) -> Column | None:
    """The log-odds of a version as a column over records with derived features; None when its
    model was not kept."""
    terms = load_terms(read_table(spark, root, "model_store"), model_name, version)
    if terms or registry_dir is None:
        return log_odds(terms) if terms else None
    row = registry_table(spark, root, registry_dir, "model_versions").where(
        (F.col("model_name") == model_name) & (F.col("version") == version)).first()
    if row is None:
        return None
    terms = read_log(spark, f"{registry_dir}/model_terms", TERMS, key=row["run_id"]).orderBy("term_id").collect()
    nodes = read_log(spark, f"{registry_dir}/model_nodes", NODES, key=row["run_id"]).collect()  # some thousand at most
    return log_odds(terms) + tree_odds(nodes) if terms or nodes else None
