"""Fitted pipelines as table rows, so that a registered model scores without its artifact.

Boosted trees become one row for each node. A logistic model is a sum over single features, so
its terms are read off by scoring records that differ from a base record in one feature.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from .features import MODEL_CATEGORICAL, MODEL_NUMERIC, derive_features

TERMS = "term_id long, kind string, feature string, level string, threshold double, weight double"
# Records with feature <= threshold go left; for texts, those whose level is listed, or with
# ``listed`` false those whose level is not. Leaves have a weight and no feature.
NODES = ("tree int, node int, feature string, threshold double, levels array<string>, listed boolean, "
         "left int, right int, weight double")


def tree_nodes(spark: SparkSession, artifact: str, fitted: PipelineModel) -> DataFrame:
    """The nodes of a boosted pipeline that was saved to ``artifact``. Leaf weights add up to the
    log-odds of the positive class. A pipeline without trees has no nodes."""
    if not isinstance(fitted.stages[-1], GBTClassificationModel):
        return spark.createDataFrame([], NODES)
    stage = f"{artifact}/stages/*_{fitted.stages[-1].uid}"
    weights = spark.read.parquet(f"{stage}/treesMetadata").select(F.col("_1").alias("treeID"), F.col("_3").alias("share"))
    labels = F.array(*[F.array(*map(F.lit, known)) for known in fitted.stages[1].labelsArray])
    n, split = len(MODEL_NUMERIC), F.col("nodeData.split")
    known = F.get(labels, split["featureIndex"] - n)
    left = F.transform(split["leftCategoriesOrThreshold"], lambda c: c.cast("int"))
    unseen_left = F.array_contains(left, F.size(known))  # the index behind the last level stands for all others
    named = lambda positions: F.transform(positions, lambda i: F.get(known, i))
    right = F.array_except(F.sequence(F.lit(0), F.size(known) - 1), left)
    leaf, number = F.col("nodeData.leftChild") < 0, split["numCategories"] < 0
    names = F.array(*map(F.lit, MODEL_NUMERIC + MODEL_CATEGORICAL))
    return spark.read.parquet(f"{stage}/data").join(weights, "treeID").select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
        F.when(~leaf, F.get(names, split["featureIndex"])).alias("feature"),
        F.when(~leaf & number, F.get(split["leftCategoriesOrThreshold"], F.lit(0))).alias("threshold"),
        F.when(~leaf & ~number, F.when(unseen_left, named(right)).otherwise(named(left))).alias("levels"),
        F.when(~leaf & ~number, ~unseen_left).alias("listed"),
        F.when(~leaf, F.col("nodeData.leftChild")).alias("left"), F.when(~leaf, F.col("nodeData.rightChild")).alias("right"),
        F.when(leaf, 2 * F.col("share") * F.col("nodeData.prediction")).alias("weight"))


def additive_terms(fitted: PipelineModel, train: DataFrame) -> DataFrame:
    """The terms of a logistic pipeline: a constant, a weight for each number and one for each level
    that ``train`` holds. A boosted pipeline has none."""
    spark = train.sparkSession
    if isinstance(fitted.stages[-1], GBTClassificationModel):
        return spark.createDataFrame([], TERMS)
    base = {c: 0.0 for c in MODEL_NUMERIC} | {c: None for c in MODEL_CATEGORICAL}
    levels = derive_features(train).select(*MODEL_CATEGORICAL).unpivot([], MODEL_CATEGORICAL, "feature", "level").where(
        F.col("level").isNotNull()).distinct()
    one_changed = [F.when(F.col("feature") == c, F.lit(1.0)).otherwise(0.0).alias(c) for c in MODEL_NUMERIC]
    one_changed += [F.when(F.col("feature") == c, F.col("level")).alias(c) for c in MODEL_CATEGORICAL]
    numbers = spark.createDataFrame([("intercept", None), *[(c, None) for c in base if c in MODEL_NUMERIC]], "feature string, level string")
    probes = numbers.unionByName(levels).select("feature", "level", *one_changed)
    scored = PipelineModel(fitted.stages[1:]).transform(probes).select(
        "feature", "level", vector_to_array("rawPrediction")[1].alias("odds")).checkpoint()
    constant = scored.where("feature = 'intercept'").select(F.col("odds").alias("constant"))
    kind = F.when(F.col("feature") == "intercept", "constant").when(F.col("level").isNull(), "linear").otherwise("level")
    return scored.join(F.broadcast(constant)).select(
        F.xxhash64("feature", "level").alias("term_id"), kind.alias("kind"), "feature", "level", F.lit(None).cast("double").alias("threshold"),
        F.when(kind == "constant", F.col("odds")).otherwise(F.col("odds") - F.col("constant")).alias("weight"))


def _quoted(level: str) -> str:
    return "'" + level.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tree_odds(nodes: list[Row]):
    """Sum of all trees as one column over a record with its derived features."""
    trees: dict[int, dict[int, Row]] = {}
    for node in nodes:
        trees.setdefault(node.tree, {})[node.node] = node

    def branch(tree: dict[int, Row], at: int) -> str:
        node = tree[at]
        if node.feature is None:
            return f"{float(node.weight)!r}D"
        if node.feature not in MODEL_NUMERIC + MODEL_CATEGORICAL:
            raise ValueError(f"unknown feature: {node.feature!r}")
        if node.levels is None:
            test = f"{node.feature} <= {float(node.threshold)!r}D"
        else:
            test = f"coalesce({node.feature} IN ({', '.join(map(_quoted, node.levels))}), false)" if node.levels else "false"
            test = test if node.listed else f"NOT {test}"
        return f"CASE WHEN {test} THEN {branch(tree, node.left)} ELSE {branch(tree, node.right)} END"

    if not trees:
        return F.lit(0.0)
    return F.aggregate(F.array(*[F.expr(branch(trees[t], 0)) for t in sorted(trees)]), F.lit(0.0), lambda total, x: total + x)
