"""Exact classification metrics over scored, labelled rows, for any grouping.

Everything comes from one aggregate to (group, score) with positive and negative counts,
so ties are handled exactly and the result does not depend on row order. Ranked sums
(ROC-AUC, average precision) run over that compact table with bucketed running totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round6
from ..functions.ordered import join_null_safe, running_totals

EPS = 2.220446049250313e-16


def score_counts(df: DataFrame, group: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    """(group..., score, pos, neg) for non-null scores and labels."""
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*group, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _ranked(sc: DataFrame, group: list[str]) -> DataFrame:
    """Adds the negatives up to each score (``neg_cum``), and the positives and all rows from it on."""
    sc = sc.checkpoint()  # read several times, while its rows may come from joins of whole logs
    asc = running_totals(sc, group, "s", ["pos", "neg"])
    sizes = sc.groupBy(*group).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    from_here = F.col("_p") - F.col("pos_cum") + F.col("pos")
    return join_null_safe(asc, sizes, group).select(
        *sc.columns, "neg_cum", from_here.alias("pos_cum"), (from_here + F.col("_n") - F.col("neg_cum") + F.col("neg")).alias("all_cum"))


def evaluate_counts(sc: DataFrame, group: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """All metrics per group from a (group, s, pos, neg) table; ratios unrounded."""
    group = list(group)
    r = _ranked(sc, group)
    s, pos, neg = F.col("s"), F.col("pos"), F.col("neg")
    q = F.least(F.greatest(s, F.lit(EPS)), F.lit(1 - EPS))
    agg = r.groupBy(*group).agg(
        F.sum(pos).alias("P"), F.sum(neg).alias("N"),
        F.sum(pos * ((F.col("neg_cum") - neg) + neg / 2.0)).alias("auc_num"),
        F.sum(pos * (F.col("pos_cum") / F.col("all_cum"))).alias("ap_num"),
        F.sum(F.when(s >= threshold, pos).otherwise(0)).alias("tp"),
        F.sum(F.when(s >= threshold, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(s < threshold, pos).otherwise(0)).alias("fn"),
        F.sum(F.when(s < threshold, neg).otherwise(0)).alias("tn"),
        F.sum(pos * (1 - s) * (1 - s) + neg * s * s).alias("sq"),
        F.sum(pos * F.log(q) + neg * F.log(1 - q)).alias("ll"))
    P, N = F.col("P"), F.col("N")
    rows = P + N
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    both = (P > 0) & (N > 0)
    return agg.select(
        *group, rows.cast("long").alias("rows"), P.cast("long").alias("positives"),
        (P / rows).alias("positive_rate"),
        F.when(both, F.col("auc_num") / (P.cast("double") * N)).alias("roc_auc"),
        F.when(both, F.col("ap_num") / P).alias("pr_auc"),
        tn.cast("long").alias("tn"), fp.cast("long").alias("fp"), fn.cast("long").alias("fn"), tp.cast("long").alias("tp"),
        ratio(tp + tn, rows).alias("accuracy"), ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (F.col("sq") / rows).alias("brier"),
        F.when(both, -F.col("ll") / rows).alias("log_loss"))


RATIO_COLUMNS = ("positive_rate", "roc_auc", "pr_auc", "accuracy", "precision", "recall", "f1", "brier", "log_loss")


def evaluate(df: DataFrame, group: Sequence[str], score: str = "probability", label: str = "label",
             threshold: float = 0.5) -> DataFrame:
    """rows, positive_rate, ROC-AUC, PR-AUC, confusion counts and ratios, Brier, log loss."""
    m = evaluate_counts(score_counts(df, group, score, label), group, threshold)
    return m.select(*group, "rows", *[round6(F.col(c)).alias(c) if c in RATIO_COLUMNS else F.col(c)
                                      for c in m.columns if c not in group and c != "rows"])


def roc_auc(df: DataFrame, group: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    return evaluate(df, group, score, label).select(*group, "rows", "positives", "roc_auc")


def average_precision(df: DataFrame, group: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    return evaluate(df, group, score, label).select(*group, "rows", "positives", "pr_auc")


def confusion_metrics(df: DataFrame, group: Sequence[str], threshold: float = 0.5, score: str = "probability",
                      label: str = "label") -> DataFrame:
    return evaluate(df, group, score, label, threshold).select(
        *group, "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1")


def calibration_losses(df: DataFrame, group: Sequence[str], score: str = "probability", label: str = "label") -> DataFrame:
    return evaluate(df, group, score, label).select(*group, "rows", "brier", "log_loss")


def performance_by_window(df: DataFrame, group: Sequence[str], window: str, features: Sequence[str],
                          score: str = "probability", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """Quality per (group, window) and the ROC-AUC change from the group's first scorable window.

    A window holding any row with a null (or NaN) feature is unscorable.
    """
    group = list(group)
    keys = group + [window]
    dtypes = dict(df.dtypes)
    null_any = F.lit(False)
    for f in features:
        c = F.col(f)
        null_any = null_any | c.isNull() | (F.isnan(c) if dtypes[f] in ("double", "float") else F.lit(False))
    # one pass over the rows gives both the score counts and the windows with nulls
    counts = df.groupBy(*keys, F.when(F.col(label).isNotNull(), F.col(score)).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.bool_or(null_any).alias("has_null")).checkpoint()
    flags = counts.groupBy(*keys).agg(F.bool_or("has_null").alias("has_null"))
    m = evaluate_counts(counts.where(F.col("s").isNotNull()).drop("has_null"), keys, threshold)
    j = m.join(flags, keys)
    scorable = ~F.col("has_null")
    j = j.select(*keys, "rows", round6(F.col("positive_rate")).alias("positive_rate"), scorable.alias("scorable"),
                 F.when(scorable, round6(F.col("roc_auc"))).alias("roc_auc"),
                 F.when(scorable, round6(F.col("accuracy"))).alias("accuracy"))
    base = j.where(F.col("roc_auc").isNotNull()).groupBy(*group).agg(
        F.min_by(F.struct(F.col(window).alias("w"), F.col("roc_auc").alias("a")), F.col(window)).alias("b"))
    out = j.join(base, group, "left")
    return out.select(*keys, "rows", "positive_rate", "scorable", "roc_auc", "accuracy",
                      F.col("b.w").alias("baseline_week"),
                      F.when(F.col("roc_auc").isNotNull() & F.col("b.a").isNotNull(),
                             round6(F.col("roc_auc") - F.col("b.a"))).alias("delta"))
