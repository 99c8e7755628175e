"""Table perturbations and resampling, for stress-testing models and drift detectors.

Every random choice is a function of a seed and a row key (u(seed, key)), so results are
repeatable and independent of partitioning. Exact-count masks use the prefix-sum rank
of ``functions.select``; draws with replacement are equi-joins or bucketed range
lookups against prefix-summed weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round6, unit_hash
from ..functions.ordered import interval_lookup, running_totals
from ..functions.select import hash_key, take_first


def _exact_mask(df: DataFrame, fraction: float, seed, key: str = "line_id", flag: str = "_chosen") -> DataFrame:
    """Flag exactly floor(fraction * n) rows, chosen uniformly without replacement."""
    return take_first(df.withColumn("_h", hash_key(seed, F.col(key))), [], "_h", key,
                      F.floor(F.lit(float(fraction)) * F.col("_group_rows")), flag).drop("_h")


def shift_numeric(df: DataFrame, column: str, operation: str, amount: float, lo: float, hi: float,
                  fraction: float = 1.0, seed: int = 0, key: str = "line_id") -> DataFrame:
    """Add to or multiply a column, clip to [lo, hi], round half to even; on all or an exact share of rows."""
    x = F.col(column)
    if operation == "add":
        moved = x + F.lit(float(amount))
    elif operation == "multiply":
        moved = x * F.lit(float(amount))
    else:
        raise ValueError(f"operation must be 'add' or 'multiply', got {operation!r}")
    # greatest and least skip nulls, so a null must be kept apart from the bounds
    applied = F.when(x.isNotNull(), F.bround(F.least(F.greatest(moved, F.lit(float(lo))), F.lit(float(hi))), 0))
    if fraction >= 1:
        rows = df.withColumn("_chosen", F.lit(True))
    else:
        rows = _exact_mask(df, fraction, seed, key)
    return rows.select(key, x.alias("original"), F.when(F.col("_chosen"), applied).otherwise(x).alias("shifted"),
                       F.col("_chosen").alias("changed"))


def weighted_resample(df: DataFrame, weight: Column, n: int | None = None, seed: int = 0,
                      key: str = "line_id", keep: tuple[str, ...] = ("occupation", "workclass")) -> DataFrame:
    """n independent draws with replacement, each row drawn with probability weight / total.

    Rows own the interval [running weight before them, running weight with them); draw d
    lands at u(seed, d) * total. The lookup is an equi-join on a bucket of that axis.
    """
    weighed = df.select(key, *keep, weight.cast("double").alias("_w"))
    if not weighed.where(F.col("_w") < 0).isEmpty():
        raise ValueError("weights must not be negative")
    rows = weighed.where(F.col("_w") > 0)
    spark = df.sparkSession
    cum = running_totals(rows.withColumn("_all", F.lit(0)), ["_all"], key, ["_w"])
    stats = rows.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("k")).first()
    total, k = stats["total"], stats["k"]
    if not total:
        raise ValueError("weights must have a positive sum")
    if n is None:
        n = df.count()
    width = total / k  # a stretch holds one draw and two rows on average, whatever their number
    spans = cum.select(key, *keep, (F.col("_w_cum") - F.col("_w")).alias("lo"), F.col("_w_cum").alias("hi"),
                       F.lit(0).alias("_all"))
    draws = spark.range(n).select(F.col("id").alias("draw"),
                                  (unit_hash(seed, F.col("id")) * F.lit(total)).alias("_x"), F.lit(0).alias("_all"))
    hit = interval_lookup(draws, spans, ["_all"], "_x", "lo", "hi", width, hi_inclusive=False)
    return hit.select("draw", key, *keep)


def inject_missing(df: DataFrame, drop: str = "occupation", null_column: str = "hours_per_week",
                   fraction: float = 0.3, seed: int = 0, key: str = "line_id") -> DataFrame:
    """Drop one column and null an exact seeded share of another."""
    rows = _exact_mask(df.drop(drop), fraction, seed, key)
    cols = [F.when(F.col("_chosen"), F.lit(None).cast(dict(df.dtypes)[null_column])).otherwise(F.col(null_column))
            .alias(null_column) if c == null_column else F.col(c) for c in df.columns if c != drop]
    return rows.select(*cols)


RELABEL_MODEL = {"intercept": -4.0, "age": 0.02, "education_num": 0.01, "hours_per_week": 0.075,
                 "capital_gain": 0.00004}


def relabel(df: DataFrame, seed: int = 0, model: dict | None = None, key: str = "line_id",
            positive: str = ">50K", negative: str = "<=50K") -> DataFrame:
    """Redraw labels from a logistic function of chosen features; features are unchanged."""
    m = model or RELABEL_MODEL
    z = F.lit(m["intercept"])
    for c, w in m.items():
        if c != "intercept":
            z = z + F.lit(w) * F.col(c)
    p = 1 / (1 + F.exp(-z))
    new = F.when(p.isNotNull(), F.when(unit_hash(seed, F.col(key)) < p, 1).otherwise(0)).otherwise(F.col("label"))
    return df.select(key, round6(p).alias("p"), new.cast("int").alias("new_label")).withColumn(
        "income", F.when(F.col("new_label") == 1, positive).otherwise(negative))


def rebalance_classes(df: DataFrame, seed: int = 0, label: str = "label", key: str = "line_id") -> DataFrame:
    """Resample to n div 2 positives and the rest negatives, with replacement.

    Each class's rows are numbered by key with a distributed running count; draw d picks
    the row numbered floor(u(seed, d) * class size) of its class, an equi-join. Without a label
    column the input comes back unchanged.
    """
    spark = df.sparkSession
    if label not in df.columns:
        return df
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    numbered = running_totals(df.select(key, label).withColumn("_one", F.lit(1)), [label], key, ["_one"])
    numbered = numbered.select(key, label, (F.col("_one_cum") - 1).alias("_idx"))
    if len([c for c in counts if c is not None]) < 2:
        return numbered.select(F.col("_idx").cast("long").alias("draw"), key, label)
    n = sum(counts.values())
    half = n // 2
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    draws = spark.range(n).select(F.col("id").alias("draw"))
    draws = draws.select("draw", F.when(F.col("draw") < half, 1).otherwise(0).alias(label))
    size = F.when(F.col(label) == 1, F.lit(n_pos)).otherwise(F.lit(n_neg))
    draws = draws.withColumn("_idx", F.floor(unit_hash(seed, F.col("draw")) * size).cast("long"))
    return draws.join(numbered, [label, "_idx"]).select("draw", key, label)
