"""Validation of tables against the feature contract.

Each check is one grouped aggregate (by source, file or window) so a table is scanned
once per check family rather than once per column. Findings carry a check id and a
severity; a table is fit for training when no finding is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..contract import CENSUS, ColumnRules, NEGATIVE_LABEL, POSITIVE_LABEL, RAW_COLUMNS, TARGET
from ..functions.columns import DECIMAL_PATTERN, round6
from .metrics import evaluate_counts

DUPLICATE_WARN = 0.25
PREVALENCE_RANGE = (0.05, 0.60)
LEAKAGE_STRENGTH = 0.99
MAX_LISTED = 20


def _first_sorted(df: DataFrame, keys: list[str], value: str, n: int = MAX_LISTED) -> DataFrame:
    """(keys..., count of distinct values, first n distinct values by code point).

    UTF-8 byte order equals code point order. The top-n is a filtered row_number, which
    Spark limits per partition before the shuffle.
    """
    d = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    ranked = d.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(value)))
    top = ranked.where(F.col("_r") <= n).groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_r", value))).alias("_l"))
    cnt = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"))
    return cnt.join(top, keys).select(*keys, "n_distinct", F.transform("_l", lambda s: s[value]).alias("first"))


def check_types(raw: DataFrame, keys: Sequence[str] = ("source",), contract: ColumnRules = CENSUS) -> DataFrame:
    """Raw numeric text that is not a finite decimal number, per group and feature."""
    keys = list(keys)
    aggs = [F.count_if(F.col(f).isNotNull() & ~F.regexp_replace(F.col(f), r"^\s+|\s+$", "").rlike(DECIMAL_PATTERN)).alias(f)
            for f in contract.numeric]
    wide = raw.groupBy(*keys).agg(*aggs)
    return wide.unpivot(keys, contract.numeric, "feature", "n_uncoercible").where(F.col("n_uncoercible") > 0).select(
        *keys, "feature", F.lit("types.numeric").alias("check"), F.lit("error").alias("severity"),
        F.col("n_uncoercible").cast("long"))


def check_nulls(clean: DataFrame, keys: Sequence[str] = ("source",), contract: ColumnRules = CENSUS) -> DataFrame:
    keys = list(keys)
    dtypes = dict(clean.dtypes)

    def isnull(f):
        c = F.col(f)
        return c.isNull() | F.isnan(c) if dtypes[f] in ("double", "float") else c.isNull()

    wide = clean.groupBy(*keys).agg(*[F.count_if(isnull(f)).alias(f) for f in contract.names])
    return wide.unpivot(keys, contract.names, "feature", "n_null").where(F.col("n_null") > 0).select(
        *keys, "feature", F.lit("missing.nulls").alias("check"), F.lit("error").alias("severity"),
        F.col("n_null").cast("long"))


def check_ranges(clean: DataFrame, keys: Sequence[str] = ("source",), contract: ColumnRules = CENSUS) -> DataFrame:
    keys = list(keys)
    aggs, entries = [], []
    for name in contract.numeric:
        lo, hi = contract.bounds[name]
        c = F.when(~F.isnan(name), F.col(name))
        for side, bound, broken, worst in (("below_minimum", lo, c < lo, F.min), ("above_maximum", hi, c > hi, F.max)):
            n, value = f"{name}__{side}_n", f"{name}__{side}_v"
            aggs += [F.count_if(broken).alias(n), worst(F.when(broken, c)).alias(value)]
            entries.append(F.struct(F.lit(name).alias("feature"), F.lit(f"range.{side}").alias("check"),
                                    F.lit(float(bound)).alias("bound"), F.col(value).alias("observed"), F.col(n).alias("n")))
    wide = clean.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, F.explode(F.array(*entries)).alias("x")).where(F.col("x.n") > 0).select(
        *keys, "x.feature", "x.check", "x.bound", "x.observed", F.col("x.n").cast("long").alias("n_violations"))


def unknown_levels(clean: DataFrame, keys: Sequence[str], contract: ColumnRules = CENSUS) -> DataFrame:
    """(keys..., feature, value) for each non-null categorical value outside the contract."""
    keys = list(keys)
    long = clean.select(*keys, *contract.categorical).unpivot(keys, contract.categorical, "feature", "value")
    allowed = F.create_map(*[x for f in contract.categorical
                             for x in (F.lit(f), F.array(*[F.lit(v) for v in contract.levels[f]]))])
    return long.where(F.col("value").isNotNull() & ~F.array_contains(allowed[F.col("feature")], F.col("value")))


def check_levels(clean: DataFrame, keys: Sequence[str] = ("source",), contract: ColumnRules = CENSUS) -> DataFrame:
    keys = list(keys)
    unk = unknown_levels(clean, keys, contract)
    listed = _first_sorted(unk, keys + ["feature"], "value")
    return listed.select(*keys, "feature", F.lit("categories.unknown_level").alias("check"),
                         F.col("n_distinct").cast("long").alias("n_unknown"), F.col("first").alias("unknown"))


def check_duplicates(clean: DataFrame, keys: Sequence[str] = ("source",), contract: ColumnRules = CENSUS) -> DataFrame:
    """Rows minus distinct records (12 features and the target; nulls equal), per group."""
    keys = list(keys)
    cols = contract.names + [TARGET]
    per = clean.groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("k"))
    agg = per.groupBy(*keys).agg(F.sum("k").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    rate = (F.col("rows") - F.col("distinct")) / F.col("rows")
    return agg.select(*keys, F.col("rows").cast("long"), (F.col("rows") - F.col("distinct")).cast("long").alias(
        "n_duplicates"), round6(rate).alias("rate"), (rate > DUPLICATE_WARN).alias("warn"))


def check_target(raw: DataFrame, keys: Sequence[str] = ("source",), contract: ColumnRules = CENSUS) -> DataFrame:
    """Nulls, unknown classes, single class and prevalence of the target, per group."""
    keys = list(keys)
    t = F.regexp_replace(F.regexp_replace(F.col(TARGET), r"^\s+|\s+$", ""), r"\.+$", "")
    x = raw.select(*keys, t.alias("t"))
    agg = x.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("t").isNull()).alias("n_null"),
        F.count_if(F.col("t") == POSITIVE_LABEL).alias("pos"),
        F.count_if(F.col("t") == NEGATIVE_LABEL).alias("neg"))
    unk = _first_sorted(x.where(~F.col("t").isin(POSITIVE_LABEL, NEGATIVE_LABEL)), keys, "t")
    j = agg.join(unk, keys, "left")
    single = ~((F.col("pos") > 0) & (F.col("neg") > 0))
    rate = F.when(~single, round6(F.col("pos") / F.col("rows")))
    lo, hi = PREVALENCE_RANGE
    return j.select(*keys, F.col("rows").cast("long"), F.col("n_null").cast("long"),
                    F.coalesce("first", F.array().cast("array<string>")).alias("unknown"),
                    single.alias("single_class"), rate.alias("positive_rate"),
                    F.coalesce((rate < lo) | (rate > hi), F.lit(False)).alias("prevalence_warn"))


def leakage_auc(clean: DataFrame, contract: ColumnRules = CENSUS, label: str = "label") -> DataFrame:
    """Single-feature ROC-AUC against the label; near-perfect predictors flag leakage.

    Numerics score themselves; categoricals score by their level's positive rate. A
    feature with any null or a single distinct score is skipped, as are all features
    when the label has one class.
    """
    num = clean.select(label, *[F.col(f).cast("double").alias(f) for f in contract.numeric]).unpivot(
        [label], contract.numeric, "feature", "score")
    cat_long = clean.select(label, *contract.categorical).unpivot([label], contract.categorical, "feature", "level")
    rates = cat_long.groupBy("feature", "level").agg(F.avg(F.col(label).cast("double")).alias("score"))
    cat = cat_long.join(rates, ["feature", "level"], "left").select(label, "feature", "score")
    long = num.unionByName(cat).withColumn("score", F.when(~F.isnan("score"), F.col("score")))
    usable = long.groupBy("feature").agg(F.count_if(F.col("score").isNull()).alias("nulls"),
                                         F.count_distinct("score").alias("distinct")).where(
        (F.col("nulls") == 0) & (F.col("distinct") > 1)).select("feature")
    sc = long.join(F.broadcast(usable), "feature").groupBy("feature", F.col("score").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    m = evaluate_counts(sc, ["feature"]).where(F.col("roc_auc").isNotNull())
    strength = F.greatest(F.col("roc_auc"), 1 - F.col("roc_auc"))
    return m.select("feature", F.col("roc_auc").alias("auc"), round6(strength).alias("strength"),
                    (strength >= LEAKAGE_STRENGTH).alias("leak"))


def check_structure(raw: DataFrame, lines: DataFrame, contract: ColumnRules = CENSUS) -> DataFrame:
    """Per landing file: empty, contract columns no record fills, short and long records."""
    n_raw = len(RAW_COLUMNS)
    per = raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.max("n_fields").alias("widest"),
        F.count_if(F.col("n_fields") < n_raw).alias("n_short"), F.count_if(F.col("n_fields") > n_raw).alias("n_long"))
    files = lines.select("file_name").distinct().join(per, "file_name", "left")
    wanted = contract.names + [TARGET]
    pos = [RAW_COLUMNS.index(c) for c in wanted]
    widest = F.coalesce(F.col("widest"), F.lit(0))
    missing = F.filter(F.array(*[F.when(widest <= p, F.lit(c)) for c, p in zip(wanted, pos)]), lambda x: x.isNotNull())
    empty = F.coalesce(F.col("records"), F.lit(0)) == 0
    return files.select("file_name", empty.alias("empty"), missing.alias("missing"),
                        F.coalesce("n_short", F.lit(0)).cast("long").alias("n_short"),
                        F.coalesce("n_long", F.lit(0)).cast("long").alias("n_long")).withColumn(
        "ok", ~F.col("empty") & (F.size("missing") == 0))


FINDING_SCHEMA = "check string, severity string, feature string, count bigint, value double, levels array<string>"


def validate_training_data(clean: DataFrame, contract: ColumnRules = CENSUS) -> DataFrame:
    """Every finding on a clean training table, with severity and an overall ok flag.

    Leakage is only scored when no error was found, which needs the error count first;
    that single number is the only value brought back to the driver.
    """
    spark = clean.sparkSession
    one = clean.withColumn("_g", F.lit(1))
    rows = clean.count()
    if rows == 0:
        return spark.createDataFrame([("data.empty", "error", None, 0, None, None, False)],
                                     FINDING_SCHEMA + ", ok boolean")
    na = F.lit(None)
    nulls = check_nulls(one, ["_g"], contract).select(
        "check", "severity", "feature", F.col("n_null").alias("count"), na.cast("double").alias("value"),
        na.cast("array<string>").alias("levels"))
    ranges = check_ranges(one, ["_g"], contract).select(
        "check", F.lit("error").alias("severity"), "feature", F.col("n_violations").alias("count"),
        F.col("observed").alias("value"), na.cast("array<string>").alias("levels"))
    levels = check_levels(one, ["_g"], contract).select(
        "check", F.lit("error").alias("severity"), "feature", F.col("n_unknown").alias("count"),
        na.cast("double").alias("value"), F.col("unknown").alias("levels"))
    dup = check_duplicates(one, ["_g"], contract).where("warn").select(
        F.lit("duplicates.rate").alias("check"), F.lit("warning").alias("severity"), na.cast("string").alias("feature"),
        F.col("n_duplicates").alias("count"), F.col("rate").alias("value"), na.cast("array<string>").alias("levels"))
    tgt = check_target(one, ["_g"], contract)
    t_rows = tgt.select(F.explode(F.array(
        F.when(F.col("n_null") > 0, F.struct(F.lit("target.nulls").alias("check"), F.lit("error").alias("severity"),
                                            F.col("n_null").alias("count"), na.cast("double").alias("value"),
                                            na.cast("array<string>").alias("levels"))),
        F.when(F.size("unknown") > 0, F.struct(F.lit("target.unknown_class").alias("check"), F.lit("error").alias("severity"),
                                              F.size("unknown").cast("long").alias("count"), na.cast("double").alias("value"),
                                              F.col("unknown").alias("levels"))),
        F.when(F.col("single_class"), F.struct(F.lit("target.single_class").alias("check"), F.lit("error").alias("severity"),
                                               na.cast("long").alias("count"), na.cast("double").alias("value"),
                                               na.cast("array<string>").alias("levels"))),
        F.when(F.col("prevalence_warn"), F.struct(F.lit("target.prevalence").alias("check"), F.lit("warning").alias("severity"),
                                                  na.cast("long").alias("count"), F.col("positive_rate").alias("value"),
                                                  na.cast("array<string>").alias("levels"))))).alias("x")).where(
        F.col("x").isNotNull()).select("x.check", "x.severity", na.cast("string").alias("feature"), "x.count", "x.value",
                                       "x.levels")
    findings = nulls.unionByName(ranges).unionByName(levels).unionByName(dup).unionByName(t_rows)
    errors = findings.where(F.col("severity") == "error").count()
    if errors == 0:
        leak = leakage_auc(clean, contract).where("leak").select(
            F.lit("leakage.univariate_auc").alias("check"), F.lit("error").alias("severity"), "feature",
            na.cast("long").alias("count"), F.col("strength").alias("value"), na.cast("array<string>").alias("levels"))
        findings = findings.unionByName(leak)
        errors = leak.count()
    if findings.limit(1).count() == 0:
        return spark.createDataFrame([("none", "info", None, None, None, None, True)], FINDING_SCHEMA + ", ok boolean")
    return findings.withColumn("ok", F.lit(errors == 0))
