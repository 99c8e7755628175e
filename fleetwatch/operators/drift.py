"""Input and output drift of monitored traffic against a training baseline.

Every statistic here is a function of value-count tables: raw rows are scanned once and
aggregated map-side to (window, feature, value, count). Windows are any key columns
(model and day, a scenario, a trial); the baseline may be global or keyed by some of
those columns (a per-model score baseline).

Exactness without all-pairs joins:

* PSI bins come from a per-feature profile of at most 201 bins, broadcast.
* KS and Wasserstein use one grid per feature holding every value seen in the baseline or
  in any window, with running baseline totals; each window joins it on (feature, value).
  The KS maximum is found at window values only (the baseline ECDF is monotone between
  them), and Wasserstein integrates |F - G| gap by gap, locating a sign change by a
  rank lookup into the baseline.
* Categorical PSI and chi-square treat baseline-only levels through per-feature sums
  and a threshold lookup, so a window never fans out over the baseline's levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..contract import CENSUS, ColumnRules
from ..functions.columns import nan_to_null, pos_inf, psi_term, round6, severity
from ..functions.ordered import even_slot, last_start, running_totals
from ..functions.pvalues import chi2_pvalue, ks_pvalue
from ..session import store

PSI_WARN = 0.1
PSI_ALERT = 0.25
KS_ALPHA = 0.01
CHI2_ALPHA = 0.01
N_BINS = 10
KEEP_SHARE_INVERSE = 200  # a discrete value keeps its own bin at a share of at least 1/200
MIN_EXPECTED = 5


# ---------------------------------------------------------------------------
# value counts


def numeric_value_counts(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys..., feature, value, count) over non-null, non-NaN numeric values."""
    keys = list(keys)
    long = df.select(*keys, *[nan_to_null(F.col(f).cast("double")).alias(f) for f in features]).unpivot(
        keys, list(features), "feature", "value")
    return long.where(F.col("value").isNotNull()).groupBy(*keys, "feature", "value").agg(
        F.count(F.lit(1)).alias("count"))


def level_counts(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys..., feature, level, count) over non-null categorical values."""
    keys = list(keys)
    long = df.select(*keys, *[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        keys, list(features), "feature", "level")
    return long.where(F.col("level").isNotNull()).groupBy(*keys, "feature", "level").agg(
        F.count(F.lit(1)).alias("count"))


def count_table(df: DataFrame, keys: Sequence[str], contract: ColumnRules = CENSUS, scores: Sequence[str] = ()) -> DataFrame:
    """(keys..., feature, value, level, count): how often each feature has each number or level, with
    one row for its nulls. One pass over ``df``; all drift statistics start from this table. The
    numbers in the columns ``scores`` are counted along with the features."""
    keys = list(keys)
    cells = [F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f).cast("double")).alias("value"), F.lit(None).cast("string").alias("level"))
             for f in [*contract.numeric, *scores]]
    cells += [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("value"), F.col(f).cast("string").alias("level"))
              for f in contract.categorical]
    return df.select(*keys, F.explode(F.array(*cells)).alias("_c")).groupBy(
        *keys, F.col("_c.feature").alias("feature"), F.col("_c.value").alias("value"), F.col("_c.level").alias("level")).agg(
        F.count(F.lit(1)).alias("count"))


def counted_rows(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., rows) behind a count table: every row is in the counts of each feature once."""
    per = counts.groupBy(*keys, "feature").agg(F.sum("count").alias("rows"))
    return per.groupBy(*keys).agg(F.max("rows").alias("rows"))


class Baseline(NamedTuple):
    """What training data looked like: its count table and the profile of its numbers."""

    counts: DataFrame
    profile: DataFrame


def prepare_baseline(base: DataFrame, contract: ColumnRules = CENSUS) -> Baseline:
    counts = count_table(base, [], contract).checkpoint()
    return Baseline(counts, numeric_profile(_numbers(counts), ["feature"]).checkpoint())


def _numbers(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("value").isNotNull()).drop("level")


def _levels(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("level").isNotNull()).drop("value")


def window_features(cur: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Every (window, feature) pair of windows with rows, with the window's row count."""
    return cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).select(
        *keys, "rows", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


# ---------------------------------------------------------------------------
# baseline profile


def numeric_profile(base_vc: DataFrame, group: Sequence[str], n_bins: int = N_BINS) -> DataFrame:
    """Per group (feature, plus any baseline key): n, mean, min, max, quantile edges,
    the discrete flag, kept values, and baseline counts per PSI bin.

    Quantile i sits at 0-based position h = (n - 1) * i / n_bins of the sorted values and
    interpolates linearly; the position is found in integer arithmetic so that tied
    values never move across an edge.
    """
    group = list(group)
    stats = base_vc.groupBy(*group).agg(
        F.sum("count").alias("n"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    ranked = running_totals(base_vc, group, "value", ["count"])
    first_rank = F.col("count_cum") - F.col("count")
    spans = ranked.join(stats.select(*group, "n"), group).select(
        *group, "value", first_rank.alias("lo"), even_slot(first_rank, F.col("n")).alias("slot")).checkpoint()
    pos = stats.select(*group, "n", F.explode(F.sequence(F.lit(0), F.lit(n_bins))).alias("i")).select(
        *group, "n", "i",
        F.floor((F.col("n") - 1) * F.col("i") / n_bins).alias("p0"),
        (((F.col("n") - 1) * F.col("i")) % n_bins).alias("frac_num"))
    points = pos.select(*group, "n", "i", "frac_num", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("p0").alias("r")),
        F.struct(F.lit(1).alias("side"), F.least(F.col("p0") + 1, F.col("n") - 1).alias("r")))).alias("pt")).select(
        *group, "i", "frac_num", F.col("pt.side").alias("side"), F.col("pt.r").alias("r"),
        even_slot(F.col("pt.r"), F.col("n")).alias("slot"))
    found = last_start(points, spans, group, "r", "lo", "slot")
    edges_long = found.groupBy(*group, "i").agg(
        F.max(F.when(F.col("side") == 0, F.col("value"))).alias("x0"),
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("x1"),
        F.first("frac_num").alias("frac_num"))
    t = F.col("frac_num") / n_bins
    edges = edges_long.select(*group, "i", (F.col("x0") + (F.col("x1") - F.col("x0")) * t).alias("edge")).groupBy(
        *group).agg(F.sort_array(F.collect_list(F.struct("i", "edge"))).alias("e")).select(
        *group, F.transform("e", lambda s: s["edge"]).alias("edges"))
    kept = base_vc.join(stats.select(*group, "n"), group).where(
        F.col("count") * KEEP_SHARE_INVERSE >= F.col("n")).groupBy(*group).agg(
        F.array_sort(F.collect_list("value")).alias("kept_any"))
    prof = stats.join(edges, group, "left").join(kept, group, "left").select(
        *group, "n", "mean", "vmin", "vmax", "edges",
        (F.size(F.array_distinct("edges")) < n_bins + 1).alias("discrete"),
        F.coalesce("kept_any", F.array().cast("array<double>")).alias("kept_any"))
    prof = prof.select(
        *group, "n", "mean", "vmin", "vmax", "edges", "discrete",
        F.when(F.col("discrete"), F.col("kept_any")).otherwise(F.array().cast("array<double>")).alias("kept"),
        F.slice(F.array_sort(F.array_distinct("edges")), 2,
                F.greatest(F.size(F.array_distinct("edges")) - 2, F.lit(0))).alias("inner"))
    # Baseline counts per PSI bin: bins by inner edges, or kept values plus 'other'.
    binned = _assign_bins(base_vc.join(prof.select(*group, "discrete", "inner", "kept"), group))
    ref = binned.groupBy(*group, "bin").agg(F.sum("count").alias("c"))
    ref = ref.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("ref_map"))
    nb = F.when(F.col("discrete"), F.size("kept") + 1).otherwise(F.size("inner") + 1)
    return prof.join(ref, group, "left").select(
        *group, "n", "mean", "vmin", "vmax", "edges", "discrete", "kept", "inner", nb.alias("n_bins"),
        F.transform(F.sequence(F.lit(0), nb - 1), lambda b: F.coalesce(F.col("ref_map")[b], F.lit(0)).cast("long"))
        .alias("ref_bins"))


def _assign_bins(df: DataFrame) -> DataFrame:
    """Bin of each value row: count of inner edges <= value, or kept position / 'other'."""
    pos = F.array_position("kept", F.col("value"))
    return df.withColumn("bin", F.when(
        F.col("discrete"), F.when(pos > 0, pos - 1).otherwise(F.size("kept"))).otherwise(
        F.size(F.filter("inner", lambda e: e <= F.col("value")))).cast("int"))


def baseline_profile(base: DataFrame, numeric: Sequence[str] | None = None) -> DataFrame:
    """Decile edges of each numeric baseline feature and whether ties make it discrete."""
    numeric = list(numeric or CENSUS.numeric)
    vc = numeric_value_counts(base, [], numeric)
    return numeric_profile(vc, ["feature"]).select(
        "feature", F.col("n").cast("long"), "edges", "discrete", "kept")


# ---------------------------------------------------------------------------
# numeric statistics


def _psi_numeric(wvc: DataFrame, prof: DataFrame, frame: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    binned = _assign_bins(wvc.join(F.broadcast(prof.select(*group, "discrete", "inner", "kept")), group))
    cur = binned.groupBy(*keys, "feature", "bin").agg(F.sum("count").alias("c")).groupBy(*keys, "feature").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("cur_map"),
        F.sum("c").alias("m"))
    j = frame.join(cur, [*keys, "feature"], "left").join(
        F.broadcast(prof.select(*group, "n", "n_bins", "ref_bins")), group, "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    total = F.aggregate(
        F.sequence(F.lit(0), F.col("n_bins") - 1), F.lit(0.0),
        lambda acc, b: acc + psi_term(F.coalesce(F.col("cur_map")[b], F.lit(0)) / F.greatest(m, F.lit(1)),
                                      F.col("ref_bins")[b] / F.greatest(n, F.lit(1))))
    psi = F.when((m == 0) | (n == 0), pos_inf()).otherwise(total)
    return j.select(*keys, "feature", psi.alias("psi_raw"), F.col("n_bins").cast("int").alias("n_bins"),
                    n.cast("long").alias("reference_n"), m.cast("long").alias("current_n"))


def _grid(base_vc: DataFrame, wvc: DataFrame, group: list[str]) -> DataFrame:
    """Every value seen per group, with running baseline count and value-sum totals."""
    values = wvc.select(*group, "value").union(base_vc.select(*group, "value")).distinct()
    grid = values.join(base_vc.select(*group, "value", F.col("count").alias("bcount")), [*group, "value"], "left")
    grid = grid.select(*group, "value", F.coalesce("bcount", F.lit(0)).alias("bcount")).withColumn(
        "bsum", F.col("value") * F.col("bcount"))
    return running_totals(grid, group, "value", ["bcount", "bsum"])


def _ks_wasserstein(wvc: DataFrame, base_vc: DataFrame, prof: DataFrame, frame: DataFrame,
                    keys: list[str], group: list[str]) -> DataFrame:
    grid = store(_grid(base_vc, wvc, group))
    p = F.broadcast(prof.select(*group, "n", "mean", "vmax"))
    w = Window.partitionBy(*keys, "feature").orderBy("value")
    rows = wvc.join(grid, [*group, "value"]).join(p, group).select(
        *keys, "feature", "value", "count", "n", "mean", "vmax",
        F.col("bcount_cum").alias("b_le"), (F.col("bcount_cum") - F.col("bcount")).alias("b_lt"),
        ((F.col("value") * F.col("bcount_cum") - F.col("bsum_cum")) / F.col("n")).alias("I"))
    rows = rows.select(
        "*",
        F.sum("count").over(w).alias("cum"),
        F.sum("count").over(Window.partitionBy(*keys, "feature")).alias("m"),
        F.lead("value").over(w).alias("v_next"),
        F.lead("b_lt").over(w).alias("b_lt_next"),
        F.lead("I").over(w).alias("I_next"),
        (F.row_number().over(w) == 1).alias("is_first"),
    )
    # products of two counts pass 64 bits at some billion rows
    n, m, cum = (F.col(c).cast("decimal(19,0)") for c in ("n", "m", "cum"))
    prev = cum - F.col("count")
    ks_num = F.greatest(F.abs(F.col("b_le") * m - cum * n), F.abs(F.col("b_lt") * m - prev * n)).cast("double")
    crossing = F.col("v_next").isNotNull() & (F.col("b_le") * m < cum * n) & (cum * n < F.col("b_lt_next") * m)
    rows = rows.withColumn("ks_num", ks_num).withColumn("crossing", crossing).withColumn(
        "r", F.when(crossing, F.expr("CAST(cum AS DECIMAL(19,0)) * n div m"))).drop("b_le", "b_lt", "b_lt_next")
    rows = store(rows)  # read for the sums and for the sign changes
    n, m, cum = F.col("n"), F.col("m"), F.col("cum")
    # Sign change inside a gap: the first baseline value whose running count exceeds G * n.
    first_rank = F.col("bcount_cum") - F.col("bcount")
    starts = grid.where(F.col("bcount") > 0).join(p.select(*group, "n"), group).select(
        *group, F.col("value").alias("c"), first_rank.alias("lo"), F.col("bcount_cum").alias("c_le"), F.col("bsum_cum").alias("c_sum"),
        even_slot(first_rank, n).alias("slot"))
    points = rows.where("crossing").select(*keys, *[g for g in group if g not in keys], "value", "v_next", "I", "I_next", "cum", "n", "m",
                                           "r", even_slot(F.col("r"), n).alias("slot"))
    hits = last_start(points, starts, group, "r", "lo", "slot")
    g = cum / m
    gap = F.col("v_next") - F.col("value")
    dI = F.col("I_next") - F.col("I")
    Ic = (F.col("c") * F.col("c_le") - F.col("c_sum")) / n
    cross_term = (g * (F.col("c") - F.col("value")) - (Ic - F.col("I"))
                  + (F.col("I_next") - Ic) - g * (F.col("v_next") - F.col("c")))
    gap_term = F.when(F.col("v_next").isNull(),
                      F.when(F.col("vmax") > F.col("value"), F.col("mean") - F.col("value") + F.col("I")).otherwise(0.0)
                      ).when(F.col("crossing"), 0.0).otherwise(F.abs(dI - g * gap))
    head = F.when(F.col("is_first"), F.col("I")).otherwise(0.0)
    agg = rows.groupBy(*keys, "feature").agg(
        F.max("ks_num").alias("ks_num"), F.first("n").alias("n"), F.first("m").alias("m"),
        F.sum(gap_term + head).alias("w1_even"),
        F.sum(F.col("value") * F.col("count")).alias("vsum"))
    crossed = hits.groupBy(*keys, "feature").agg(F.sum(cross_term).alias("w1_crossed"))
    agg = agg.join(crossed, [*keys, "feature"], "left").withColumn("w1", F.col("w1_even") + F.coalesce("w1_crossed", F.lit(0.0)))
    j = frame.join(agg, [*keys, "feature"], "left").join(
        F.broadcast(prof.select(*group, F.col("n").alias("n_ref"), F.col("mean").alias("mean_ref"))), group, "left")
    m_ = F.coalesce(F.col("m"), F.lit(0))
    n_ = F.coalesce(F.col("n_ref"), F.lit(0))
    ok = (m_ > 0) & (n_ > 0)
    d = F.when(ok, F.col("ks_num") / (F.col("n").cast("double") * F.col("m")))
    return j.select(
        *keys, "feature",
        d.alias("ks_raw"),
        F.when(ok, F.col("w1")).alias("w1_raw"),
        F.col("mean_ref").alias("reference_mean_raw"),
        F.when(m_ > 0, F.col("vsum") / m_).alias("current_mean_raw"),
        n_.cast("long").alias("n_ks"), m_.cast("long").alias("m_ks"))


def numeric_statistics(cur: DataFrame, base: DataFrame, keys: Sequence[str], numeric: Sequence[str],
                       base_keys: Sequence[str] = ()) -> DataFrame:
    """All numeric drift statistics per window and feature, unrounded (``*_raw``)."""
    keys, base_keys = list(keys), list(base_keys)
    # Value counts and the profile are small and feed several branches: materialise them
    # once in the checkpoint folder instead of recomputing them from raw rows per branch.
    wvc = numeric_value_counts(cur, keys, numeric).checkpoint()
    base_vc = numeric_value_counts(base, base_keys, numeric).checkpoint()
    prof = numeric_profile(base_vc, base_keys + ["feature"]).checkpoint()
    return _numeric_from_counts(wvc, base_vc, prof, window_features(cur, keys, numeric), keys, base_keys + ["feature"])


def _numeric_from_counts(wvc: DataFrame, base_vc: DataFrame, prof: DataFrame, frame: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    psi = _psi_numeric(wvc, prof, frame, keys, group)
    ksw = _ks_wasserstein(wvc, base_vc, prof, frame, keys, group)
    kinds = F.broadcast(prof.select(*group, F.when(F.col("discrete"), "discrete").otherwise("quantile").alias("kind")))
    # few bytes but much arithmetic: without a fixed number of parts, all p-values fall to one or two tasks
    parts = int(wvc.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = psi.join(ksw, [*keys, "feature"]).join(kinds, group, "left").repartition(parts, *keys, "feature")
    return out.withColumn("p_raw", ks_pvalue(F.col("ks_raw"), F.col("reference_n"), F.col("current_n")))


def numeric_drift_from(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The numeric drift verdict table from ``numeric_statistics``."""
    keys = list(keys)
    empty = (F.col("reference_n") == 0) | (F.col("current_n") == 0)
    psi = F.col("psi_raw")
    drifted = F.when(empty, True).otherwise((psi >= PSI_ALERT) & F.coalesce(F.col("p_raw") < KS_ALPHA, F.lit(False)))
    return stats.select(
        *keys, "feature", F.coalesce(F.col("kind"), F.lit("quantile")).alias("kind"),
        F.when(empty, pos_inf()).otherwise(round6(psi)).alias("psi"),
        F.when(~empty, round6(F.col("ks_raw"))).alias("statistic"),
        F.when(~empty, F.col("p_raw")).alias("p_value"),
        F.when(~empty, round6(F.col("w1_raw"))).alias("wasserstein"),
        round6(F.col("reference_mean_raw")).alias("reference_mean"),
        round6(F.col("current_mean_raw")).alias("current_mean"),
        "reference_n", "current_n",
        F.when(empty, F.lit("alert")).otherwise(severity(psi, PSI_WARN, PSI_ALERT)).alias("severity"),
        drifted.alias("drifted"))


# ---------------------------------------------------------------------------
# categorical statistics


def _chi_cell(r: Column, c: Column, n: Column, m: Column) -> Column:
    r, c, n, m = (x.cast("double") for x in (r, c, n, m))
    t = r + c
    total = n + m
    er = n * t / total
    ec = m * t / total
    return (r - er) * (r - er) / er + (c - ec) * (c - ec) / ec


def categorical_statistics(cur: DataFrame, base: DataFrame, keys: Sequence[str], categorical: Sequence[str],
                           base_keys: Sequence[str] = ()) -> DataFrame:
    """PSI over the union of levels and the pooled chi-square test, per window and feature."""
    keys, base_keys = list(keys), list(base_keys)
    return _categorical_from_counts(level_counts(cur, keys, categorical).checkpoint(), level_counts(base, base_keys, categorical).checkpoint(),
                                    window_features(cur, keys, categorical), keys, base_keys + ["feature"])


def _categorical_from_counts(wl: DataFrame, bl: DataFrame, frame: DataFrame, keys: list[str], group: list[str]) -> DataFrame:
    wl, bl = wl.withColumnRenamed("count", "c"), bl.withColumnRenamed("count", "r")
    bstats = bl.groupBy(*group).agg(
        F.count(F.lit(1)).alias("nB"), F.sum("r").alias("n_ref"))
    bl_n = bl.join(F.broadcast(bstats), group)
    s0 = bl_n.groupBy(*group).agg(F.sum(psi_term(F.lit(0.0), F.col("r") / F.col("n_ref"))).alias("S0"))
    bstats = bstats.join(s0, group)
    # Count and sum of baseline levels with r >= R, for any threshold R: one span per distinct r.
    dist = bl.groupBy(*group, "r").agg(F.count(F.lit(1)).alias("k"))
    wd = Window.partitionBy(*group).orderBy(F.col("r").desc()).rowsBetween(Window.unboundedPreceding, 0)
    dist = dist.select(
        *group, F.col("r").alias("hi"), F.sum("k").over(wd).alias("cnt_ge"), F.sum(F.col("k") * F.col("r")).over(wd).alias("sum_ge"),
        (F.coalesce(F.lag("r").over(Window.partitionBy(*group).orderBy("r")), F.lit(0)) + 1).alias("lo"))
    dist = dist.join(F.broadcast(bstats.select(*group, "n_ref")), group).select(
        *group, "hi", "cnt_ge", "sum_ge", "lo", even_slot(F.col("lo"), F.col("n_ref")).alias("slot"))
    mw = Window.partitionBy(*keys, "feature")
    j = wl.join(bl, [*group, "level"], "left").join(F.broadcast(bstats), group, "left").select(
        *keys, "feature", "level", "c", F.col("r").isNotNull().alias("inB"), F.coalesce("r", F.lit(0)).alias("r"),
        F.coalesce("n_ref", F.lit(0)).alias("n"), F.sum("c").over(mw).alias("m"))
    n, m, r, c = F.col("n"), F.col("m"), F.col("r"), F.col("c")
    total = n + m
    small = F.least(n, m)
    pooled = small.cast("decimal(19,0)") * (r + c) < MIN_EXPECTED * total
    thr = F.ceil(MIN_EXPECTED * total / F.greatest(small, F.lit(1)))
    j = j.withColumn("thr", thr)
    agg = j.groupBy(*keys, "feature").agg(
        F.first("n").alias("n"), F.first("m").alias("m"), F.first("thr").alias("thr"),
        F.count(F.lit(1)).alias("nW"), F.count_if("inB").alias("nWB"), F.sum("r").alias("sum_r_WB"),
        F.count_if(~pooled).alias("unp_W"),
        F.sum(F.when(~pooled, _chi_cell(r, c, n, m)).otherwise(0.0)).alias("chi_W"),
        F.sum(F.when(pooled, r).otherwise(0)).alias("Rp_W"), F.sum(F.when(pooled, c).otherwise(0)).alias("Cp_W"),
        F.count_if(pooled).alias("np_W"),
        F.sum(psi_term(c / m, r / F.greatest(n, F.lit(1)))).alias("psi_W"),
        F.sum(F.when(F.col("inB"), psi_term(F.lit(0.0), r / F.greatest(n, F.lit(1)))).otherwise(0.0)).alias("psi_WB0"),
        F.count_if(F.col("inB") & (r >= F.col("thr"))).alias("cntB_geR_W"),
        F.sum(F.when(F.col("inB") & (r >= F.col("thr")), r).otherwise(0)).alias("sumB_geR_W"))
    pts = agg.select(*keys, "feature", "thr").join(F.broadcast(bstats.select(*group, "n_ref")), group).select(
        *keys, *[g for g in group if g not in keys], "thr", even_slot(F.col("thr"), F.col("n_ref")).alias("slot"))
    look = last_start(pts, dist, group, "thr", "lo", "slot")
    inside = F.col("thr") <= F.col("hi")
    look = look.select(*keys, "feature", F.when(inside, F.col("cnt_ge")).otherwise(0).alias("cnt_ge"),
                       F.when(inside, F.col("sum_ge")).otherwise(0).alias("sum_ge"))
    a = frame.join(agg, [*keys, "feature"], "left").join(look, [*keys, "feature"], "left").join(
        F.broadcast(bstats), group, "left")
    n_ = F.coalesce(F.col("n_ref"), F.lit(0))
    m_ = F.coalesce(F.col("m"), F.lit(0))
    unp_bw = F.col("cnt_ge") - F.col("cntB_geR_W")
    sum_unp_bw = F.col("sum_ge") - F.col("sumB_geR_W")
    np_bw = (F.col("nB") - F.col("nWB")) - unp_bw
    rp = F.col("Rp_W") + (F.col("n_ref") - F.col("sum_r_WB")) - sum_unp_bw
    n_pooled = F.col("np_W") + np_bw
    k = F.col("unp_W") + unp_bw + F.when(n_pooled > 0, 1).otherwise(0)
    stat = (F.col("chi_W") + F.col("m") / F.col("n_ref") * sum_unp_bw
            + F.when(n_pooled > 0, _chi_cell(rp, F.col("Cp_W"), F.col("n_ref"), F.col("m"))).otherwise(0.0))
    ok = (n_ > 0) & (m_ > 0)
    out = a.select(
        *keys, "feature",
        F.when(ok, F.col("psi_W") + F.col("S0") - F.col("psi_WB0")).otherwise(pos_inf()).alias("psi_raw"),
        F.when(ok, F.col("nB") + F.col("nW") - F.col("nWB")).when(n_ > 0, F.col("nB")).otherwise(
            F.coalesce(F.col("nW"), F.lit(0))).cast("int").alias("n_levels"),
        F.when(ok, F.when(k < 2, F.lit(0.0)).otherwise(stat)).alias("chi_raw"),
        F.when(ok, F.when(k < 2, F.lit(0)).otherwise(k - 1)).cast("int").alias("dof"),
        F.when(ok, n_pooled).cast("int").alias("n_pooled"),
        n_.cast("long").alias("reference_n"), m_.cast("long").alias("current_n"))
    return out.withColumn("p_raw", chi2_pvalue(F.col("chi_raw"), F.col("dof")))


def categorical_drift_from(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    empty = (F.col("reference_n") == 0) | (F.col("current_n") == 0)
    psi = F.col("psi_raw")
    drifted = F.when(empty, True).otherwise((psi >= PSI_ALERT) & F.coalesce(F.col("p_raw") < CHI2_ALPHA, F.lit(False)))
    return stats.select(
        *keys, "feature", F.lit("categorical").alias("kind"),
        F.when(empty, pos_inf()).otherwise(round6(psi)).alias("psi"),
        F.when(~empty, round6(F.col("chi_raw"))).alias("statistic"),
        F.when(~empty, F.col("p_raw")).alias("p_value"),
        "n_pooled", "reference_n", "current_n",
        F.when(empty, F.lit("alert")).otherwise(severity(psi, PSI_WARN, PSI_ALERT)).alias("severity"),
        drifted.alias("drifted"))


# ---------------------------------------------------------------------------
# schema failures and the report


def schema_failures(cur: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Features absent from the window table, or carrying nulls (NaN counts as null)."""
    keys = list(keys)
    present = [f for f in features if f in cur.columns]
    absent = [f for f in features if f not in cur.columns]

    def is_null(f):
        c = F.col(f)
        dtype = dict(cur.dtypes)[f]
        return c.isNull() | F.isnan(c) if dtype in ("double", "float") else c.isNull()

    agg = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.count_if(is_null(f)).alias(f) for f in present])
    long = agg.unpivot([*keys, "rows"], present, "feature", "nulls") if present else None
    out = None
    if long is not None:
        out = long.where(F.col("nulls") > 0).select(
            *keys, "feature", F.lit("null_values").alias("failure"),
            round6(F.col("nulls") / F.col("rows")).alias("null_rate"),
            (F.col("nulls") == F.col("rows")).alias("all_null"))
    if absent:
        miss = agg.select(*keys, F.explode(F.array(*[F.lit(f) for f in absent])).alias("feature"),
                          F.lit("missing_column").alias("failure"), F.lit(None).cast("double").alias("null_rate"),
                          F.lit(True).alias("all_null"))
        out = miss if out is None else out.unionByName(miss)
    return out


class Findings(NamedTuple):
    """Drift of some windows: a row per window and feature, a row per schema failure, a verdict per window."""

    features: DataFrame
    failures: DataFrame
    report: DataFrame


def find_drift(counts: DataFrame, baseline: Baseline, keys: Sequence[str], contract: ColumnRules = CENSUS,
               min_drifted_features: int = 1) -> Findings:
    """Compare the windows of a count table with the baseline."""
    keys = list(keys)
    rows = counted_rows(counts, keys)
    frame = lambda names: rows.select(*keys, "rows", F.explode(F.array(*map(F.lit, names))).alias("feature"))
    num = numeric_drift_from(_numeric_from_counts(_numbers(counts), _numbers(baseline.counts), baseline.profile,
                                                  frame(contract.numeric), keys, ["feature"]), keys)
    cat = categorical_drift_from(_categorical_from_counts(_levels(counts), _levels(baseline.counts), frame(contract.categorical),
                                                          keys, ["feature"]), keys)
    columns = [*keys, "feature", "kind", "psi", "statistic", "p_value", "drifted", "severity"]
    features = num.select(*columns).unionByName(cat.select(*columns)).checkpoint()
    failures = counts.where("value is null and level is null").join(rows, keys).select(
        *keys, "feature", F.lit("null_values").alias("failure"), round6(F.col("count") / F.col("rows")).alias("null_rate"),
        (F.col("count") == F.col("rows")).alias("all_null"))
    return Findings(features, failures, _verdicts(features, failures, rows, counted_rows(baseline.counts, []), keys, contract, min_drifted_features))


def drift_report(cur: DataFrame, base: DataFrame, keys: Sequence[str], contract: ColumnRules = CENSUS,
                 min_drifted_features: int = 1) -> DataFrame:
    """One input-drift verdict per window."""
    return find_drift(count_table(cur, keys, contract).checkpoint(), prepare_baseline(base, contract), keys, contract, min_drifted_features).report


def _verdicts(features: DataFrame, failures: DataFrame, windows: DataFrame, reference: DataFrame, keys: list[str],
              contract: ColumnRules, min_drifted_features: int) -> DataFrame:
    order = F.create_map(*[x for i, f in enumerate(contract.names) for x in (F.lit(f), F.lit(i))])
    untested = failures.where("all_null").select(*keys, "feature")
    tested = features.join(untested, [*keys, "feature"], "left_anti").withColumn("_ord", order[F.col("feature")])
    per = tested.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if("drifted").alias("n_drifted"),
        F.sort_array(F.collect_list(F.when(F.col("drifted"), F.struct("_ord", "feature")))).alias("_d"),
        F.max("psi").alias("max_psi"), F.avg("psi").alias("mean_psi"))
    nfail = failures.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_schema_failures"))
    ref_rows = reference.select(F.coalesce("rows", F.lit(0)).alias("reference_rows"))
    out = windows.withColumnRenamed("rows", "current_rows").join(per, keys, "left").join(nfail, keys, "left").join(
        F.broadcast(ref_rows.select("reference_rows", F.lit(1).alias("_one"))),
        F.lit(1) == F.col("_one"), "left")
    n_schema = F.coalesce("n_schema_failures", F.lit(0)).cast("int")
    n_drifted = F.coalesce("n_drifted", F.lit(0)).cast("int")
    return out.select(
        *keys, F.col("reference_rows").cast("long"), F.col("current_rows").cast("long"),
        F.coalesce("n_features", F.lit(0)).cast("int").alias("n_features"), n_drifted.alias("n_drifted"),
        F.coalesce(F.transform("_d", lambda s: s["feature"]), F.array().cast("array<string>")).alias(
            "drifted_features"),
        n_schema.alias("n_schema_failures"),
        F.coalesce(round6(F.col("max_psi")), F.lit(0.0)).alias("max_psi"),
        round6(F.col("mean_psi")).alias("mean_psi"),
        ((n_schema > 0) | (n_drifted >= min_drifted_features)).alias("drift_detected"))


def psi_matrix(features: DataFrame, failures: DataFrame, keys: Sequence[str], contract: ColumnRules = CENSUS) -> DataFrame:
    """One row per window with a psi_<feature> column per feature; null when untested."""
    keys = list(keys)
    untested = failures.where("all_null").select(*keys, "feature", F.lit(True).alias("_untested"))
    f = features.join(untested, [*keys, "feature"], "left").select(
        *keys, "feature", F.when(F.col("_untested").isNull(), F.col("psi")).alias("psi"))
    wide = f.groupBy(*keys).pivot("feature", contract.names).agg(F.first("psi"))
    return wide.select(*keys, *[F.col(n).alias(f"psi_{n}") for n in contract.names])


# ---------------------------------------------------------------------------
# output drift


def prediction_drift(scores: DataFrame, keys: Sequence[str], base_keys: Sequence[str], split: Column,
                     score_col: str = "probability", mean_shift_alert: float = 0.25,
                     threshold: float = 0.5) -> DataFrame:
    """Shape or level drift of model scores per window against each model's own baseline.

    ``split`` is true on baseline rows; windows are the other rows. Shape follows the
    numeric rule (PSI alert and KS p below alpha); level is a relative mean shift.
    """
    s = scores.where(F.col(score_col).isNotNull() & ~F.isnan(score_col))
    counts = s.groupBy(*dict.fromkeys([*keys, *base_keys]), split.alias("_base"), F.col(score_col).cast("double").alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    return score_drift(store(counts), keys, base_keys, F.col("_base"), mean_shift_alert, threshold)


def score_drift(counts: DataFrame, keys: Sequence[str], base_keys: Sequence[str], split: Column,
                mean_shift_alert: float = 0.25, threshold: float = 0.5) -> DataFrame:
    """``prediction_drift`` from a stored table of (keys..., value, count), with a row for each score."""
    keys, base_keys = list(keys), list(base_keys)
    feature = F.lit("score").alias("feature")
    base = store(counts.where(split).groupBy(*base_keys, "value").agg(F.sum("count").alias("count")).select(*base_keys, feature, "value", "count"))
    cur = counts.where(~split).select(*keys, feature, "value", "count")
    pos = F.sum(F.when(F.col("value") >= threshold, F.col("count")).otherwise(0)) / F.sum("count")
    ref_pos = base.groupBy(*base_keys).agg(pos.alias("ref_pos"))
    cur_pos = cur.groupBy(*keys).agg(pos.alias("cur_pos"), F.sum("count").alias("rows")).checkpoint()
    group = base_keys + ["feature"]
    stats = _numeric_from_counts(cur, base, numeric_profile(base, group).checkpoint(), cur_pos.select(*keys, "rows", feature), keys, group)
    cur_pos = cur_pos.drop("rows")
    j = stats.join(cur_pos, keys).join(ref_pos, base_keys, "left") if base_keys else stats.join(cur_pos, keys) \
        .join(ref_pos.select("ref_pos", F.lit(1).alias("_one")), F.lit(1) == F.col("_one"), "left")
    rm, cm = F.col("reference_mean_raw"), F.col("current_mean_raw")
    shift = F.when(rm.isNull() | (rm <= 0), pos_inf()).otherwise(F.abs(cm - rm) / rm)
    empty = (F.col("reference_n") == 0) | (F.col("current_n") == 0)
    shape = F.when(empty, True).otherwise((F.col("psi_raw") >= PSI_ALERT) & F.coalesce(F.col("p_raw") < KS_ALPHA, F.lit(False)))
    level = shift >= mean_shift_alert
    return j.select(
        *keys,
        F.when(empty, pos_inf()).otherwise(round6(F.col("psi_raw"))).alias("psi"),
        F.when(~empty, round6(F.col("ks_raw"))).alias("ks_statistic"),
        F.when(~empty, F.col("p_raw")).alias("p_value"),
        round6(rm).alias("reference_mean"), round6(cm).alias("current_mean"),
        F.when(shift == float("inf"), shift).otherwise(round6(shift)).alias("mean_shift"),
        round6(F.col("ref_pos")).alias("reference_positive_rate"),
        round6(F.col("cur_pos")).alias("current_positive_rate"),
        shape.alias("shape_drift"), level.alias("level_drift"), (shape | level).alias("drifted"))


# ---------------------------------------------------------------------------
# verdict logs


def detection_delay(reports: DataFrame, max_window: int = 10) -> DataFrame:
    """Windows needed before each series' first alert, summarised per scenario."""
    alerts = reports.groupBy("scenario", "series").agg(
        F.min(F.when((F.col("drift_detected") == 1) & F.col("window_index").between(1, max_window),
                     F.col("window_index"))).alias("delay"))
    return alerts.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("series"),
        F.count("delay").alias("detected"),
        (F.count(F.lit(1)) - F.count("delay")).alias("never_detected"),
        F.round(F.avg("delay"), 3).alias("mean_delay"),
        F.max("delay").cast("int").alias("max_delay"))


def detector_scorecard(reports: DataFrame, expect_drift: Sequence[str] = ("large", "missing_feature", "covariate"),
                       baseline_scenario: str = "none") -> DataFrame:
    """Detection and false-positive rates, PSI, ROC-AUC and delays per scenario."""
    first = reports.where(F.col("window_index") == 1)
    p = F.from_json("payload", "struct<features:array<struct<psi:double>>,"
                               "schema_failures:array<struct<feature:string,kind:string>>,roc_auc:double>")
    t = first.select("scenario", "drift_detected", "n_drifted", "elapsed_seconds", p.alias("p"))
    t = t.select("scenario", "drift_detected", "n_drifted", "elapsed_seconds",
                 F.coalesce(F.size("p.schema_failures"), F.lit(0)).alias("n_sf"),
                 F.coalesce(F.array_max(F.transform("p.features", lambda x: x["psi"])), F.lit(0.0)).alias("max_psi"),
                 F.col("p.roc_auc").alias("roc_auc"))
    t = t.withColumn("n_sf", F.greatest(F.col("n_sf"), F.lit(0)))
    expected = F.coalesce(F.col("scenario").isin(*expect_drift), F.lit(False))
    agg = t.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("trials"),
        F.avg("drift_detected").alias("rate"),
        F.round(F.avg("n_drifted"), 3).alias("mean_drifted_features"),
        F.round(F.avg("n_sf"), 3).alias("mean_schema_failures"),
        F.round(F.avg("max_psi"), 4).alias("mean_max_psi"),
        F.round(F.avg("elapsed_seconds"), 5).alias("mean_detection_seconds"),
        F.avg("roc_auc").alias("auc_raw"),
        F.bool_and(F.col("roc_auc").isNotNull()).alias("scorable"))
    base_auc = agg.where(F.col("scenario") == baseline_scenario).agg(F.first("auc_raw").alias("base_auc")).first()[0]
    delays = detection_delay(reports).select(F.col("scenario").alias("_s"), "mean_delay", "never_detected")
    out = agg.join(delays, agg["scenario"].eqNullSafe(delays["_s"]), "left")
    auc_delta = F.round(F.col("auc_raw") - F.lit(base_auc), 6) if base_auc is not None else F.lit(None).cast("double")
    return out.select(
        "scenario", expected.alias("expect_drift"), F.col("trials").cast("long"),
        F.round("rate", 4).alias("detection_rate"),
        F.when(~expected, F.round("rate", 4)).alias("false_positive_rate"),
        "mean_drifted_features", "mean_schema_failures", "mean_max_psi", "mean_detection_seconds",
        F.round("auc_raw", 6).alias("mean_roc_auc"),
        auc_delta.alias("auc_delta"),
        "scorable", "mean_delay", F.col("never_detected").cast("long"))
