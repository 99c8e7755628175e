"""Ordered computations that stay distributed: running totals and interval lookups.

A window partitioned only by a low-cardinality key (a feature, a class) would put a
whole column on one task. ``running_totals`` splits each key into value-range buckets,
sums the buckets, and adds the bucket offsets back, so every task holds one bucket.
``last_start`` merges two tables in sorted order, slot by slot.
``interval_lookup`` is an equi-join on a coarse bucket followed by a range filter,
which replaces a non-equi (as-of) join without pairing every point with every
interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 256
BUCKET_ROWS = 100_000


def running_totals(df: DataFrame, keys: Sequence[str], order: str, sums: Sequence[str],
                   buckets: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>``: the sum of ``col`` over rows of the same keys with order <= this row's.

    Rows sharing an order value get the same total. Bucket bounds come from an
    approximate quantile sketch; they only balance the work and never change a result.
    A key has one bucket for each BUCKET_ROWS rows or so, at most as many as the session has
    shuffle partitions; ``buckets`` sets a number for all keys.
    """
    keys = list(keys)
    if not keys:
        out = running_totals(df.withColumn("_all", F.lit(0)), ["_all"], order, sums, buckets, suffix)
        return out.drop("_all")
    most = buckets or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / most for i in range(1, most)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(order, probs, 10000).alias("_bounds"), F.count(F.lit(1)).alias("_rows"))
    # every row is compared with all bounds of its key, so small keys keep none
    step = F.lit(1) if buckets else F.greatest(F.lit(1), F.ceil(F.lit(most * BUCKET_ROWS) / F.col("_rows")))
    bounds = bounds.select(*keys, F.filter("_bounds", lambda b, i: (i + 1) % step == 0).alias("_bounds"))
    tagged = join_null_safe(df, bounds, keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(order)))).drop("_bounds")
    totals = tagged.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(c + "_bt") for c in sums])
    wo = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(c + "_bt").over(wo), F.lit(0)).alias(c + "_off") for c in sums])
    w = Window.partitionBy(*keys, "_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    return join_null_safe(tagged, offsets, [*keys, "_bucket"]).select(
        *df.columns,
        *[(F.sum(c).over(w) + F.col(c + "_off")).alias(c + suffix) for c in sums],
    )


def earlier_maximum(df: DataFrame, slot: Column, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows before each one, or null for the first.

    ``slot`` splits the rows into consecutive stretches of ``order`` (a minute of a log, a block of
    a file). Only slots, not rows, are put in one sequence; rows are ordered within their slot.
    """
    tagged = df.withColumn("_slot", slot)
    slots = tagged.groupBy("_slot").agg(F.max(value).alias("_top")).select("_slot", F.max("_top").over(
        Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    within = Window.partitionBy("_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return join_null_safe(tagged, slots, ["_slot"]).withColumn(
        name, F.greatest(F.max(value).over(within), F.col("_earlier"))).drop("_slot", "_earlier")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where null matches null; keeps the left key columns."""
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.`{k}`").eqNullSafe(F.col(f"_r.`{k}`")) for k in keys]
    return lft.join(rgt, cond, "inner").select(
        *[F.col(f"_l.`{c}`").alias(c) for c in left.columns],
        *[F.col(f"_r.`{c}`").alias(c) for c in right.columns if c not in keys and c not in left.columns])


def even_slot(position: Column, size: Column) -> Column:
    """One of SLOTS consecutive stretches of the ranks 0..size-1; ranks beyond count with the last ones."""
    return F.least(F.floor(position.cast("double") * SLOTS / F.greatest(size, F.lit(1))), F.lit(SLOTS - 1)).cast("int")


def last_start(points: DataFrame, starts: DataFrame, keys: Sequence[str], point: str, start: str, slot: str) -> DataFrame:
    """Each point with the columns of the last row of ``starts`` of the same keys whose ``start`` is not
    beyond it, or nulls.

    A merge in sorted order: both tables are cut into consecutive slots (the column ``slot``, 0 to
    SLOTS - 1), each slot is read once in order, and the last row of the slots before is carried into
    it. So a point never meets more than one row. ``starts`` is read twice and should be stored.
    """
    keys, found = list(keys), [c for c in starts.columns if c not in keys and c not in points.columns]
    rows = starts.select(*keys, F.col(slot).alias("_slot"), F.col(start).alias("_at"), F.struct(*found).alias("_start"))
    tops = rows.groupBy(*keys, "_slot").agg(F.max_by("_start", "_at").alias("_start"))
    following = F.lead("_slot", 1, SLOTS - 1).over(Window.partitionBy(*keys).orderBy("_slot"))
    carried = tops.select(*keys, "_start", F.col("_slot").alias("_from"), following.alias("_to")).where("_from < _to").select(
        *keys, F.explode(F.sequence(F.col("_from") + 1, F.col("_to"))).alias("_slot"), F.lit(None).cast(starts.schema[start].dataType).alias("_at"), "_start")
    asked = points.select(*keys, F.col(slot).alias("_slot"), F.col(point).alias("_at"), F.struct(*points.columns).alias("_point"))
    both = asked.unionByName(rows.unionByName(carried), allowMissingColumns=True)
    # the carried row comes first, and a start comes before a point at the same place
    within = Window.partitionBy(*keys, "_slot").orderBy(F.col("_at").asc_nulls_first(), F.col("_point").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    return both.withColumn("_start", F.last("_start", ignorenulls=True).over(within)).where(F.col("_point").isNotNull()).select(
        "_point.*", *[F.col("_start")[c].alias(c) for c in found])


def interval_lookup(points: DataFrame, intervals: DataFrame, keys: Sequence[str], point: str,
                    lo: str, hi: str, width: Column | float, how: str = "inner",
                    hi_inclusive: bool = True) -> DataFrame:
    """Join each point to the intervals of the same keys with lo <= point <= hi (or < hi).

    ``width`` is the bucket size in the unit of the point column (a number or a column
    of ``intervals`` and ``points`` alike, e.g. derived from a per-key total). Each
    interval is repeated once per bucket it spans; choose ``width`` so that this stays
    small. Points with no interval are kept with nulls when ``how`` is 'left'.
    """
    keys = list(keys)
    wcol = width if isinstance(width, Column) else F.lit(float(width))
    iv = intervals.withColumn("_w", wcol.cast("double")).withColumn(
        "_b", F.explode(F.sequence(F.floor(F.col(lo) / F.col("_w")),
                                   F.floor(F.col(hi) / F.col("_w"))))).drop("_w").alias("_iv")
    pt = points.withColumn("_w", wcol.cast("double")).withColumn(
        "_b", F.floor(F.col(point) / F.col("_w"))).drop("_w").alias("_pt")

    def P(c):
        return F.col(f"_pt.`{c}`")

    def I(c):
        return F.col(f"_iv.`{c}`")

    cond = [P(k).eqNullSafe(I(k)) for k in keys] + [P("_b") == I("_b"), P(point) >= I(lo)]
    cond.append(P(point) <= I(hi) if hi_inclusive else P(point) < I(hi))
    joined = pt.join(iv, cond, how)
    keep = [P(c).alias(c) for c in points.columns] + [
        I(c).alias(c) for c in intervals.columns if c not in keys and c not in points.columns]
    return joined.select(*keep)


def exact_quantiles(vc: DataFrame, keys: Sequence[str], fractions: Sequence[tuple[str, int, int]],
                    value: str = "value", count: str = "count", float_rank: bool = False) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    ``vc`` holds (keys..., value, count). For each (name, num, den) the quantile sits at
    0-based position h = (n - 1) * num / den of the sorted values; the position is
    computed in integer arithmetic and the two neighbouring order statistics are found
    by merging ranks in order, so no group is ever collected into one task.
    Returns (keys..., name, quantile, n).
    """
    keys = list(keys)
    base = vc.select(*keys, F.col(value).alias("_v"), F.col(count).alias("_c"))
    n = base.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = running_totals(base, keys, "_v", ["_c"])
    first_rank = F.col("_c_cum") - F.col("_c")
    spans = join_null_safe(ranked, n, keys).select(*keys, "_v", first_rank.alias("_lo"), even_slot(first_rank, F.col("_n")).alias("_part")).checkpoint()
    fr = F.array(*[F.struct(F.lit(nm).alias("name"), F.lit(a).alias("num"), F.lit(b).alias("den"))
                   for nm, a, b in fractions])
    pos = n.select(*keys, "_n", F.explode(fr).alias("f"))
    if float_rank:
        # position (n - 1) * q in floating point, the convention of common percentile functions
        h = (F.col("_n") - 1) * (F.col("f.num").cast("double") / F.col("f.den"))
        pos = pos.select(*keys, "_n", F.col("f.name").alias("_name"), F.floor(h).alias("_p0"),
                         (h - F.floor(h)).alias("_fn"), F.lit(1.0).alias("_den"))
    else:
        pos = pos.select(
            *keys, "_n", F.col("f.name").alias("_name"),
            F.expr("((_n - 1) * f.num) div f.den").alias("_p0"),
            F.expr("((_n - 1) * f.num) % f.den").alias("_fn"), F.col("f.den").alias("_den"))
    pts = pos.select(*keys, "_n", "_name", "_fn", "_den", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("_p0").alias("r")),
        F.struct(F.lit(1).alias("side"), F.least(F.col("_p0") + 1, F.col("_n") - 1).alias("r")))).alias("pt")).select(
        *keys, "_n", "_name", "_fn", "_den", F.col("pt.side").alias("_side"), F.col("pt.r").alias("_r"),
        even_slot(F.col("pt.r"), F.col("_n")).alias("_part"))
    found = last_start(pts, spans, keys, "_r", "_lo", "_part")
    q = found.groupBy(*keys, "_name").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("x0"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("x1"),
        F.first("_fn").alias("_fn"), F.first("_den").alias("_den"), F.first("_n").alias("n"))
    t = F.col("_fn") / F.col("_den")
    lerp = (F.col("x0") * (1 - t) + F.col("x1") * t) if float_rank else (F.col("x0") + (F.col("x1") - F.col("x0")) * t)
    return q.select(*keys, F.col("_name").alias("name"), lerp.alias("quantile"), "n")


def exact_quantiles_wide(df: DataFrame, keys: Sequence[str], column: str,
                         fractions: Sequence[tuple[str, int, int]], float_rank: bool = True) -> DataFrame:
    """``exact_quantiles`` of a raw column, one column per named fraction."""
    keys = list(keys)
    vc = df.where(F.col(column).isNotNull()).groupBy(*keys, F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    q = exact_quantiles(vc, keys, fractions, float_rank=float_rank)
    return q.groupBy(*keys).pivot("name", [nm for nm, _, _ in fractions]).agg(F.first("quantile"))
