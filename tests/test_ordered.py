import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatch.functions import ordered
from fleetwatch.functions.ordered import earlier_maximum, exact_quantiles_wide, interval_lookup, running_totals


def test_running_totals_equal_plain_window(spark):
    rows = [(k, float(v), int(c)) for k in ("a", "b", None) for v, c in zip(range(50), range(1, 51))]
    df = spark.createDataFrame(rows, "k string, v double, c long").repartition(5)
    got = running_totals(df, ["k"], "v", ["c"], buckets=7).orderBy("k", "v").collect()
    w = Window.partitionBy("k").orderBy("v")
    want = df.select("k", "v", F.sum("c").over(w).alias("c_cum")).orderBy("k", "v").collect()
    assert [(r.k, r.v, r.c_cum) for r in got] == [(r.k, r.v, r.c_cum) for r in want]


def test_exact_quantiles_match_numpy_linear(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.integers(0, 30, 400), [5.5, 5.5, 100.0]])
    df = spark.createDataFrame([("g", float(v)) for v in vals], "g string, x double")
    q = exact_quantiles_wide(df, ["g"], "x", [("p50", 50, 100), ("p95", 95, 100), ("p99", 99, 100)]).first()
    for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
        assert abs(q[name] - np.quantile(vals, p)) < 1e-9


def test_interval_lookup_finds_the_containing_span(spark):
    spans = spark.createDataFrame([("a", 0, 9, "x"), ("a", 10, 99, "y"), ("b", 0, 5, "z")],
                                  "k string, lo long, hi long, tag string")
    pts = spark.createDataFrame([("a", 3), ("a", 10), ("a", 99), ("b", 6), ("b", 5)], "k string, p long")
    got = {(r.k, r.p): r.tag for r in interval_lookup(pts, spans, ["k"], "p", "lo", "hi", 4, how="left").collect()}
    assert got == {("a", 3): "x", ("a", 10): "y", ("a", 99): "y", ("b", 6): None, ("b", 5): "z"}


def test_earlier_maximum_crosses_slots(spark):
    values = [5, 3, None, 9, 1, 9, 2]
    df = spark.createDataFrame(list(enumerate(values)), "i long, v long")
    got = {r.i: r.before for r in earlier_maximum(df, F.floor(F.col("i") / 2), [F.col("i")], "v", "before").collect()}
    assert [got[i] for i in range(7)] == [None, 5, 5, 5, 9, 9, 9]


def test_last_start_in_sorted_order(spark):
    rng = np.random.default_rng(2)
    starts = {g: np.unique(rng.integers(0, 3000, size)) for g, size in (("a", 900), ("b", 3), (None, 40))}
    points = [(g, i, int(p)) for i, (g, p) in enumerate(zip(["a", "b", None, "c"] * 100, rng.integers(-5, 3100, 400)))]
    part = lambda c: ordered.even_slot(F.col(c), F.lit(3000)).alias("part")
    s = spark.createDataFrame([(g, int(x), f"at {x}") for g, xs in starts.items() for x in xs], "g string, start long, name string").select("*", part("start"))
    p = spark.createDataFrame(points, "g string, id int, p long").select("*", part("p"))
    got = {r.id: (r.start, r.name) for r in ordered.last_start(p, s, ["g"], "p", "start", "part").collect()}
    for g, i, at in points:
        before = [x for x in starts.get(g, []) if x <= at]
        assert got[i] == ((before[-1], f"at {before[-1]}") if before else (None, None))
