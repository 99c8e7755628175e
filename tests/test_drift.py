import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import drift


def _edges(x):
    x = np.sort(x)
    n = len(x)
    out = []
    for i in range(11):
        num = (n - 1) * i
        p0, fr = num // 10, (num % 10) / 10
        p1 = min(p0 + 1, n - 1)
        out.append(x[p0] + (x[p1] - x[p0]) * fr)
    return out


def _psi(c, r):
    c, r = np.maximum(c, 1e-6), np.maximum(r, 1e-6)
    return float(np.sum((c - r) * np.log(c / r)))


def brute_numeric(ref, cur):
    """Independent NumPy version of the numeric drift statistics."""
    ref = ref[~np.isnan(ref)]
    cur = cur[~np.isnan(cur)]
    n, m = len(ref), len(cur)
    if n == 0 or m == 0:
        return math.inf, None, None
    e = _edges(ref)
    if len(set(e)) < 11:
        vals, cnts = np.unique(ref, return_counts=True)
        kept = vals[cnts / n >= 0.005]
        rb = [np.sum(ref == k) for k in kept] + [np.sum(~np.isin(ref, kept))]
        cb = [np.sum(cur == k) for k in kept] + [np.sum(~np.isin(cur, kept))]
        psi = _psi(np.array(cb) / m, np.array(rb) / n)
    else:
        inner = sorted(set(e))[1:-1]
        rb = np.bincount(np.searchsorted(inner, ref, side="right"), minlength=len(inner) + 1)
        cb = np.bincount(np.searchsorted(inner, cur, side="right"), minlength=len(inner) + 1)
        psi = _psi(cb / m, rb / n)
    pool = np.unique(np.concatenate([ref, cur]))
    F_ = np.searchsorted(np.sort(ref), pool, side="right") / n
    G_ = np.searchsorted(np.sort(cur), pool, side="right") / m
    ks = float(np.max(np.abs(F_ - G_)))
    w = float(np.sum(np.abs(F_ - G_)[:-1] * np.diff(pool))) if len(pool) > 1 else 0.0
    return psi, ks, w


def brute_categorical(ref, cur):
    ref = [x for x in ref if x is not None]
    cur = [x for x in cur if x is not None]
    n, m = len(ref), len(cur)
    levels = sorted(set(ref) | set(cur))
    r = np.array([ref.count(v) for v in levels], float)
    c = np.array([cur.count(v) for v in levels], float)
    psi = _psi(c / m, r / n)
    T, t = n + m, r + c
    pooled = min(n, m) * t / T < 5
    R, C = list(r[~pooled]), list(c[~pooled])
    if pooled.any():
        R.append(r[pooled].sum())
        C.append(c[pooled].sum())
    if len(R) < 2:
        return psi, 0.0, 0, int(pooled.sum())
    R, C = np.array(R), np.array(C)
    tt = R + C
    er, ec = n * tt / T, m * tt / T
    return psi, float(np.sum((R - er) ** 2 / er + (C - ec) ** 2 / ec)), len(R) - 1, int(pooled.sum())


@pytest.fixture(scope="module")
def frames(spark):
    rng = np.random.default_rng(11)
    base = []
    for i in range(600):
        hours = 40.0 if i % 2 else float(rng.integers(1, 99))
        price = float(np.round(rng.normal(50, 10), 1))
        level = ["a", "b", "c", "d"][i % 4] if i % 50 else f"rare{i}"
        base.append((price, hours, level))
    base.append((float("nan"), None, None))  # made-up odd row: missing everywhere
    cur = []
    for w, shift in (("w1", 0.0), ("w2", 15.0), ("w3", 0.0)):
        for i in range(120 if w != "w3" else 7):
            hours = 40.0 if i % 3 else float(rng.integers(1, 60)) + 0.5
            price = float(np.round(rng.normal(50 + shift, 10), 1))
            level = ["a", "b", "c", "e"][i % 4] if w != "w2" else "a"
            cur.append((w, price, hours, level))
    cur.append(("w3", None, None, None))
    cur.append(("w4", None, None, None))  # a window whose features are all null
    b = spark.createDataFrame(base, "price double, hours double, level string")
    c = spark.createDataFrame(cur, "w string, price double, hours double, level string")
    return b, c, base, cur


def test_numeric_statistics_match_bruteforce(frames):
    b, c, base, cur = frames
    stats = {(r.w, r.feature): r for r in drift.numeric_statistics(c, b, ["w"], ["price", "hours"]).collect()}
    for w in ("w1", "w2", "w3", "w4"):
        for j, f in ((0, "price"), (1, "hours")):
            ref = np.array([x[j] if x[j] is not None else np.nan for x in base], float)
            cu = np.array([x[j + 1] if x[j + 1] is not None else np.nan for x in cur if x[0] == w], float)
            psi, ks, wd = brute_numeric(ref, cu)
            row = stats[(w, f)]
            if math.isinf(psi):
                assert row.current_n == 0
                continue
            assert abs(row.psi_raw - psi) < 1e-9
            assert abs(row.ks_raw - ks) < 1e-12
            assert abs(row.w1_raw - wd) < 1e-6


def test_numeric_verdicts(frames):
    b, c, _, _ = frames
    out = {(r.w, r.feature): r for r in drift.numeric_drift_from(
        drift.numeric_statistics(c, b, ["w"], ["price", "hours"]), ["w"]).collect()}
    assert out[("w2", "price")].drifted and out[("w2", "price")].severity == "alert"
    assert not out[("w1", "price")].drifted
    empty = out[("w4", "price")]
    assert math.isinf(empty.psi) and empty.drifted and empty.statistic is None


def test_categorical_statistics_match_bruteforce(frames):
    b, c, base, cur = frames
    stats = {r.w: r for r in drift.categorical_statistics(c, b, ["w"], ["level"]).collect()}
    for w in ("w1", "w2", "w3"):
        psi, chi, dof, n_pooled = brute_categorical([x[2] for x in base], [x[3] for x in cur if x[0] == w])
        row = stats[w]
        assert abs(row.psi_raw - psi) < 1e-9
        assert abs(row.chi_raw - chi) < 1e-9
        assert row.dof == dof and row.n_pooled == n_pooled


def test_sample_against_itself_is_quiet(spark):
    rows = [(float(i % 37), ["x", "y"][i % 2]) for i in range(500)]
    b = spark.createDataFrame(rows, "v double, s string")
    c = spark.createDataFrame([("k",) + r for r in rows], "w string, v double, s string")
    n = drift.numeric_statistics(c, b, ["w"], ["v"]).first()
    assert abs(n.psi_raw) < 1e-12 and n.ks_raw == 0 and abs(n.w1_raw) < 1e-12
    cat = drift.categorical_statistics(c, b, ["w"], ["s"]).first()
    assert abs(cat.psi_raw) < 1e-12 and cat.chi_raw == 0


def test_per_model_baseline(spark):
    # each model is compared with its own baseline scores
    base = [("m1", 0.1 * (i % 10)) for i in range(300)] + [("m2", 0.5) for _ in range(50)]
    cur = [("m1", "d1", 0.1 * (i % 10)) for i in range(100)] + [("m2", "d1", 0.9) for _ in range(20)]
    b = spark.createDataFrame(base, "model string, score double")
    c = spark.createDataFrame(cur, "model string, day string, score double")
    out = {r.model: r for r in drift.numeric_statistics(c, b, ["model", "day"], ["score"], ["model"]).collect()}
    assert abs(out["m1"].psi_raw) < 1e-12
    assert out["m2"].ks_raw == 1.0


def test_schema_failures_and_report(spark):
    rows = [("w1", 1.0, "a"), ("w1", None, "a"), ("w2", None, "b"), ("w2", float("nan"), "b")]
    c = spark.createDataFrame(rows, "w string, x double, s string")
    got = {(r.w, r.feature): r for r in drift.schema_failures(c, ["w"], ["x", "s", "gone"]).collect()}
    assert got[("w1", "x")].null_rate == 0.5 and not got[("w1", "x")].all_null
    assert got[("w2", "x")].all_null
    assert got[("w1", "gone")].failure == "missing_column"
    assert ("w1", "s") not in got


def test_ten_billion_rows_in_a_level(spark):
    cell = spark.range(1).select(drift._chi_cell(*(F.lit(x) for x in (6 * 10**9, 5 * 10**9, 10**10, 10**10))).alias("x")).first().x
    assert cell == pytest.approx((0.5e9) ** 2 / 5.5e9 * 2)


def test_many_distinct_scores(spark):
    """Continuous scores: every value stands once, on either side."""
    base = spark.range(200_000).select(F.rand(1).alias("score"))
    cur = spark.range(100_000).select(F.lit("w").alias("w"), (F.rand(2) * 0.9 + 0.05).alias("score"))
    row = drift.numeric_statistics(cur, base, ["w"], ["score"]).first()
    psi, ks, w1 = brute_numeric(*(np.array([r.score for r in df.select("score").collect()]) for df in (base, cur)))
    assert (row.psi_raw, row.ks_raw, row.w1_raw) == pytest.approx((psi, ks, w1), rel=1e-9)
