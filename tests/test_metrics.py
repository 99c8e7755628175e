import numpy as np

from fleetwatch.operators import metrics


def brute_auc(s, y):
    pos, neg = s[y == 1], s[y == 0]
    return np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])


def brute_ap(s, y):
    P = y.sum()
    total = 0.0
    for v in np.unique(s)[::-1]:
        at = s >= v
        total += (y[s == v].sum() / P) * (y[at].sum() / at.sum())
    return total


def test_exact_metrics_with_ties(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.random(300), 1)  # heavy ties on purpose
    y = (rng.random(300) < s).astype(int)
    g = np.where(np.arange(300) % 3 == 0, "a", "b")
    df = spark.createDataFrame([(str(a), float(b), int(c)) for a, b, c in zip(g, s, y)],
                               "g string, probability double, label int").repartition(7)
    out = {r.g: r for r in metrics.evaluate(df, ["g"]).collect()}
    for grp in ("a", "b"):
        m = g == grp
        ss, yy = s[m], y[m]
        r = out[grp]
        assert abs(r.roc_auc - round(brute_auc(ss, yy), 6)) < 1e-6
        assert abs(r.pr_auc - round(brute_ap(ss, yy), 6)) < 1e-6
        pred = ss >= 0.5
        assert r.tp == int((pred & (yy == 1)).sum()) and r.fp == int((pred & (yy == 0)).sum())
        assert abs(r.brier - round(float(np.mean((ss - yy) ** 2)), 6)) < 1e-6
        q = np.clip(ss, 2.220446049250313e-16, 1 - 2.220446049250313e-16)
        ll = -np.mean(yy * np.log(q) + (1 - yy) * np.log(1 - q))
        assert abs(r.log_loss - round(ll, 6)) < 1e-6


def test_single_class_is_undefined(spark):
    df = spark.createDataFrame([("a", 0.3, 1), ("a", 0.8, 1)], "g string, probability double, label int")
    r = metrics.evaluate(df, ["g"]).first()
    assert r.roc_auc is None and r.pr_auc is None and r.log_loss is None and r.brier is not None
    assert r.precision == 1.0 and r.recall == 0.5


def test_threshold_is_inclusive(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("a", 0.49, 0)], "g string, probability double, label int")
    r = metrics.confusion_metrics(df, ["g"]).first()
    assert (r.tp, r.tn) == (1, 1)


def test_scored_rows_are_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("'a' AS g", "id / 100 AS probability", "CAST(id % 3 = 0 AS INT) AS label")
    out = metrics.evaluate(rows.mapInArrow(seen, rows.schema), ["g"]).first()
    assert out.rows == 100 and read.value == 100


def test_windows_read_their_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(120).selectExpr("'a' AS g", "CAST(id % 2 AS INT) AS week", "id / 120 AS probability", "CAST(id % 3 = 0 AS INT) AS label",
                                       "IF(id = 1, NULL, 'x') AS level")
    out = {r.week: r for r in metrics.performance_by_window(rows.mapInArrow(seen, rows.schema), ["g"], "week", ["level"]).collect()}
    assert out[0].scorable and not out[1].scorable and out[0].rows == out[1].rows == 60
    assert out[0].delta == 0 and out[1].roc_auc is None and read.value == 120
