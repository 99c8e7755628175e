"""Values worked out by hand, with a null or an odd case in each."""

import hashlib
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fleetwatch.functions.columns import unit_hash
from fleetwatch.functions.ordered import exact_quantiles_wide, running_totals
from fleetwatch.operators import perturb
from fleetwatch.operators.stored_model import score_stored
from fleetwatch.operators.validate import check_types


def test_shift_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 30.0), (2, None), (3, 89.0)], "line_id long, age double")
    got = {r.line_id: r.shifted for r in perturb.shift_numeric(df, "age", "add", 12, 17, 90).collect()}
    assert got == {1: 42.0, 2: None, 3: 90.0}


def test_percentiles_of_the_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("m", 5.0)], "model string, ms double")
    got = {r.model: r.p50 for r in exact_quantiles_wide(df, ["model"], "ms", [("p50", 1, 2)]).collect()}
    assert got == {None: 2.0, "m": 5.0}


def test_running_totals_with_ties_and_one_large_key(spark):
    rows = [("big", i // 3, 1) for i in range(3000)] + [(None, 5, 2), (None, 5, 3)]
    out = running_totals(spark.createDataFrame(rows, "k string, v long, n long"), ["k"], "v", ["n"])
    assert {(r.k, r.v): r.n_cum for r in out.collect()} == {("big", v): 3 * (v + 1) for v in range(1000)} | {(None, 5): 5}


def test_rebalance_without_labels_and_negative_weights(spark):
    df = spark.createDataFrame([(1, "a", "b", -1.0)], "line_id long, occupation string, workclass string, w double")
    assert perturb.rebalance_classes(df).collect() == df.collect()
    with pytest.raises(ValueError):
        perturb.weighted_resample(df, F.col("w"))


def test_stored_terms_add_up(spark):
    record = spark.createDataFrame([(40.0, "Sales", 100.0, None, 50.0)],
                                   "age double, occupation string, capital_gain double, capital_loss double, hours_per_week double")
    term = lambda kind, feature, weight, level=None, threshold=None: Row(
        kind=kind, feature=feature, weight=weight, level=level, threshold=threshold)
    terms = [term("constant", "intercept", -1.0), term("linear", "age", 0.05), term("step", "hours_per_week", 0.5, threshold=49.0),
             term("step", "hours_per_week", 9.0, threshold=50.0), term("level", "occupation", -0.25, level="Sales"),
             term("linear", "net_capital", 7.0), term("level", "hours_band", 0.75, level="overtime")]
    got = score_stored(record, terms).first()
    assert got.probability == pytest.approx(1 / (1 + math.exp(-2.0))) and got.prediction == 1


def test_draws_use_52_bits_of_the_digest(spark):
    got = {r.id: r.u for r in spark.range(50).select("id", unit_hash(7, F.col("id")).alias("u")).collect()}
    assert got == {i: int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:13], 16) / 2**52 for i in range(50)}


def test_draws_meet_few_rows_at_any_size(spark, monkeypatch):
    widths = []
    lookup = perturb.interval_lookup
    monkeypatch.setattr(perturb, "interval_lookup", lambda *given, **named: widths.append(given[6]) or lookup(*given, **named))
    df = spark.range(20_000).select(F.col("id").alias("line_id"))
    assert perturb.weighted_resample(df, F.lit(1.0), keep=()).count() == 20_000
    assert widths == [1.0]
