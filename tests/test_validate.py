from pyspark.sql import functions as F

from fleetwatch.operators import validate

from records import RECORD

GOOD = (*[float(v) if isinstance(v, int) else v for v in RECORD.values()], "<=50K", 0)
SCHEMA = ("age double, workclass string, education_num double, marital_status string, occupation string, "
          "relationship string, race string, sex string, capital_gain double, capital_loss double, "
          "hours_per_week double, native_country string, income string, label int")


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _clean_rows(n=60):
    rows = []
    for i in range(n):
        r = list(GOOD)
        r[0] = 17.0 + i % 70
        r[10] = 1.0 + i % 90
        r[2] = 1.0 + i % 16
        if i % 4 == 0:
            r[12], r[13] = ">50K", 1
            r[9] = float(i)
        rows.append(tuple(r))
    return rows


def test_clean_table_passes(spark):
    report = validate.validate_training_data(_frame(spark, _clean_rows()))
    assert [r.check for r in report.collect()] == ["none"] and report.first().ok


def test_corruptions_fire(spark):
    rows = _clean_rows()
    bad = list(rows[1])
    bad[0] = 150.0          # out of range
    bad[7] = "__missing__"  # not allowed for sex
    rows[1] = tuple(bad)
    rows[2] = tuple(None if i == 4 else v for i, v in enumerate(rows[2]))  # a null occupation
    checks = {(r.check, r.feature) for r in validate.validate_training_data(_frame(spark, rows)).collect()}
    assert ("range.above_maximum", "age") in checks
    assert ("categories.unknown_level", "sex") in checks
    assert ("missing.nulls", "occupation") in checks


def test_missing_level_allowed_only_where_nullable(spark):
    r = list(GOOD)
    r[4] = "__missing__"
    df = _frame(spark, [tuple(r)]).withColumn("source", F.lit("x"))
    assert validate.check_levels(df, ["source"]).count() == 0


def test_duplicates_warn_only(spark):
    rows = _clean_rows(40)
    df = _frame(spark, rows + rows)
    report = validate.validate_training_data(df)
    dup = [r for r in report.collect() if r.check == "duplicates.rate"]
    assert dup and dup[0].severity == "warning" and report.first().ok


def test_leakage_of_label_copy(spark):
    rows = [tuple(list(r[:9]) + [float(r[13]) * 1000.0] + list(r[10:])) for r in _clean_rows()]
    lk = {r.feature: r for r in validate.leakage_auc(_frame(spark, rows)).collect()}
    assert lk["capital_loss"].leak and lk["capital_loss"].strength == 1.0
    assert not lk["age"].leak


def test_empty_frame_is_one_error(spark):
    report = validate.validate_training_data(_frame(spark, []))
    rows = report.collect()
    assert len(rows) == 1 and rows[0].check == "data.empty" and not rows[0].ok
