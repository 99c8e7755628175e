"""Jobs over the landed census files: ingest, validation, splits, features, perturbations.

Each job takes a session and the folder holding the tables and returns a DataFrame;
steps that persist results take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import CENSUS, MISSING_CATEGORY, RAW_COLUMNS
from ..operators import features, perturb, split, validate
from ..session import read_table
from ..sources import census


def _is_holdout():
    return F.col("source") == "holdout"


def _is_development():
    return F.col("source") == "development"


def _lines(spark, root):
    return read_table(spark, root, "census_lines")


def _manifest(spark, root):
    return read_table(spark, root, "file_manifest")


def clean(spark: SparkSession, root: str) -> DataFrame:
    return census.clean_census(_lines(spark, root))


def ingest_census(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root)


def run_ingest(spark: SparkSession, root: str, out_dir: str, strict: bool = True) -> DataFrame:
    """Verify the landed files, then write clean tables, quarantine and dataset version.

    Raises when a listed file is missing or (in strict mode) altered.
    """
    checks = census.verify_landing_files(_lines(spark, root), _manifest(spark, root), strict)
    failed = [r["file_name"] for r in checks.where(~F.col("passed")).select("file_name").collect()]
    if failed:
        raise RuntimeError(f"landing verification failed for {failed}")
    good, quarantine = census.ingest_census(_lines(spark, root))
    version = census.dataset_version(_lines(spark, root), _manifest(spark, root))
    census.write_ingested(good, quarantine, version, out_dir)
    return version


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return census.read_raw_lines(_lines(spark, root))


def verify_landing_files(spark: SparkSession, root: str) -> DataFrame:
    return census.verify_landing_files(_lines(spark, root), _manifest(spark, root))


def dataset_version(spark: SparkSession, root: str) -> DataFrame:
    return census.dataset_version(_lines(spark, root), _manifest(spark, root))


def _raw_with_source(spark, root):
    raw = census.read_raw_lines(_lines(spark, root))
    return raw.withColumn("source", F.regexp_extract("file_name", r"(?:^|/)(development|holdout)/", 1))


def check_types(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw_with_source(spark, root).where(F.col("n_fields") == len(RAW_COLUMNS))
    return validate.check_types(raw)


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_nulls(clean(spark, root))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_ranges(clean(spark, root))


def check_levels(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_levels(clean(spark, root))


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_duplicates(clean(spark, root))


def check_target(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_target(_raw_with_source(spark, root))


def check_structure(spark: SparkSession, root: str) -> DataFrame:
    return validate.check_structure(census.read_raw_lines(_lines(spark, root)), _lines(spark, root))


def leakage_auc(spark: SparkSession, root: str) -> DataFrame:
    return validate.leakage_auc(clean(spark, root).where(_is_development()))


def validate_training_data(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_training_data(clean(spark, root).where(_is_development()))


def build_training_split(spark: SparkSession, root: str) -> DataFrame:
    return split.build_training_split(clean(spark, root)).select("line_id", "split", "label")


def _assigned(spark, root):
    return split.build_training_split(clean(spark, root))


def split_manifest(spark: SparkSession, root: str) -> DataFrame:
    ds_id = census.dataset_version(_lines(spark, root), _manifest(spark, root)).select("dataset_id").first()[0]
    return split.split_manifest(_assigned(spark, root), ds_id)


def row_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    return split.row_fingerprints(clean(spark, root))


def overlap_report(spark: SparkSession, root: str) -> DataFrame:
    # the report groups the split in several ways: assign it once
    return split.overlap_report(_assigned(spark, root).checkpoint(), clean(spark, root).where(_is_development()))


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    return features.derive_features(clean(spark, root)).select(
        "line_id", "net_capital", "has_capital_flow", "log_capital_gain", "hours_band")


def _dev_holdout(spark, root):
    c = features.derive_features(clean(spark, root))
    return c.where(_is_development()), c.where(_is_holdout())


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    dev, hold = _dev_holdout(spark, root)
    return features.ordinal_encode(dev, hold)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    dev, hold = _dev_holdout(spark, root)
    return features.standardize(dev, hold)


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    dev, hold = _dev_holdout(spark, root)
    return features.one_hot_encode(dev, hold)


def _holdout(spark, root):
    return clean(spark, root).where(_is_holdout())


def shift_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Small-drift scenario: hours per week +3 within 1-99 on an exact 12% of holdout rows."""
    return perturb.shift_numeric(_holdout(spark, root), "hours_per_week", "add", 3, 1, 99, fraction=0.12, seed=7)


def weighted_resample(spark: SparkSession, root: str) -> DataFrame:
    """Occupation shift: managers and professionals drawn with weight 4."""
    w = F.when(F.col("occupation").isin("Exec-managerial", "Prof-specialty"), 4.0).otherwise(1.0)
    return perturb.weighted_resample(_holdout(spark, root), w, seed=7)


def inject_missing(spark: SparkSession, root: str) -> DataFrame:
    """Schema-break scenario: occupation dropped, hours per week nulled on an exact 30% of rows."""
    out = perturb.inject_missing(_holdout(spark, root), "occupation", "hours_per_week", 0.3, seed=7)
    return out.select("line_id", "hours_per_week", "age", "workclass", "native_country")


def relabel(spark: SparkSession, root: str) -> DataFrame:
    return perturb.relabel(_holdout(spark, root), seed=7)


def rebalance_classes(spark: SparkSession, root: str) -> DataFrame:
    return perturb.rebalance_classes(_holdout(spark, root), seed=7)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return; the tests compare
# each job with it over the same tables.

def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


_RAW_FIELDS = ",\n  ".join(
    f"CASE WHEN len(parts) >= {i + 1} THEN regexp_replace(parts[{i + 1}], '^\\s+', '') END AS {c}"
    for i, c in enumerate(RAW_COLUMNS))

RAW_LINES_SQL = f"""
WITH l AS (
  SELECT *, string_split(line, ',') AS parts FROM census_lines
  WHERE {_trim_sql('line')} <> '' AND NOT starts_with(line, '|')
    AND {_trim_sql("string_split(line, ',')[1]")} <> '')
SELECT line_id, file_name, line_no, CAST(len(parts) AS INTEGER) AS n_fields,
  {_RAW_FIELDS}
FROM l
"""


def _clean_col(f) -> str:
    t = _trim_sql(f)
    if f in CENSUS.bounds:
        return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({t} AS DOUBLE) END AS {f}")
    if MISSING_CATEGORY in CENSUS.levels[f]:
        return f"CASE WHEN {t} = '?' THEN '__missing__' ELSE {t} END AS {f}"
    return f"{t} AS {f}"


CLEAN_CENSUS_SQL = f"""
WITH raw AS ({RAW_LINES_SQL}),
c AS (
  SELECT line_id, regexp_extract(file_name, '(?:^|/)(development|holdout)/', 1) AS source, n_fields,
    {", ".join(_clean_col(f) for f in CENSUS.names)},
    regexp_replace({_trim_sql('income')}, '\\.+$', '') AS income
  FROM raw)
SELECT line_id, source, {", ".join(CENSUS.names)}, income,
  CAST(CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS INTEGER) AS label
FROM c WHERE n_fields = 15 AND income IN ('<=50K', '>50K')
"""

VERIFY_LANDING_FILES_SQL = """
WITH d AS (
  SELECT file_name, sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS observed_sha256,
         COUNT(*) AS observed_lines
  FROM census_lines GROUP BY file_name)
SELECT m.file_name, m.sha256 AS expected_sha256, d.observed_sha256,
  CAST(COALESCE(d.observed_lines, 0) AS BIGINT) AS observed_lines,
  CASE WHEN d.observed_sha256 IS NULL THEN 'missing'
       WHEN lower(d.observed_sha256) = lower(m.sha256) THEN 'ok' ELSE 'mismatch' END AS status,
  CASE WHEN d.observed_sha256 IS NULL THEN false WHEN lower(d.observed_sha256) = lower(m.sha256) THEN true
       ELSE false END AS passed
FROM file_manifest m LEFT JOIN d USING (file_name)
"""

CHECK_NULLS_SQL = f"""
WITH c AS ({CLEAN_CENSUS_SQL}),
n AS (
  {" UNION ALL ".join(
      f"SELECT source, '{f}' AS feature, COUNT(*) FILTER (WHERE {f} IS NULL"
      f"{' OR isnan(' + f + ')' if f in CENSUS.numeric else ''}) AS n_null FROM c GROUP BY source"
      for f in CENSUS.names)})
SELECT source, feature, 'missing.nulls' AS "check", 'error' AS severity, CAST(n_null AS BIGINT) AS n_null
FROM n WHERE n_null > 0
"""

CHECK_DUPLICATES_SQL = f"""
WITH c AS ({CLEAN_CENSUS_SQL}),
g AS (SELECT source, COUNT(*) AS k FROM c GROUP BY source, {", ".join(CENSUS.names)}, income),
a AS (SELECT source, SUM(k) AS rows, COUNT(*) AS distinct_rows FROM g GROUP BY source)
SELECT source, CAST(rows AS BIGINT) AS rows, CAST(rows - distinct_rows AS BIGINT) AS n_duplicates,
  ROUND((rows - distinct_rows) / rows, 6) AS rate, (rows - distinct_rows) / rows > 0.25 AS warn
FROM a
"""

DERIVE_FEATURES_SQL = f"""
WITH c AS ({CLEAN_CENSUS_SQL})
SELECT line_id, capital_gain - capital_loss AS net_capital,
  CAST(CASE WHEN COALESCE(capital_gain, 0) > 0 OR COALESCE(capital_loss, 0) > 0 THEN 1 ELSE 0 END AS INTEGER)
    AS has_capital_flow,
  CASE WHEN capital_gain IS NOT NULL THEN ln(1 + greatest(capital_gain, 0.0)) END AS log_capital_gain,
  CASE WHEN hours_per_week IS NULL OR isnan(hours_per_week) THEN 'nan' WHEN hours_per_week <= 34 THEN 'part_time'
       WHEN hours_per_week <= 44 THEN 'full_time' ELSE 'overtime' END AS hours_band
FROM c
"""

def _range_sql(n: str) -> str:
    lo, hi = CENSUS.bounds[n][0], CENSUS.bounds[n][1]
    return (f"SELECT source, '{n}' AS feature, 'range.below_minimum' AS check_id, CAST({lo} AS DOUBLE) AS bound, "
            f"MIN({n}) FILTER (WHERE {n} < {lo}) AS observed, COUNT(*) FILTER (WHERE {n} < {lo}) AS k "
            f"FROM c GROUP BY source UNION ALL "
            f"SELECT source, '{n}', 'range.above_maximum', CAST({hi} AS DOUBLE), "
            f"MAX({n}) FILTER (WHERE {n} > {hi}), COUNT(*) FILTER (WHERE {n} > {hi}) FROM c GROUP BY source")


CHECK_RANGES_SQL = (
    f"WITH c AS ({CLEAN_CENSUS_SQL}),\nv AS ("
    + " UNION ALL ".join(_range_sql(n) for n in CENSUS.numeric)
    + ')\nSELECT source, feature, check_id AS "check", bound, observed, CAST(k AS BIGINT) AS n_violations '
    "FROM v WHERE k > 0")

CHECK_TYPES_SQL = (
    f"WITH raw AS ({RAW_LINES_SQL}),\nr AS (SELECT *, regexp_extract(file_name, '(?:^|/)(development|holdout)/', 1) "
    "AS source FROM raw WHERE n_fields = 15),\nv AS ("
    + " UNION ALL ".join(
        f"SELECT source, '{n}' AS feature, COUNT(*) FILTER (WHERE {n} IS NOT NULL AND NOT regexp_full_match("
        f"regexp_replace({n}, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS k FROM r GROUP BY source" for n in CENSUS.numeric)
    + ')\nSELECT source, feature, \'types.numeric\' AS "check", \'error\' AS severity, '
    "CAST(k AS BIGINT) AS n_uncoercible FROM v WHERE k > 0")


def _unknown_sql(f) -> str:
    levels = ", ".join("'" + v.replace("'", "''") + "'" for v in CENSUS.levels[f])
    return f"SELECT source, '{f}' AS feature, {f} AS value FROM c WHERE {f} IS NOT NULL " \
           f"AND {f} NOT IN ({levels})"


CHECK_LEVELS_SQL = (
    f"WITH c AS ({CLEAN_CENSUS_SQL}),\nu AS (SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(_unknown_sql(n) for n in CENSUS.categorical)
    + '))\nSELECT source, feature, \'categories.unknown_level\' AS "check", CAST(COUNT(*) AS BIGINT) AS n_unknown, '
    "list_slice(list(value ORDER BY value), 1, 20) AS unknown FROM u GROUP BY source, feature")
