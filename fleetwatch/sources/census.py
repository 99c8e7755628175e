"""Landing, verification and cleaning of raw census text files.

The landed files arrive as a table of text lines (file name, line number, line). From
it we verify each file against a manifest of SHA-256 digests, split records into
named text fields, and build the clean, labelled development and holdout tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..contract import CENSUS, ColumnRules, DROPPED_COLUMNS, MISSING_CATEGORY, MISSING_MARKER, NEGATIVE_LABEL, POSITIVE_LABEL, RAW_COLUMNS, TARGET
from ..functions.columns import parse_decimal

LOGIC_VERSION = "ingest-2"
WHITE_SPACE = " \t\n\x0b\f\r"


def _source_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"(?:^|/)(development|holdout)/", 1)


def _record_lines(lines: DataFrame) -> DataFrame:
    """Lines that can hold a record: non-blank, no banner, a non-blank first field."""
    first = F.btrim(F.substring_index("line", ",", 1), F.lit(WHITE_SPACE))
    return lines.where(
        (F.btrim("line", F.lit(WHITE_SPACE)) != "")
        & ~F.col("line").startswith("|")
        & (first != "")
    )


def read_raw_lines(lines: DataFrame, contract: ColumnRules = CENSUS) -> DataFrame:
    """Record lines split on ',' into the named raw fields, as text.

    Leading white space is removed from each field and trailing white space kept, as a
    headerless comma-space reader does. ``n_fields`` is the true field count; missing
    trailing fields are null and extra ones are not returned.
    """
    fields = [F.ltrim(F.get("_parts", F.lit(i)), F.lit(WHITE_SPACE)).alias(name) for i, name in enumerate(RAW_COLUMNS)]
    split_once = _record_lines(lines).select("line_id", "file_name", "line_no", F.explode(F.array(F.split("line", ","))).alias("_parts"))
    return split_once.select("line_id", "file_name", "line_no", F.size("_parts").cast("int").alias("n_fields"), *fields)


def _file_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Incremental SHA-256 of each file over its lines in line_no order.

    Rows arrive sorted by (file_name, line_no) within the partition, so one hash object
    is live at a time and memory stays at one Arrow batch.
    """
    current, hasher, count = None, None, 0
    out = []
    for pdf in batches:
        for name, line in zip(pdf["file_name"], pdf["line"]):
            if name != current:
                if current is not None:
                    out.append((current, hasher.hexdigest(), count))
                current, hasher, count = name, hashlib.sha256(), 0
            hasher.update(line.encode("utf-8"))
            hasher.update(b"\n")
            count += 1
    if current is not None:
        out.append((current, hasher.hexdigest(), count))
    yield pd.DataFrame(out, columns=["file_name", "observed_sha256", "observed_lines"])


def landed_digests(lines: DataFrame) -> DataFrame:
    """One row per landed file: its SHA-256 and line count, rebuilt from the line table."""
    return (
        lines.select("file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .mapInPandas(_file_digests, "file_name string, observed_sha256 string, observed_lines long")
    )


def verify_landing_files(lines: DataFrame, manifest: DataFrame, strict: bool = True) -> DataFrame:
    """Each manifest row checked against the landed content: ok, mismatch or missing."""
    digests = landed_digests(lines.join(manifest.select("file_name").distinct(), "file_name", "left_semi"))
    status = (
        F.when(F.col("observed_sha256").isNull(), "missing")
        .when(F.lower("observed_sha256") == F.lower("expected_sha256"), "ok")
        .otherwise("mismatch")
    )
    passed = F.when(F.col("status") == "ok", True).when(F.col("status") == "missing", False).otherwise(F.lit(not strict))
    return (
        manifest.select("file_name", F.col("sha256").alias("expected_sha256"))
        .join(digests, "file_name", "left")
        .select("file_name", "expected_sha256", "observed_sha256",
                F.coalesce("observed_lines", F.lit(0)).cast("long").alias("observed_lines"),
                status.alias("status"))
        .withColumn("passed", passed)
    )


def _clean_fields(raw: DataFrame, contract: ColumnRules) -> DataFrame:
    """Trim, map '?' to the missing level, read numerics, strip label dots.

    The fields are generated as one row, so conditions on them read the finished values; else
    each condition would read the text again.
    """
    cols = [F.col("line_id"), F.col("file_name"), F.col("line_no"), _source_of(F.col("file_name")).alias("source"),
            F.col("n_fields")]
    for f in contract.names:
        v = F.btrim(F.col(f), F.lit(WHITE_SPACE))
        if f in contract.bounds:
            cols.append(parse_decimal(v).alias(f))
        elif MISSING_CATEGORY in contract.levels[f]:
            cols.append(F.when(v == MISSING_MARKER, F.lit(MISSING_CATEGORY)).otherwise(v).alias(f))
        else:
            cols.append(v.alias(f))
    target = F.regexp_replace(F.btrim(F.col(TARGET), F.lit(WHITE_SPACE)), r"\.+$", "")
    cols.append(target.alias(TARGET))
    return raw.select(F.inline(F.array(F.struct(*cols))))


def ingest_census(lines: DataFrame, contract: ColumnRules = CENSUS) -> tuple[DataFrame, DataFrame]:
    """Clean labelled records and the quarantined record lines.

    Returns ``(clean, quarantine)``. A record line with a field count other than the
    contract's, or a label that is neither class, is quarantined with its reason.
    Repeated lines are kept, each as its own row.
    """
    cleaned = _clean_fields(read_raw_lines(lines, contract), contract)
    n_raw = len(RAW_COLUMNS)
    t = F.col(TARGET)
    reason = (
        F.when(F.col("n_fields") != n_raw, F.concat(F.lit("field_count:"), F.col("n_fields").cast("string")))
        .when(t.isNull() | ~t.isin(POSITIVE_LABEL, NEGATIVE_LABEL), F.lit("unknown_label"))
    )
    tagged = cleaned.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).select(
        "line_id", "source", *contract.names, TARGET,
        F.when(t == POSITIVE_LABEL, 1).otherwise(0).cast("int").alias("label"))
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "line_id", "file_name", "line_no", F.col("_reason").alias("reason"))
    return clean, quarantine


def clean_census(lines: DataFrame, contract: ColumnRules = CENSUS) -> DataFrame:
    """The clean labelled table of ``ingest_census`` alone."""
    return ingest_census(lines, contract)[0]


def _json_str(col: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(col, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def dataset_version(lines: DataFrame, manifest: DataFrame, contract: ColumnRules = CENSUS) -> DataFrame:
    """Content identity of the landed dataset and its clean row counts per source.

    The id hashes the sorted file digests together with the cleaning rules, so the same
    files give the same id in any order or partitioning.
    """
    digests = landed_digests(lines.join(manifest.select("file_name").distinct(), "file_name", "left_semi"))
    files = digests.agg(
        F.array_sort(F.collect_list(F.struct("file_name", "observed_sha256"))).alias("entries"))
    dropped = ", ".join(f'"{c}"' for c in DROPPED_COLUMNS)
    files_json = F.concat(F.lit("{"), F.array_join(F.transform(
        "entries", lambda e: F.concat(_json_str(e["file_name"]), F.lit(": "), _json_str(e["observed_sha256"]))), ", "),
        F.lit("}"))
    text = F.concat(
        F.lit(f'{{"dropped": [{dropped}], "files": '), files_json,
        F.lit(f', "logic": "{LOGIC_VERSION}", "missing_category": "{MISSING_CATEGORY}"}}'))
    counts = clean_census(lines, contract).groupBy().agg(
        F.count_if(F.col("source") == "development").alias("n_development"),
        F.count_if(F.col("source") == "holdout").alias("n_holdout"))
    fingerprint = F.sha2(text, 256)
    # both sides are one-row aggregates
    one = F.lit(1).alias("_one")
    return files.select("*", one).join(counts.select("*", one), "_one").select(
        F.concat(F.lit(f"census-{LOGIC_VERSION}-"), F.substring(fingerprint, 1, 12)).alias("dataset_id"),
        F.lit(LOGIC_VERSION).alias("logic_version"),
        fingerprint.alias("fingerprint"),
        F.map_from_entries(F.transform("entries", lambda e: F.struct(e["file_name"], e["observed_sha256"]))).alias("files"),
        F.col("n_development").cast("long"), F.col("n_holdout").cast("long"),
    )


def write_ingested(clean: DataFrame, quarantine: DataFrame, version: DataFrame, out_dir: str) -> None:
    """Write clean tables partitioned by source, the quarantine, and the version row."""
    clean.write.mode("overwrite").partitionBy("source").parquet(f"{out_dir}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    version.write.mode("overwrite").parquet(f"{out_dir}/dataset_version")
