"""Column expressions used across the library; all run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A finite decimal number as text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.expr("date_from_unix_date(0)") + F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_week(ts: Column) -> Column:
    """The Monday (UTC) of the week that holds ``ts``."""
    day = utc_day(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def epoch_window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def parse_decimal(text: Column) -> Column:
    """Trimmed text as a double when it is a finite decimal number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def round6(col: Column) -> Column:
    return F.round(col, 6)


def unit_hash(seed, key: Column) -> Column:
    """u(seed, key): a uniform number in [0, 1) fixed by seed and key alone.

    It is the first 13 hex digits of md5(seed ':' key) over 2^52, so it does not depend on
    partitioning or row order and any SQL engine with md5 can recompute it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))


def seeded_digest(seed, key: Column) -> Column:
    """Full md5 of seed and key, the tie-free ordering behind ``unit_hash``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def psi_term(cur_share: Column, ref_share: Column) -> Column:
    """(c - r) * ln(c / r) over shares raised to at least 1e-6."""
    c = F.greatest(cur_share, F.lit(1e-6))
    r = F.greatest(ref_share, F.lit(1e-6))
    return (c - r) * F.log(c / r)


def severity(psi: Column, warn: float = 0.1, alert: float = 0.25) -> Column:
    return F.when(psi >= alert, "alert").when(psi >= warn, "warn").otherwise("none")


def pos_inf() -> Column:
    return F.lit(float("inf"))
