"""Cleaning operators: coercion, filters, first-row-per-key and exact-copy removal.

Both deduplications are aggregations, so Spark combines map-side before the shuffle: a key that holds a third
of all rows still sends one row per map task, never the whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharos.functions.dates import parse_date
from pharos.functions.numbers import to_number
from pharos.functions.text import title_case
from pharos.spec import (
    BMI_RANGE, JOIN_KEYS, MAX_EVENT_DAYS, SAFETY_COLUMNS, SEVERITY_LABELS, TRIAL_COLUMNS, TRIAL_NUMERIC,
)

LANDING_ORDER = ["created_at", "line_id"]


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Text to double for the listed columns that exist; unparseable text becomes null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: to_number(F.col(c)) for c in present})


def coerce_date(df: DataFrame, col: str = "EnrolledDate") -> DataFrame:
    return df.withColumn(col, parse_date(F.col(col))) if col in df.columns else df


def days_since_first(df: DataFrame, ts_col: str = "EnrolledDate", out: str = "EnrollmentDays") -> DataFrame:
    """Whole days since the earliest non-null ``ts_col`` of the whole input (0 everywhere when none).

    The minimum is a scalar subquery, computed once and attached to every row without a join or window.
    """
    if ts_col not in df.columns:
        return df.withColumn(out, F.lit(0))
    earliest = df.select(F.min(ts_col)).scalar()
    days = F.timestamp_diff("DAY", earliest, F.col(ts_col)).cast("int")
    return df.withColumn(out, F.when(earliest.isNull(), F.lit(0)).otherwise(days))


def filter_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Keep ``lo <= col <= hi``; null is dropped."""
    return df.filter(F.col(col).between(F.lit(lo), F.lit(hi)))


def filter_max_or_null(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Keep ``col <= limit``; null passes and stays null."""
    return df.filter(F.col(col).isNull() | (F.col(col) <= F.lit(limit)))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any listed column is null (an empty string is not null)."""
    return df.na.drop(subset=[c for c in cols if c in df.columns])


def dedupe_first(df: DataFrame, keys: list[str], order: list[str] = LANDING_ORDER) -> DataFrame:
    """Keep the whole first row per exact key, by ``order`` (which must be unique).

    ``min_by`` over the ordering struct is an aggregate, so it is combined map-side before shuffling.
    """
    rest = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("__first")[c].alias(c) for c in rest]).select(*df.columns)


def dedupe_rows(df: DataFrame, cols: list[str] | None = None, count_col: str | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal); optionally with the number of copies."""
    cols = cols or df.columns
    if count_col:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    return df.select(*cols).distinct()


def normalize_severity(df: DataFrame, col: str = "Severity", labels: list[str] = SEVERITY_LABELS) -> DataFrame:
    """Title-case the label and keep rows whose label is one of ``labels``."""
    return df.withColumn(col, title_case(F.col(col))).filter(F.col(col).isin(*labels))


def clean_trials_full(parsed: DataFrame, keys: list[str] = JOIN_KEYS, order: list[str] = LANDING_ORDER,
                      ids: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Full-profile enrolment cleaning, in this order: numbers, dates, day offset over all rows, BMI range,
    biomarker present, keys present, first row per key in landing order (``order``)."""
    df = coerce_numeric(parsed, TRIAL_NUMERIC)
    df = coerce_date(df)
    df = days_since_first(df)
    df = filter_range(df, "BMI", *BMI_RANGE)
    df = drop_missing(df, ["BiomarkerLevel"])
    df = drop_missing(df, keys)
    df = dedupe_first(df, keys, order)
    return df.select(*ids, *TRIAL_COLUMNS, "EnrollmentDays")


def clean_trials_lean(psa: DataFrame, keys: list[str] = JOIN_KEYS) -> DataFrame:
    """Lean-profile enrolment cleaning: numbers, keys present, first row per key; date kept as text."""
    df = coerce_numeric(psa.select("line_id", *TRIAL_COLUMNS, "created_at"), TRIAL_NUMERIC)
    df = drop_missing(df, keys)
    df = dedupe_first(df, keys)
    return df.select("line_id", *TRIAL_COLUMNS)


def clean_safety_full(parsed: DataFrame, keys: list[str] = JOIN_KEYS) -> DataFrame:
    """Full-profile safety cleaning: title-cased severity (no filter yet), duration coerced and capped,
    keys present, exact copies over the seven fields removed."""
    df = parsed.select(*SAFETY_COLUMNS).withColumn("Severity", title_case(F.col("Severity")))
    df = coerce_numeric(df, ["EventDurationDays"])
    df = filter_max_or_null(df, "EventDurationDays", MAX_EVENT_DAYS)
    df = drop_missing(df, keys)
    return dedupe_rows(df, SAFETY_COLUMNS)


def clean_safety_lean(psa: DataFrame, keys: list[str] = JOIN_KEYS) -> DataFrame:
    """Lean-profile safety cleaning: duration coerced and capped, keys present, exact copies removed;
    severity keeps its received text."""
    df = coerce_numeric(psa.select(*SAFETY_COLUMNS), ["EventDurationDays"])
    df = filter_max_or_null(df, "EventDurationDays", MAX_EVENT_DAYS)
    df = drop_missing(df, keys)
    return dedupe_rows(df, SAFETY_COLUMNS)
