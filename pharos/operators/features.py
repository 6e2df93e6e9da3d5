"""Join and feature derivation of the ML-ready dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharos.functions.bins import bin_right_closed, membership_flag, threshold_flag
from pharos.operators.clean import drop_missing, normalize_severity
from pharos.spec import (
    AGE_BINS, BMI_BINS, CRITICAL_EVENTS, FULL_COLUMNS, HIGH_BIOMARKER, HIGH_DOSAGE, JOIN_KEYS, LEAN_COLUMNS,
    REQUIRED_MEASURES, TRIAL_COLUMNS,
)

EVENT_COLUMNS = ["EventType", "Severity", "EventDurationDays", "Hospitalized"]


def join_on_keys(trials: DataFrame, safety: DataFrame, keys: list[str] = JOIN_KEYS) -> DataFrame:
    """Inner equi-join of enrolments (one row per key) to events (many per key); keys appear once.

    Spark chooses the strategy: broadcast when adaptive execution measures one side as small, otherwise a
    sort-merge join whose skewed partitions (a hot study) are split by the skew-join rule.
    """
    trial_cols = [c for c in trials.columns if c not in keys and c != "line_id"]
    event_cols = [c for c in EVENT_COLUMNS if c in safety.columns]
    return trials.join(safety, on=keys, how="inner").select(*keys, *trial_cols, *event_cols)


def age_group(col: str = "Age"):
    return bin_right_closed(F.col(col), AGE_BINS)


def bmi_category(col: str = "BMI"):
    return bin_right_closed(F.col(col), BMI_BINS)


def risk_flags(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "HighBiomarker": threshold_flag(F.col("BiomarkerLevel"), HIGH_BIOMARKER),
        "HighDosage": threshold_flag(F.col("DosageMg"), HIGH_DOSAGE),
        "CriticalEvent": membership_flag(F.col("EventType"), CRITICAL_EVENTS),
    })


def derive_features_full(joined: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid labels, required measures, age and BMI bins and three flags; 22 columns (plus ``carry``)."""
    df = normalize_severity(joined)
    df = drop_missing(df, REQUIRED_MEASURES)
    df = risk_flags(df.withColumn("AgeGroup", age_group()).withColumn("BMI_Category", bmi_category()))
    return df.select(*FULL_COLUMNS, *carry)


def derive_features_lean(joined: DataFrame) -> DataFrame:
    """Valid labels, required measures and two threshold flags; 18 columns."""
    df = drop_missing(joined, ["Severity"])
    df = normalize_severity(df)
    df = drop_missing(df, REQUIRED_MEASURES)
    df = df.withColumns({
        "HighBiomarker": threshold_flag(F.col("BiomarkerLevel"), HIGH_BIOMARKER),
        "HighDosage": threshold_flag(F.col("DosageMg"), HIGH_DOSAGE),
    })
    return df.select(*LEAN_COLUMNS)


__all__ = ["join_on_keys", "derive_features_full", "derive_features_lean", "risk_flags", "age_group",
           "bmi_category", "TRIAL_COLUMNS"]
