"""Landing and parsing jobs over the raw line tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Landing jobs also write their landing table
(replacing earlier contents) under a run folder of the shared workspace and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.functions.dates import parse_date
from pharos.functions.numbers import to_number
from pharos.operators import clean
from pharos.plans import common
from pharos.session import workspace
from pharos.sources import landing, safety, trials
from pharos.spec import JOIN_KEYS, MAX_EVENT_DAYS, SAFETY_COLUMNS, TRIAL_COLUMNS, TRIAL_NUMERIC


def _replace_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def land_trial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land enrolment files: one stripped raw record per data line; writes the landing table."""
    landed = landing.land_trial_lines(common.trial_lines(spark, data_dir))
    return _replace_table(landed, os.path.join(workspace(spark, "landing"), "trial_lines"))


def land_safety_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land safety files: one raw JSON record per event, whatever the file layout; writes the landing table."""
    landed = landing.land_safety_records(common.safety_lines(spark, data_dir))
    return _replace_table(landed, os.path.join(workspace(spark, "landing"), "safety_records"))


def parse_trial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.parsed_trials(spark, data_dir)


def split_trial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.split_trial_lines(landing.land_trial_lines(common.trial_lines(spark, data_dir)))


def parse_safety_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.parsed_safety(spark, data_dir)


def read_trial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.read_trial_files(common.trial_lines(spark, data_dir))


def read_safety_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.read_safety_files(common.safety_lines(spark, data_dir))


def coerce_trial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = common.parsed_trials(spark, data_dir)
    return clean.coerce_numeric(parsed, TRIAL_NUMERIC).select("line_id", *JOIN_KEYS, *TRIAL_NUMERIC)


def parse_enrolled_date(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = common.parsed_trials(spark, data_dir)
    return parsed.select("line_id", F.col("EnrolledDate").alias("EnrolledDate_text"),
                         parse_date(F.col("EnrolledDate")).alias("EnrolledDate"))


def enrollment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = clean.coerce_date(common.parsed_trials(spark, data_dir))
    return clean.days_since_first(parsed).select("line_id", "EnrolledDate", "EnrollmentDays")


def normalize_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    records = common.parsed_safety(spark, data_dir)
    return clean.normalize_severity(records).select("file_name", "created_at", "record_no", "Severity")


def filter_bmi_range(spark: SparkSession, data_dir: str) -> DataFrame:
    numbers = clean.coerce_numeric(common.parsed_trials(spark, data_dir), ["BMI"])
    return clean.filter_range(numbers, "BMI", 15.0, 50.0).select("line_id", "BMI")


def filter_event_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    records = common.parsed_safety(spark, data_dir).withColumn("EventDurationDays", to_number(F.col("EventDurationDays")))
    return clean.filter_max_or_null(records, "EventDurationDays", MAX_EVENT_DAYS).select(
        "file_name", "created_at", "record_no", "EventDurationDays")


def dedupe_trials_first(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = clean.drop_missing(common.parsed_trials(spark, data_dir), JOIN_KEYS)
    return clean.dedupe_first(parsed, JOIN_KEYS).select("line_id", *TRIAL_COLUMNS, "created_at")


def dedupe_safety_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.dedupe_rows(common.parsed_safety(spark, data_dir), SAFETY_COLUMNS, count_col="n_copies")
