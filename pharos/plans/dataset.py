"""Cleaning, join and feature jobs of the full build, each as a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.operators import clean, features
from pharos.plans import common
from pharos.spec import JOIN_KEYS


def _build(spark: SparkSession, data_dir: str) -> common.FullBuild:
    return common.full_build(common.trial_lines(spark, data_dir), common.safety_lines(spark, data_dir))


def clean_trials_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).trials_clean


def clean_safety_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).safety_clean


def join_trials_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).joined


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).trials_clean.select("line_id", "Age", features.age_group().alias("AgeGroup"))


def bmi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = common.parsed_trials(spark, data_dir)
    numbers = clean.coerce_numeric(parsed, ["BMI"])
    return numbers.select("line_id", "BMI", features.bmi_category().alias("BMI_Category"))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = features.risk_flags(_build(spark, data_dir).joined)
    return flagged.select(*JOIN_KEYS, "EventType", "BiomarkerLevel", "DosageMg", "HighBiomarker", "HighDosage",
                          "CriticalEvent")


def derive_features_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build(spark, data_dir).ml_ready


def severity_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid safety events are there for each severity and age group (null group included)?"""
    ready = common.ml_ready_full(spark, data_dir)
    return ready.groupBy("Severity", "AgeGroup").agg(F.count(F.lit(1)).alias("events"))
