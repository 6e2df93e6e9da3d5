"""Shared pieces of the jobs: raw inputs and the stages of the full and lean builds."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.operators import clean, features
from pharos.sources import landing, safety, tables, trials


def trial_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "trial_lines")


def safety_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "safety_lines")


def parsed_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed enrolment lines parsed with quotes honoured and null tokens mapped (no type conversion)."""
    return trials.parse_trial_lines(landing.land_trial_lines(trial_lines(spark, data_dir)))


def parsed_safety(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    """Landed safety records parsed into the expected fields (malformed records fail the job)."""
    landed = landing.land_safety_records(safety_lines(spark, data_dir))
    return safety.parse_safety_records(landed, fields) if fields else safety.parse_safety_records(landed)


@dataclass
class FullBuild:
    """Stages of the full build over landed lines."""

    trials_loaded: DataFrame
    safety_loaded: DataFrame
    trials_clean: DataFrame
    safety_clean: DataFrame
    joined: DataFrame
    ml_ready: DataFrame


def full_build(trial_raw: DataFrame, safety_raw: DataFrame) -> FullBuild:
    """Land, parse (split on commas; JSON objects), clean, join and derive features."""
    trials_loaded = trials.split_trial_lines(landing.land_trial_lines(trial_raw))
    safety_loaded = safety.parse_safety_records(landing.land_safety_records(safety_raw))
    return full_build_from(trials_loaded, safety_loaded)


def full_build_from(trials_loaded: DataFrame, safety_loaded: DataFrame) -> FullBuild:
    trials_clean = clean.clean_trials_full(trials_loaded)
    safety_clean = clean.clean_safety_full(safety_loaded)
    joined = features.join_on_keys(trials_clean, safety_clean)
    return FullBuild(trials_loaded, safety_loaded, trials_clean, safety_clean, joined,
                     features.derive_features_full(joined))


def written_build(build: FullBuild, root: str) -> FullBuild:
    """``build`` with its loaded and cleaned rows written under ``root`` and read back.

    Each stage then starts from the one before, and counting a written stage reads no rows.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(root, "stages", name)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    t_loaded, s_loaded = written(build.trials_loaded, "trials_loaded"), written(build.safety_loaded, "safety_loaded")
    loaded = full_build_from(t_loaded, s_loaded)
    t_clean, s_clean = written(loaded.trials_clean, "trials_clean"), written(loaded.safety_clean, "safety_clean")
    joined = features.join_on_keys(t_clean, s_clean)
    return FullBuild(t_loaded, s_loaded, t_clean, s_clean, joined, features.derive_features_full(joined))


def ml_ready_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the full build, without its side effects."""
    return full_build(trial_lines(spark, data_dir), safety_lines(spark, data_dir)).ml_ready


def latest_landing_time(spark: SparkSession, data_dir: str):
    """The latest landing time over both inputs; jobs pin their run clock to it so reruns agree."""
    t = trial_lines(spark, data_dir).select(F.max("created_at").alias("t"))
    s = safety_lines(spark, data_dir).select(F.max("created_at").alias("t"))
    micros = t.unionByName(s).select(F.unix_micros(F.max("t"))).first()[0]
    # Collected timestamps are naive times of the local zone, so the instant is carried as a number.
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)
