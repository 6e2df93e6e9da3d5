"""Reading the raw input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("trial_lines", "safety_lines", "score_requests", "dataset_spec")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
