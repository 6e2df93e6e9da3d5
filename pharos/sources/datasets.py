"""Choosing a reader per dataset: files or database tables, by source and format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pharos.sources import safety, trials
from pharos.spec import SAFETY_COLUMNS, TRIAL_COLUMNS

# Format each dataset must arrive in when read from files.
FILE_FORMATS = {"trials": "csv", "safety": "json"}


def check_format(dataset: str, fmt: str) -> str:
    """Normalize a format name (case ignored) and fail when the dataset cannot be read in it."""
    fmt = (fmt or "").strip().lower()
    expected = FILE_FORMATS.get(dataset)
    if expected is None:
        raise ValueError(f"unknown dataset {dataset!r}")
    if fmt != expected:
        raise ValueError(f"{dataset} must be {expected}, not {fmt!r}")
    return fmt


def load_dataset(spark: SparkSession, dataset: str, source: str, fmt: str, location: str,
                 jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Read a dataset from files (``source='files'``) or a JDBC table (``source='db'``) into its columns."""
    source = (source or "").strip().lower()
    columns = TRIAL_COLUMNS if dataset == "trials" else SAFETY_COLUMNS
    if source == "files":
        fmt = check_format(dataset, fmt)
        return trials.scan_csv(spark, location, columns) if fmt == "csv" else safety.scan_jsonl(spark, location, columns)
    if source == "db":
        df = spark.read.format("jdbc").options(**(jdbc_options or {})).option("dbtable", location).load()
        return df
    raise ValueError(f"unknown source {source!r}; use 'files' or 'db'")
