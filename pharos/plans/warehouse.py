"""Jobs over tables that outlive a run: the recurring refresh, and the comparison of the sources they can be fed from."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.operators import clean, features, fs, snapshots
from pharos.operators.incremental import LayeredTables
from pharos.plans import common
from pharos.session import workspace
from pharos.sources import datasets, landing, safety, trials
from pharos.spec import FULL_COLUMNS, SAFETY_COLUMNS, SAFETY_OPTIONAL, SAFETY_PSA_KEYS, TRIAL_PSA_KEYS

MART_VIEW = "ml_ready_warehouse"
SOURCES = ("database", "files")
TRIAL_FILE_ORDER = ["created_at", "file_name", "line_no"]


def _table_paths(root: str) -> dict[str, str]:
    return {"trials_staging": f"{root}/staging/trials", "trials_persistent": f"{root}/psa/trials",
            "safety_staging": f"{root}/staging/safety", "safety_persistent": f"{root}/psa/safety",
            "mart": f"{root}/mart/ml_ready", "mart_history": f"{root}/mart/history"}


def table_sizes(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows of each warehouse table; 0 for one that does not exist. One that cannot be read fails the job."""
    return {name: spark.read.parquet(path).count() if fs.exists(spark, path) else 0 for name, path in _table_paths(root).items()}


def _loaded(layers: LayeredTables, landed: DataFrame) -> DataFrame:
    """The persistent table after the newly landed rows, which may be none."""
    if not landed.isEmpty():
        layers.apply_load(landed)
    exists = fs.exists(layers.spark, layers.psa_path)
    return layers.psa().select(*landed.columns) if exists else landed.limit(0)


def refresh(spark: SparkSession, root: str, trial_lines: DataFrame, safety_lines: DataFrame, at: datetime) -> None:
    """One run over newly landed lines: load them into the tables under ``root``, rebuild the lean dataset from the
    persistent tables, replace the mart and its view, and append the build to the history, stamped ``at``."""
    paths = _table_paths(root)
    t = _loaded(LayeredTables(spark, root, "trials", TRIAL_PSA_KEYS), trials.parse_trial_lines(landing.land_trial_lines(trial_lines)))
    s = _loaded(LayeredTables(spark, root, "safety", SAFETY_PSA_KEYS), safety.parse_safety_records(
        landing.land_safety_records(safety_lines), SAFETY_COLUMNS + SAFETY_OPTIONAL))
    rows = features.derive_features_lean(features.join_on_keys(clean.clean_trials_lean(t), clean.clean_safety_lean(s)))
    snapshots.append_history(snapshots.publish_mart(rows, paths["mart"], MART_VIEW, at), paths["mart_history"])


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A refresh for each calendar year of landing times (UTC), with the size of every table before and after.

    ``root`` may hold the tables of earlier runs; by default a new warehouse is begun.
    """
    root = root or workspace(spark, "warehouse")
    lines = common.trial_lines(spark, data_dir), common.safety_lines(spark, data_dir)
    year = F.year(F.to_utc_timestamp("created_at", spark.conf.get("spark.sql.session.timeZone")))
    runs = (lines[0].select("created_at").union(lines[1].select("created_at")).groupBy(year.alias("year"))
            .agg(F.max(F.unix_micros("created_at")).alias("last")).orderBy("year").collect())
    sizes, report = table_sizes(spark, root), []
    for run in runs:
        before = sizes
        refresh(spark, root, *(df.filter(year == run.year) for df in lines),
                datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=run.last))
        sizes = table_sizes(spark, root)
        report += [(run.year, name, before[name], n if name == "mart" else n - before[name], n) for name, n in sizes.items()]
    return spark.createDataFrame(report, "run_year int, table_name string, rows_before long, rows_written long, rows_after long")


def cleaned(spark: SparkSession, data_dir: str, dataset: str, source: str, fmt: str) -> DataFrame:
    """Cleaned enrolments (``trials``) or events (``safety``) from landed tables or files; names in any case."""
    source = source.strip().lower()
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; use one of {SOURCES}")
    datasets.check_format(dataset, fmt)
    if dataset == "trials":
        lines = common.trial_lines(spark, data_dir)
        if source == "files":
            return clean.clean_trials_full(trials.read_trial_files(lines), order=TRIAL_FILE_ORDER, ids=())
        return clean.clean_trials_full(trials.split_trial_lines(landing.land_trial_lines(lines)), ids=())
    lines = common.safety_lines(spark, data_dir)
    return clean.clean_safety_full(safety.read_safety_files(lines) if source == "files"
                                   else safety.parse_safety_records(landing.land_safety_records(lines)))


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the dataset built from each pair of sources, and how many rows it lacks or adds.

    All pairs are compared with the build from the database alone, in one aggregation over their rows. The rows that
    differ are written under the run's folder, with their pair and how often they occur on either side.
    """
    root = workspace(spark, "reconcile")
    inputs = {}
    for dataset, fmt in datasets.FILE_FORMATS.items():
        for source in SOURCES:
            path = os.path.join(root, dataset, source)
            cleaned(spark, data_dir, dataset, source, fmt).write.parquet(path)
            inputs[dataset, source] = spark.read.parquet(path)
    pairs = [(t, s) for t in SOURCES for s in SOURCES]
    built = None
    for i, (t, s) in enumerate(pairs):
        rows = features.derive_features_full(features.join_on_keys(inputs["trials", t], inputs["safety", s])).withColumn("__pair", F.lit(i))
        built = rows if built is None else built.unionByName(rows)
    times = [F.count(F.when(F.col("__pair") == i, 1)) for i in range(len(pairs))]
    per_row = built.groupBy(*FULL_COLUMNS).agg(F.array(*[F.struct(
        F.lit(t).alias("trials_source"), F.lit(s).alias("safety_source"), n.alias("here"), times[0].alias("in_database"))
        for (t, s), n in zip(pairs, times)]).alias("__pairs"))
    per_row.select(*FULL_COLUMNS, F.inline("__pairs")).write.parquet(os.path.join(root, "compared"))
    compared = spark.read.parquet(os.path.join(root, "compared"))
    compared.filter("here <> in_database").write.parquet(os.path.join(root, "differences"))
    sums = compared.groupBy("trials_source", "safety_source").agg(
        F.sum("here").alias("rows"), F.sum(F.greatest(F.col("in_database") - F.col("here"), F.lit(0))).alias("missing"),
        F.sum(F.greatest(F.col("here") - F.col("in_database"), F.lit(0))).alias("extra"))
    # Pairs without any row are reported too.
    return spark.createDataFrame(pairs, "trials_source string, safety_source string").join(sums, ["trials_source", "safety_source"], "left").select(
        "trials_source", "safety_source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "missing", "extra")])
