"""Incremental ingest jobs: staging and insert-only persistent tables for enrolments and safety events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.operators.incremental import LayeredTables, first_load_inserts
from pharos.plans import common
from pharos.sources import landing, safety, trials
from pharos.spec import SAFETY_COLUMNS, SAFETY_OPTIONAL, SAFETY_PSA_KEYS, TRIAL_COLUMNS, TRIAL_PSA_KEYS

TRIALS_VIEW = "trials_psa_audit"
SAFETY_VIEW = "safety_psa_audit"


def staged_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.parsed_trials(spark, data_dir)


def staged_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed safety records with the seven fields and the optional report fields, as text."""
    landed = landing.land_safety_records(common.safety_lines(spark, data_dir))
    return safety.parse_safety_records(landed, SAFETY_COLUMNS + SAFETY_OPTIONAL)


def _loaded(spark: SparkSession, raw: DataFrame, staged: DataFrame, name: str, keys: list[str], view: str):
    layers = LayeredTables.in_workspace(spark, name, keys)
    psa = layers.backfill(staged, received=raw)
    layers.audit_view(view, columns=staged.columns)
    return layers, psa


def ingest_trials_psa(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enrolment loads through staging into the persistent table keyed by (StudyID, PatientID)."""
    _, psa = _loaded(spark, common.trial_lines(spark, data_dir), staged_trials(spark, data_dir), "trials",
                     TRIAL_PSA_KEYS, TRIALS_VIEW)
    return psa.select("line_id", *TRIAL_COLUMNS, "created_at")


def ingest_safety_psa(spark: SparkSession, data_dir: str) -> DataFrame:
    """All safety loads through staging into the persistent table keyed by (StudyID, PatientID, EventType)."""
    _, psa = _loaded(spark, common.safety_lines(spark, data_dir), staged_safety(spark, data_dir), "safety",
                     SAFETY_PSA_KEYS, SAFETY_VIEW)
    return psa.select("file_name", "created_at", "record_no", *SAFETY_COLUMNS, *SAFETY_OPTIONAL)


def ingest_trials_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment loads read as whole CSV files (own headers) into staging and the persistent table."""
    raw = common.trial_lines(spark, data_dir)
    staged = trials.read_trial_files(raw)
    _, psa = _loaded(spark, raw, staged, "trials_files", TRIAL_PSA_KEYS, TRIALS_VIEW + "_files")
    return psa.select("file_name", "created_at", "line_no", *TRIAL_COLUMNS)


def trials_psa(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persistent enrolment table after all loads (computed, not written)."""
    return first_load_inserts(staged_trials(spark, data_dir), TRIAL_PSA_KEYS)


def safety_psa(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persistent safety table after all loads (computed, not written)."""
    return first_load_inserts(staged_safety(spark, data_dir), SAFETY_PSA_KEYS)


def replay_last_trial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-apply the latest enrolment load to the loaded persistent table; return the rows it inserts."""
    staged = staged_trials(spark, data_dir)
    layers, _ = _loaded(spark, common.trial_lines(spark, data_dir), staged, "trials", TRIAL_PSA_KEYS, TRIALS_VIEW)
    last = staged.select(F.max("created_at")).scalar()
    inserted = layers.apply_load(staged.filter(F.col("created_at") == last))
    return inserted.select("line_id", *TRIAL_COLUMNS)


def psa_key_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per safety load: staged, inserted and rejected records, and rejections that were a new drug."""
    staged = staged_safety(spark, data_dir)
    k3, k4 = SAFETY_PSA_KEYS, SAFETY_PSA_KEYS + ["DrugName"]
    complete3 = F.col("StudyID").isNotNull() & F.col("PatientID").isNotNull() & F.col("EventType").isNotNull()
    first3 = staged.filter(complete3).groupBy(*k3).agg(F.min("created_at").alias("__f3"))
    tagged = staged.join(first3, on=k3, how="left").withColumn(
        "__in", ~complete3 | (F.col("created_at") == F.col("__f3")))
    first4 = (tagged.filter(F.col("__in") & complete3 & F.col("DrugName").isNotNull())
              .groupBy(*k4).agg(F.min("created_at").alias("__f4")))
    tagged = tagged.join(first4, on=k4, how="left")
    new_drug = ~F.col("__in") & (F.col("__f4").isNull() | (F.col("__f4") >= F.col("created_at")))
    out = tagged.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count(F.when(F.col("__in"), 1)).alias("inserted"),
        F.count(F.when(new_drug, 1)).alias("rejected_new_drug"),
    )
    return out.select("created_at", "staged", "inserted", (F.col("staged") - F.col("inserted")).alias("rejected"),
                      "rejected_new_drug")


def psa_load_time_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit view of the persistent safety table with the time of the read as ``load_time``."""
    _loaded(spark, common.safety_lines(spark, data_dir), staged_safety(spark, data_dir), "safety", SAFETY_PSA_KEYS,
            SAFETY_VIEW)
    return spark.table(SAFETY_VIEW)
