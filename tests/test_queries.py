"""Jobs over the smallest data folder, checked against DuckDB SQL and against their stated laws."""

import os

import duckdb
import pytest

from pharos.plans import common, dataset, ingest, parsing, reports
from pharos.plans.reports import WIDE_TRIAL_LINES_SQL
from pharos.sources.landing import LAND_TRIAL_LINES_SQL
from pharos.spec import FULL_COLUMNS


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("trial_lines", "safety_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_land_trial_lines_matches_sql(spark, smallest):
    got = sorted((r.line_id, r.raw_csv) for r in parsing.land_trial_lines(spark, smallest).collect())
    want = sorted((r[0], r[1]) for r in _duck(smallest, LAND_TRIAL_LINES_SQL))
    assert got == want


def test_width_check_matches_sql(spark, smallest):
    checks = {r.check: r for r in reports.validate_inputs(spark, smallest).collect()}
    assert checks["trial_width"].failing == _duck(smallest, WIDE_TRIAL_LINES_SQL)[0][0]
    assert checks["safety_json"].passed and checks["trials_not_empty"].passed


def test_build_laws(spark, smallest):
    ready = common.ml_ready_full(spark, smallest)
    n = ready.count()
    by_age = dataset.severity_by_age_group(spark, smallest).collect()
    assert sum(r.events for r in by_age) == n and len(by_age) <= 15
    assert set(r.Severity for r in by_age) <= {"Mild", "Moderate", "Severe"}
    assert ready.columns == FULL_COLUMNS
    stages = {r.stage: r.rows for r in reports.stage_counts(spark, smallest).collect()}
    assert stages["ml_ready"] == n and stages["joined"] >= n


def test_psa_replay_and_key_loss(spark, smallest):
    psa = ingest.ingest_trials_psa(spark, smallest)
    assert psa.count() > 0
    replay = ingest.replay_last_trial_load(spark, smallest).collect()
    assert all(r.StudyID is None or r.PatientID is None for r in replay)
    loss = ingest.psa_key_loss(spark, smallest).collect()
    assert all(r.rejected == r.staged - r.inserted and 0 <= r.rejected_new_drug <= r.rejected for r in loss)
    assert sum(r.inserted for r in loss) == ingest.ingest_safety_psa(spark, smallest).count()
