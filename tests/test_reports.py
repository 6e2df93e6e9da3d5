import pytest

from pharos.plans import reports
from pharos.spec import SAFETY_COLUMNS

SAFETY = "file_name string, " + ", ".join(f"{c} string" for c in SAFETY_COLUMNS)


def _event(file_name="s3://raw/site-1/a.jsonl", **fields):
    base = {"StudyID": "S", "PatientID": "P1", "DrugName": "D", "EventType": "Rash", "Severity": "Mild", "EventDurationDays": "3",
            "Hospitalized": "false"}
    return (file_name, *({**base, **fields}[c] for c in SAFETY_COLUMNS))


def test_site_severity_counts_copies_once(spark):
    # Made-up events for the test.
    rows = [_event(), _event(Severity="MILD"), _event(Severity="severe"), _event(Severity="Unknown"), _event(PatientID=None),
            _event(EventDurationDays="400"), _event("s3://raw/site-2/b.jsonl", Severity=None), _event("plain.jsonl")]
    got = {r.site: tuple(r)[1:] for r in reports.site_severity(spark.createDataFrame(rows, SAFETY)).collect()}
    assert got == {"site-1": (6, 3, 2, 1, 0.5), "site-2": (1, 1, 0, 0, None), None: (1, 1, 1, 0, 0.0)}


def test_event_incidence_against_other_drugs(spark):
    # Made-up enrolments and events for the test.
    enrolments = spark.createDataFrame(
        [("S", "P1", "D"), ("S", "P2", "D"), ("S", "P3", "E"), ("S", "P4", "E"), ("S", "P5", "E"), ("S", "P6", "E"), ("T", "P1", "D")],
        "StudyID string, PatientID string, DrugName string")
    rows = [_event(), _event(EventType=" rash\t"), _event(PatientID="P3", DrugName="E"), _event(StudyID="T"), _event(EventType=" "),
            _event(EventType=None), _event(PatientID="P9")]
    got = {(r.StudyID, r.DrugName): tuple(r)[2:] for r in reports.event_incidence(enrolments, spark.createDataFrame(rows, SAFETY)).collect()}
    assert got[("S", "D")] == ("rash", 2, 1, 0.5, 4, 1, pytest.approx(2.0))
    assert got[("S", "E")] == ("rash", 4, 1, 0.25, 2, 1, pytest.approx(0.5))
    assert got[("T", "D")] == ("rash", 1, 1, 1.0, 0, 0, None)
    assert len(got) == 3
