"""Dataset specification of the clinical-trial safety preset.

Column names, null tokens, label values and thresholds live here so that every operator takes them as
arguments and the preset is one object among possible others.
"""

from __future__ import annotations

# Columns of an enrolment (trials) record, in file order.
TRIAL_COLUMNS = [
    "StudyID", "PatientID", "DrugName", "Age", "Gender", "WeightKg", "HeightCm", "BMI",
    "DosageMg", "BiomarkerLevel", "AdverseEventFlag", "EnrolledDate",
]
# Legacy header names and the current name they stand for.
TRIAL_ALIASES = {"EventDate": "EnrolledDate"}
# Enrolment fields that are numbers.
TRIAL_NUMERIC = ["Age", "WeightKg", "HeightCm", "BMI", "DosageMg", "BiomarkerLevel", "AdverseEventFlag"]

# Business fields of a safety event.
SAFETY_COLUMNS = ["StudyID", "PatientID", "DrugName", "EventType", "Severity", "EventDurationDays", "Hospitalized"]
# Optional fields kept by the incremental safety ingest.
SAFETY_OPTIONAL = ["ReportID", "ReportedAt", "Source", "Narrative"]

JOIN_KEYS = ["StudyID", "PatientID", "DrugName"]
TARGET = "Severity"
# Keys of the insert-only persistent tables.
TRIAL_PSA_KEYS = ["StudyID", "PatientID"]
SAFETY_PSA_KEYS = ["StudyID", "PatientID", "EventType"]

# Text that stands for a missing field in received CSV (matched exactly, no trimming).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Valid severity labels, in ascending order.
SEVERITY_LABELS = ["Mild", "Moderate", "Severe"]
# Event types flagged as critical (exact text).
CRITICAL_EVENTS = ["Cardiac Arrest", "Respiratory Failure", "Seizure"]

# Right-closed bins: (lower, upper] -> label.
AGE_BINS = [(0.0, 45.0, "Young"), (45.0, 60.0, "Middle"), (60.0, 75.0, "Senior"), (75.0, 100.0, "Elderly")]
BMI_BINS = [(0.0, 18.5, "Underweight"), (18.5, 25.0, "Normal"), (25.0, 30.0, "Overweight"), (30.0, 100.0, "Obese")]

BMI_RANGE = (15.0, 50.0)
MAX_EVENT_DAYS = 365.0
HIGH_BIOMARKER = 220.0
HIGH_DOSAGE = 130.0
# Measures a row must have after the join.
REQUIRED_MEASURES = ["Age", "BMI", "DosageMg", "BiomarkerLevel"]

# Time zone in which mart load times are shown.
MART_TIME_ZONE = "Asia/Kolkata"
MIN_ACCURACY = 0.85
TEST_SHARE = 0.3
SPLIT_SEED = 42

# Column order of the full ML-ready dataset (22 columns).
FULL_COLUMNS = TRIAL_COLUMNS + ["EnrollmentDays", "EventType", "Severity", "EventDurationDays", "Hospitalized",
                                "AgeGroup", "HighBiomarker", "HighDosage", "CriticalEvent", "BMI_Category"]
# Column order of the lean ML-ready dataset (18 columns).
LEAN_COLUMNS = TRIAL_COLUMNS + ["EventType", "Severity", "EventDurationDays", "Hospitalized",
                                "HighBiomarker", "HighDosage"]
