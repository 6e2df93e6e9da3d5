"""Data-quality and analytic reports over the built dataset and the parsed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pharos.functions.dates import parse_date
from pharos.functions.json_text import is_json_object
from pharos.functions.numbers import unusable_number
from pharos.functions.text import strip_ws, title_case
from pharos.operators import clean
from pharos.plans import common, parsing
from pharos.session import workspace
from pharos.sources import landing
from pharos.spec import JOIN_KEYS, MAX_EVENT_DAYS, SAFETY_COLUMNS, SEVERITY_LABELS, TRIAL_COLUMNS, TRIAL_NUMERIC


# Reference SQL (DuckDB) for validate_inputs' trial width check: lines wider than twelve comma fields.
WIDE_TRIAL_LINES_SQL = """
SELECT count(*) FILTER (WHERE len(string_split(raw_csv, ',')) > 12) AS wide
FROM (SELECT regexp_replace(raw_csv, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS raw_csv FROM trial_lines WHERE line_no <> 1)
WHERE raw_csv <> ''
"""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def severity_by_study_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix per study and drug arm, with distinct patients and the severe share."""
    ready = common.ml_ready_full(spark, data_dir)
    sev = F.col("Severity")
    out = ready.groupBy("StudyID", "DrugName").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(sev == "Mild").alias("mild"),
        _count_if(sev == "Moderate").alias("moderate"),
        _count_if(sev == "Severe").alias("severe"),
        F.count_distinct("PatientID").alias("patients"),
    )
    return out.withColumn("severe_share", F.col("severe") / F.col("events"))


def event_type_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity counts per reported event type (exact text, null its own group)."""
    ready = common.ml_ready_full(spark, data_dir)
    sev = F.col("Severity")
    return ready.groupBy("EventType").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(sev == "Mild").alias("mild"),
        _count_if(sev == "Moderate").alias("moderate"),
        _count_if(sev == "Severe").alias("severe"),
        F.max("CriticalEvent").cast("int").alias("critical"),
    )


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """ML-ready events per severity label, largest first (ties by label)."""
    return class_distribution(common.ml_ready_full(spark, data_dir), "Severity")


def class_distribution(df: DataFrame, col: str) -> DataFrame:
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(col)))


def hospitalization_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalized share per severity across the mixed encodings (true/yes/1, false/no/0, other)."""
    ready = common.ml_ready_full(spark, data_dir)
    h = F.lower(F.trim(F.col("Hospitalized")))
    yes, no = h.isin("true", "yes", "1"), h.isin("false", "no", "0")
    out = ready.groupBy("Severity").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(yes).alias("yes"),
        _count_if(no).alias("no"),
        _count_if(~(F.coalesce(yes, F.lit(False)) | F.coalesce(no, F.lit(False)))).alias("unknown"),
    )
    return out.withColumn("yes_share", F.try_divide(F.col("yes"), F.col("yes") + F.col("no")).cast("double"))


def orphan_safety_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean safety events whose key has no clean enrolment, counted per study."""
    build = common.full_build(common.trial_lines(spark, data_dir), common.safety_lines(spark, data_dir))
    enrolled = build.trials_clean.select(*JOIN_KEYS).withColumn("__enrolled", F.lit(True))
    tagged = build.safety_clean.join(enrolled, on=JOIN_KEYS, how="left")
    out = tagged.groupBy("StudyID").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("__enrolled").isNull()).alias("orphans"),
    )
    return out.withColumn("orphan_share", F.col("orphans") / F.col("events"))


def conflicting_trial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment keys that arrived with more than one version of their nine non-key fields."""
    parsed = common.parsed_trials(spark, data_dir).na.drop(subset=JOIN_KEYS)
    values = [c for c in TRIAL_COLUMNS if c not in JOIN_KEYS]
    # Pre-aggregate per (key, version) so a hot key is combined map-side before the per-key step.
    versions = parsed.groupBy(*JOIN_KEYS, *values).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("created_at", "line_id")).alias("lo"),
        F.max(F.struct("created_at", "line_id")).alias("hi"),
    )
    per_key = versions.groupBy(*JOIN_KEYS).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return per_key.filter(F.col("versions") >= 2).select(
        *JOIN_KEYS, "rows", "versions", F.col("lo.line_id").alias("first_line_id"), F.col("hi.line_id").alias("last_line_id"))


def trial_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment field: rows, nulls, and present values that conversion would turn into null."""
    parsed = common.parsed_trials(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in TRIAL_COLUMNS:
        aggs.append(_count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in TRIAL_NUMERIC:
            bad = unusable_number(F.col(c))
        elif c == "EnrolledDate":
            bad = F.col(c).isNotNull() & parse_date(F.col(c)).isNull()
        else:
            bad = F.lit(False)
        aggs.append(_count_if(bad).alias(f"u_{c}"))
    wide = parsed.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col("rows").alias("rows"), F.col(f"n_{c}").alias("nulls"),
                 F.col(f"u_{c}").alias("unusable")) for c in TRIAL_COLUMNS]))
    return wide.select(stacked)


def events_before_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per safety load: events with both keys, those landed before any enrolment row, those never enrolled."""
    keys = ["StudyID", "PatientID"]
    events = common.parsed_safety(spark, data_dir).na.drop(subset=keys).select(*keys, "created_at")
    first_trial = (common.parsed_trials(spark, data_dir).na.drop(subset=keys)
                   .groupBy(*keys).agg(F.min("created_at").alias("t")))
    tagged = events.join(first_trial, on=keys, how="left")
    return tagged.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("events"),
        _count_if(F.col("t") > F.col("created_at")).alias("early"),
        _count_if(F.col("t").isNull()).alias("never"),
    )


def approx_patients_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct patients (HyperLogLog++, 1% relative standard deviation) and exact events per study."""
    records = common.parsed_safety(spark, data_dir).na.drop(subset=["StudyID", "PatientID"])
    return records.groupBy("StudyID").agg(
        F.approx_count_distinct("PatientID", rsd=0.01).alias("patients"),
        F.count(F.lit(1)).alias("events"),
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and business columns after each stage of the full build."""
    build = common.full_build(common.trial_lines(spark, data_dir), common.safety_lines(spark, data_dir))
    return stage_counts_of(common.written_build(build, workspace(spark, "stage-counts")))


def stage_counts_of(build: common.FullBuild) -> DataFrame:
    stages = [
        ("trials_loaded", build.trials_loaded, len(TRIAL_COLUMNS)),
        ("safety_loaded", build.safety_loaded, len(SAFETY_COLUMNS)),
        ("trials_clean", build.trials_clean, len(TRIAL_COLUMNS) + 1),
        ("safety_clean", build.safety_clean, len(SAFETY_COLUMNS)),
        ("joined", build.joined, len(build.joined.columns)),
        ("ml_ready", build.ml_ready, len(build.ml_ready.columns)),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows", F.lit(cols).alias("columns"))
             for name, df, cols in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_dataset(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First rows of the built dataset in key and event order, nulls first (a top-k, not a full sort)."""
    ready = common.ml_ready_full(spark, data_dir)
    order = ["StudyID", "PatientID", "DrugName", "EventType", "Severity", "EventDurationDays", "Hospitalized"]
    return ready.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-flight checks of a build as rows (check, passed, failing); nothing fails the job itself."""
    landed_t = landing.land_trial_lines(common.trial_lines(spark, data_dir))
    landed_s = landing.land_safety_records(common.safety_lines(spark, data_dir))
    width = F.size(F.split("raw_csv", ",", -1))
    raw = F.col("raw_json")
    obj = is_json_object(raw)
    # A key whose value is JSON null is present: variant_get returns a variant null, not SQL NULL.
    has_target = obj & F.try_variant_get(F.try_parse_json(raw), "$.Severity", "variant").isNotNull()
    s = landed_s.agg(F.count(F.lit(1)).alias("n"), _count_if(~obj).alias("bad"),
                     _count_if(obj & ~has_target).alias("no_target"), _count_if(has_target).alias("with_target"))
    n_s, s_bad = s.select("n").scalar(), s.select("bad").scalar()
    no_target, with_target = s.select("no_target").scalar(), s.select("with_target").scalar()
    t = landed_t.agg(F.count(F.lit(1)).alias("n"), _count_if(width > 12).alias("wide"), _count_if(width == 12).alias("exact"))
    n_t = F.col("n")
    def check(name, passed, failing):
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"), failing.cast("long").alias("failing"))

    checks = F.array(
        check("trials_not_empty", n_t > 0, F.when(n_t > 0, 0).otherwise(1)),
        check("safety_not_empty", n_s > 0, F.when(n_s > 0, 0).otherwise(1)),
        check("trial_width", (n_t > 0) & (F.col("wide") == 0) & (F.col("exact") > 0), F.col("wide")),
        check("safety_json", (n_s > 0) & (s_bad == 0), s_bad),
        check("target_present", with_target > 0, no_target),
    )
    return t.select(F.inline(checks))


def site_severity(parsed: DataFrame) -> DataFrame:
    """Per landing site, its records, its distinct clean events, and how many of these are labelled and severe.

    ``parsed`` has ``file_name`` and the safety fields. The site is the folder that holds the file. Copies are
    counted together first, so a large site is combined before the shuffle.
    """
    folders = F.split("file_name", "/")
    rows = parsed.select(F.when(F.size(folders) >= 3, F.try_element_at(folders, F.lit(-2))).alias("site"), *SAFETY_COLUMNS)
    rows = clean.coerce_numeric(rows.withColumn("Severity", title_case(F.col("Severity"))), ["EventDurationDays"])
    copies = clean.dedupe_rows(rows, ["site", *SAFETY_COLUMNS], count_col="copies")
    event = F.coalesce(F.col("EventDurationDays") <= MAX_EVENT_DAYS, F.lit(True))
    for key in JOIN_KEYS:
        event &= F.col(key).isNotNull()
    out = copies.groupBy("site").agg(
        F.sum("copies").alias("records"),
        _count_if(event).alias("events"),
        _count_if(event & F.col("Severity").isin(*SEVERITY_LABELS)).alias("labelled"),
        _count_if(event & (F.col("Severity") == "Severe")).alias("severe"),
    )
    return out.withColumn("severe_share", F.when(F.col("labelled") > 0, F.col("severe") / F.col("labelled")))


def severity_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety events and their severe share per landing site, to watch data quality by source."""
    return site_severity(common.parsed_safety(spark, data_dir))


def event_incidence(enrolments: DataFrame, events: DataFrame) -> DataFrame:
    """Share of a study arm's patients with each event type, against the other drugs of the study.

    ``enrolments`` has one row per study, patient and drug. An event counts once per enrolment, whatever the
    case and padding of its type; events without a type or an enrolment are left out. The windows run over
    counts per study and drug, not over patients.
    """
    arm, kind = ["StudyID", "DrugName"], F.lower(strip_ws(F.col("EventType")))
    enrolled = enrolments.filter("StudyID IS NOT NULL AND DrugName IS NOT NULL").groupBy(*arm).agg(F.count(F.lit(1)).alias("enrolled"))
    study = Window.partitionBy("StudyID")
    enrolled = enrolled.withColumn("other_enrolled", F.sum("enrolled").over(study) - F.col("enrolled"))
    having = events.select(*JOIN_KEYS, kind.alias("EventType")).filter("EventType <> ''").distinct()
    affected = having.join(enrolments.select(*JOIN_KEYS), JOIN_KEYS).groupBy(*arm, "EventType").agg(F.count(F.lit(1)).alias("affected"))
    same_type = Window.partitionBy("StudyID", "EventType")
    affected = affected.withColumn("other_affected", F.sum("affected").over(same_type) - F.col("affected"))
    incidence, other = F.col("affected") / F.col("enrolled"), F.col("other_affected") / F.col("other_enrolled")
    return affected.join(enrolled, arm).select(
        *arm, "EventType", "enrolled", "affected", incidence.alias("incidence"), "other_enrolled", "other_affected",
        F.when(F.col("other_affected") > 0, incidence / other).alias("risk_ratio"))


def adverse_event_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of enrolled patients with each adverse event, per study and drug, with the risk ratio."""
    return event_incidence(parsing.dedupe_trials_first(spark, data_dir), common.parsed_safety(spark, data_dir))


def enrolment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every enrolment: each distinct set of values under a key, from its first landing on.

    Copies are merged before rows of a key meet, so a window holds one row for each correction of one enrolment.
    """
    rows = common.parsed_trials(spark, data_dir).na.drop(subset=JOIN_KEYS)
    versions = rows.groupBy(*TRIAL_COLUMNS).agg(F.min(F.struct("created_at", "line_id")).alias("start"))
    by_start = Window.partitionBy(*JOIN_KEYS).orderBy("start")
    following = F.lead("start.created_at").over(by_start)
    return versions.select(*TRIAL_COLUMNS, F.row_number().over(by_start).alias("version"), F.col("start.created_at").alias("valid_from"),
                           following.alias("valid_to"), following.isNull().alias("is_current"))
