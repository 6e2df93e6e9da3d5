"""Parsing safety-event JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.functions.json_text import is_json_object
from pharos.functions.rows import fields_of
from pharos.functions.text import strip_ws
from pharos.spec import SAFETY_COLUMNS


def _checked(raw: Column, what: Column, skip: Column | None = None) -> Column:
    """The raw record when it is one JSON object, null when ``skip`` holds; otherwise the job fails.

    The skip test sits inside the expression because Catalyst may evaluate pushed-down filters on parsed
    fields before the filter that removes skipped rows.
    """
    skip = raw.isNull() if skip is None else (raw.isNull() | skip)
    return F.when(skip, F.lit(None).cast("string")).when(is_json_object(raw), raw).otherwise(
        F.raise_error(F.concat(F.lit("safety record is not a JSON object: "), what))
    )


def _with_fields(df: DataFrame, keep: list[str], raw: Column, fields: list[str]) -> DataFrame:
    """Parse each record once into a struct, then expand the named fields as text: strings as they are,
    numbers in JSON notation, booleans as true/false, a missing key or JSON null as null. Keys match
    case-sensitively; others are dropped."""
    schema = ", ".join(f"`{f}` string" for f in fields)
    return df.select(*keep, fields_of(F.from_json(raw, schema)))


def parse_safety_records(landed: DataFrame, fields: list[str] = SAFETY_COLUMNS) -> DataFrame:
    """Landed records to the expected fields. Any record that is not a JSON object fails the job."""
    records = landed.filter(F.col("raw_json").isNotNull())
    where = F.concat_ws(" ", F.col("file_name"), F.col("created_at").cast("string"), F.col("record_no").cast("string"))
    raw = _checked(F.col("raw_json"), where)
    return _with_fields(records, ["file_name", "created_at", "record_no"], raw, fields)


def read_safety_files(lines: DataFrame, fields: list[str] = SAFETY_COLUMNS) -> DataFrame:
    """JSON-lines files (``.jsonl``) read directly: every non-blank line must be one JSON object."""
    s = strip_ws(F.col("raw_json"))
    body = lines.filter(F.col("file_name").endswith(".jsonl")).withColumn("s", s).filter(F.col("s").isNotNull() & (F.col("s") != ""))
    where = F.concat_ws(" ", F.col("file_name"), F.col("created_at").cast("string"), F.col("line_no").cast("string"))
    raw = _checked(F.col("s"), where, skip=(F.col("s") == "") | ~F.col("file_name").endswith(".jsonl"))
    return _with_fields(body, ["file_name", "created_at", "line_no"], raw, fields)


def scan_jsonl(spark: SparkSession, path: str, fields: list[str] = SAFETY_COLUMNS) -> DataFrame:
    """Read JSON-lines files from storage into text fields; a malformed line fails the read."""
    schema = ", ".join(f"`{f}` string" for f in fields)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
