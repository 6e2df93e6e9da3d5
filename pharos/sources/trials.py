"""Parsing enrolment CSV records.

Three readers, as received data arrives through different paths:

* ``parse_trial_lines``: landed lines against the fixed header, quotes honoured, null tokens mapped to null.
* ``split_trial_lines``: landed lines cut at every comma, quotes kept, with a table-wide width check.
* ``read_trial_files``: whole files, each against its own header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharos.functions.rows import fields_of
from pharos.functions.text import null_tokens_to_null, strip_ws
from pharos.spec import NULL_TOKENS, TRIAL_ALIASES, TRIAL_COLUMNS

_CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}


def _string_schema(names: list[str]) -> str:
    return ", ".join(f"`{n}` string" for n in names)


def parse_csv_record(col: Column, width: int) -> Column:
    """A CSV record as a struct of ``width`` text fields ``c1..cN``: quotes honoured, missing fields null."""
    return F.from_csv(col, _string_schema([f"c{i}" for i in range(1, width + 1)]), _CSV_OPTIONS)


def parse_trial_lines(landed: DataFrame, columns: list[str] = TRIAL_COLUMNS,
                      null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Landed lines to the twelve text fields; extra fields ignored, null tokens null, values untrimmed."""
    parsed = landed.select("line_id", "created_at", fields_of(parse_csv_record(F.col("raw_csv"), len(columns))))
    fields = [null_tokens_to_null(F.col(f"c{i}"), null_tokens).alias(c) for i, c in enumerate(columns, start=1)]
    return parsed.select("line_id", *fields, "created_at")


def split_trial_lines(landed: DataFrame, columns: list[str] = TRIAL_COLUMNS) -> DataFrame:
    """Cut every line at every comma into the expected columns; shorter lines are null-padded.

    The widest line over the whole table must have exactly ``len(columns)`` fields, otherwise the job fails
    before any row is produced. The width is a scalar subquery of the same plan, so no separate pass is made.
    """
    lines = landed.filter(F.col("raw_csv").isNotNull())
    parts = F.split(F.col("raw_csv"), ",", -1)
    widest = lines.select(F.max(F.size(parts))).scalar()
    expected = len(columns)
    guard = F.when(
        widest == F.lit(expected), F.lit(True)
    ).otherwise(F.raise_error(F.concat(F.lit(f"trial lines must have {expected} fields; widest has "), widest.cast("string"))))
    cut = lines.select("line_id", "created_at", fields_of(F.struct(F.when(guard, parts).alias("parts"))))
    fields = [F.try_element_at("parts", F.lit(i)).alias(c) for i, c in enumerate(columns, start=1)]
    return cut.select("line_id", *fields, "created_at")


def widest_trial_line(landed: DataFrame) -> int:
    """Largest number of comma-separated fields over the landed lines (0 when there are none)."""
    row = landed.filter(F.col("raw_csv").isNotNull()).select(F.max(F.size(F.split("raw_csv", ",", -1)))).first()
    return int(row[0] or 0)


def _header_names(header: Column) -> Column:
    names = F.split(F.regexp_replace(header, r"\r+$", ""), ",", -1)
    return F.transform(names, lambda n: F.regexp_replace(F.regexp_replace(n, r'^"(.*)"$', "$1"), '""', '"'))


def read_trial_files(lines: DataFrame, columns: list[str] = TRIAL_COLUMNS, aliases: dict[str, str] = TRIAL_ALIASES,
                     null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Read every landed file as a CSV document with its own header (line 1).

    Each record is matched to its file's header by a join with the one-row-per-file header table, so no
    file is gathered in one place. Legacy names are renamed when the current name is absent; the output has
    exactly ``columns`` in order, absent ones null. Values stay untrimmed text.
    """
    key = ["file_name", "created_at"]
    headers = lines.filter(F.col("line_no") == 1).select(*key, _header_names(F.col("raw_csv")).alias("hdr"))
    positions = []
    for c in columns:
        pos = F.array_position(F.col("hdr"), c)
        for legacy, current in aliases.items():
            if current == c:
                pos = F.when(pos > 0, pos).otherwise(F.array_position(F.col("hdr"), legacy))
        positions.append(pos.cast("int").alias(f"p_{c}"))
    headers = headers.select(*key, *positions)
    width = headers.select(F.greatest(*[F.max(f"p_{c}") for c in columns])).first()[0] or 0
    width = max(int(width), 1)

    body = lines.filter(F.col("line_no") > 1).withColumn("rec", F.regexp_replace("raw_csv", r"\r+$", ""))
    body = body.filter(F.col("rec").isNotNull() & (strip_ws(F.col("rec")) != ""))
    places = [f"p_{c}" for c in columns]
    parsed = body.join(headers, on=key, how="inner").select(*key, "line_no", *places, fields_of(parse_csv_record(F.col("rec"), width)))
    fields_arr = F.array(*[F.col(f"c{i}") for i in range(1, width + 1)])
    out = []
    for c in columns:
        p = F.col(f"p_{c}")
        value = F.when(p > 0, F.element_at(fields_arr, F.greatest(p, F.lit(1))))
        out.append(null_tokens_to_null(value, null_tokens).alias(c))
    return parsed.select(*key, "line_no", *out)


def scan_csv(spark: SparkSession, path: str, columns: list[str] = TRIAL_COLUMNS,
             null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Read CSV files with a header from storage, every field as text, null tokens null.

    Spark maps columns by position against one header, so files must share the header layout; use
    ``read_trial_files`` for files whose headers differ.
    """
    df = spark.read.options(header=True, escape='"', inferSchema=False).csv(path)
    for legacy, current in TRIAL_ALIASES.items():
        if legacy in df.columns and current not in df.columns:
            df = df.withColumnRenamed(legacy, current)
    return df.select(*[
        (null_tokens_to_null(F.col(c), null_tokens) if c in df.columns else F.lit(None).cast("string")).alias(c)
        for c in columns
    ])
