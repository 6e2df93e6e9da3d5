"""Landing raw files as one raw record per data line or per JSON record.

Input tables hold the physical lines of received files: ``(line_id, file_name, line_no, raw_*, created_at)``.
A landed file is the set of lines sharing ``(file_name, created_at)``; a re-sent file lands again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharos.functions.json_text import array_elements, bracket_balance, is_json_array, is_single_json
from pharos.functions.text import strip_ws
from pharos.operators.ordering import position_within

FILE_KEY = ["file_name", "created_at"]

# Reference SQL (DuckDB) for the enrolment landing: header dropped, edges stripped, blank lines dropped.
LAND_TRIAL_LINES_SQL = """
SELECT line_id, raw_csv, created_at FROM (
  SELECT line_id, regexp_replace(raw_csv, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS raw_csv, created_at
  FROM trial_lines WHERE line_no <> 1
) WHERE raw_csv IS NOT NULL AND raw_csv <> ''
"""


def land_trial_lines(lines: DataFrame, raw: str = "raw_csv") -> DataFrame:
    """Drop each file's header (line 1), strip white space, drop blank or null lines.

    Row-wise only: no shuffle. Output ``(line_id, raw_csv, created_at)``.
    """
    stripped = strip_ws(F.col(raw))
    return (
        lines.filter(F.col("line_no") != 1)
        .select("line_id", stripped.alias(raw), "created_at")
        .filter(F.col(raw).isNotNull() & (F.col(raw) != ""))
    )


def _file_layouts(nonblank: DataFrame) -> DataFrame:
    """Classify each file by cheap per-file aggregates (partial aggregation, no file is gathered).

    * ``lines``: more than one non-blank line, and the first opens nothing that the others could close, or brackets
      do not match. The whole text then cannot be one value, however many of the lines are malformed.
    * ``array_lines``: ``[`` and ``]`` lines around one complete element per line, each but the last followed
      by a comma. The whole text is then exactly that array, element by element.
    * ``document``: anything else; the file's text is assembled and parsed as a whole.
    """
    s, no = F.col("s"), F.col("line_no")
    has_comma = s.endswith(",")
    element = F.when(has_comma, F.expr("substring(s, 1, length(s) - 1)")).otherwise(s)
    # Each line is parsed once, before the aggregates that use the answer.
    checked = nonblank.select(*FILE_KEY, "line_no", "s", has_comma.alias("comma"), is_single_json(element).alias("whole"))
    comma_elem, plain_elem = F.col("whole") & F.col("comma"), F.col("whole") & ~F.col("comma")
    balance = F.when(F.col("whole"), 0).otherwise(bracket_balance(s))
    stats = checked.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(s == "[", no).alias("opens"),
        F.max_by(s == "]", no).alias("closes"),
        F.min_by(balance, no).alias("opened"),
        F.sum(balance).alias("left_open"),
        F.sum(comma_elem.cast("int")).alias("n_comma"),
        F.sum(plain_elem.cast("int")).alias("n_plain"),
        F.max(F.when(comma_elem, no)).alias("max_comma_no"),
        F.max(F.when(plain_elem, no)).alias("plain_no"),
    )
    n, n_comma, n_plain = F.col("n"), F.col("n_comma"), F.col("n_plain")
    bracketed = F.col("opens") & F.col("closes") & (n == n_comma + n_plain + 2)
    ordered = ((n_plain == 1) & (F.coalesce(F.col("max_comma_no"), F.lit(-1)) < F.col("plain_no"))) | (
        (n_plain == 0) & (n_comma == 0)
    )
    layout = (
        F.when((n > 1) & ((F.col("opened") <= 0) | (F.col("left_open") != 0)), F.lit("lines"))
        .when(bracketed & ordered, F.lit("array_lines"))
        .otherwise(F.lit("document"))
    )
    return stats.select(*FILE_KEY, layout.alias("layout"))


def _document_records(lines: DataFrame, raw: str) -> DataFrame:
    """Records of files that must be parsed whole (pretty-printed documents and irregular arrays).

    A JSON document is the unit of parsing, so its lines are gathered in one group; only files that are not
    JSON lines and not one-element-per-line arrays take this path.
    """
    text_lines = F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.coalesce(F.col(raw), F.lit("")).alias("t")))),
        lambda x: x["t"],
    )
    docs = lines.groupBy(*FILE_KEY).agg(text_lines.alias("ls")).withColumn("text", F.array_join("ls", "\n"))
    docs = docs.withColumn("elements", array_elements(F.col("text")))
    valid = is_single_json(F.col("text"))
    nonblank_lines = F.filter(F.transform(F.col("ls"), lambda x: strip_ws(x)), lambda x: x != "")
    records = (
        F.when(valid & is_json_array(F.col("text")), F.col("elements"))
        .when(valid, F.array(strip_ws(F.col("text"))))
        .otherwise(nonblank_lines)
    )
    return docs.select(*FILE_KEY, F.posexplode(records).alias("pos", "raw_json")).select(
        *FILE_KEY, (F.col("pos") + 1).cast("int").alias("record_no"), "raw_json"
    )


def land_safety_records(lines: DataFrame, raw: str = "raw_json") -> DataFrame:
    """One raw JSON record per event: array elements, a single document, or stripped JSON lines.

    Output ``(file_name, created_at, record_no, raw_json)``, ``record_no`` 1-based within the file.
    """
    base = lines.select(*FILE_KEY, "line_no", F.col(raw))
    nonblank = base.withColumn("s", strip_ws(F.col(raw))).filter(F.col("s").isNotNull() & (F.col("s") != ""))
    layouts = _file_layouts(nonblank)

    streamed = nonblank.join(layouts.filter(F.col("layout") != "document"), on=FILE_KEY, how="inner")
    streamed = position_within(streamed, FILE_KEY, "line_no", "pos")
    is_array = F.col("layout") == "array_lines"
    element = F.when(F.col("s").endswith(","), F.expr("substring(s, 1, length(s) - 1)")).otherwise(F.col("s"))
    line_records = (
        # In an array_lines file only the first and last lines are brackets; every other line is an element.
        streamed.filter(~(is_array & F.col("s").isin("[", "]")))
        .select(
            *FILE_KEY,
            F.when(is_array, F.col("pos") - 1).otherwise(F.col("pos")).cast("int").alias("record_no"),
            F.when(is_array, element).otherwise(F.col("s")).alias("raw_json"),
        )
    )

    doc_lines = base.join(layouts.filter(F.col("layout") == "document").select(*FILE_KEY), on=FILE_KEY, how="left_semi")
    return line_records.unionByName(_document_records(doc_lines, raw))
