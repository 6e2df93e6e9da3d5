"""Date coercion for enrolment dates.

Accepted layouts, after trimming spaces and tabs: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``, ``MM/DD/YYYY``
(month first) and ``YYYYMMDD``. The parts are extracted with patterns and assembled with
``try_make_timestamp_ntz``, so impossible calendar dates become null and the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pharos.functions.text import trim_space_tab

# (pattern, group index of year, month, day, hour, minute, second); 0 means "not present".
_LAYOUTS = [
    (r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3, 0, 0, 0),
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", 1, 2, 3, 4, 5, 6),
    (r"^(\d{2})/(\d{2})/(\d{4})$", 3, 1, 2, 0, 0, 0),
    (r"^(\d{4})(\d{2})(\d{2})$", 1, 2, 3, 0, 0, 0),
]


def _part(text: Column, pattern: str, idx: int) -> Column:
    if idx == 0:
        return F.lit(0)
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_date(col: Column) -> Column:
    """Parse enrolment date text to ``timestamp_ntz``; any other layout or an impossible date gives null."""
    t = trim_space_tab(col)
    parsed = None
    for pattern, y, mo, d, h, mi, s in _LAYOUTS:
        value = F.try_make_timestamp_ntz(
            _part(t, pattern, y), _part(t, pattern, mo), _part(t, pattern, d),
            _part(t, pattern, h), _part(t, pattern, mi), _part(t, pattern, s).cast("decimal(16,6)"),
        )
        branch = (t.rlike(pattern), value)
        parsed = F.when(*branch) if parsed is None else parsed.when(*branch)
    return parsed
