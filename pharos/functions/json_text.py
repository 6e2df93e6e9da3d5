"""JSON validity tests that run inside the JVM, for texts of any length.

The JSON functions stop after the first complete value and ignore what follows, so ``{"a":1} xyz`` and two JSON
lines joined together would both pass. Wrapped as ``[text]``, trailing content is a syntax error or a second
element; wrapped as a field too, text that closes the array itself and opens another (``1],[2``) fails.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRUCTURE = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{},]', re.DOTALL)


def _single_quoted(col: Column) -> Column:
    """True when an apostrophe stands outside double-quoted strings, which the JSON functions would let pass."""
    unescaped = F.regexp_replace(col, r"(?s)\\.", "")
    return col.contains("'") & F.regexp_replace(unescaped, '"[^"]*+"', "").contains("'")


def is_single_json(col: Column) -> Column:
    """True when the text is exactly one JSON value (surrounding white space allowed); false for null."""
    one_element = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    one_field = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), col, F.lit("}")))) == 1
    return F.coalesce(one_element, F.lit(False)) & F.coalesce(one_field, F.lit(False)) & ~_single_quoted(col)


def is_json_object(col: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return is_single_json(col) & col.rlike(r"^\s*\{")


def is_json_array(col: Column) -> Column:
    """True when the text is exactly one JSON array."""
    return is_single_json(col) & col.rlike(r"^\s*\[")


def bracket_balance(col: Column) -> Column:
    """Opening less closing brackets of the text, those in strings aside."""
    plain = F.regexp_replace(F.regexp_replace(col, r"(?s)\\.", ""), '"[^"]*+"', "")
    return F.length(F.regexp_replace(plain, r"[^\[{]", "")) - F.length(F.regexp_replace(plain, r"[^\]}]", ""))


def cut_elements(text: str) -> list[str]:
    """The elements of a JSON array, each exactly as it stands in the text."""
    depth, start, out = 0, 0, []
    for part in _STRUCTURE.finditer(text):
        sign = text[part.start()]
        if sign in "[{":
            depth += 1
            start = part.end() if depth == 1 else start
        elif sign in "]}":
            depth -= 1
            if depth == 0:
                out.append(text[start:part.start()])
        elif sign == "," and depth == 1:
            out.append(text[start:part.start()])
            start = part.end()
    out = [element.strip() for element in out]
    return [] if out == [""] else out


def array_elements(col: Column) -> Column:
    """``cut_elements`` of each text; texts that are no valid JSON array give some list or other."""
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([cut_elements(t or "") for t in texts.to_pylist()], pa.list_(pa.string()))

    return F.arrow_udf(cut, "array<string>")(col)
