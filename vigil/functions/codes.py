"""Tests on the coded text fields of a report."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of an integer: optional sign and ASCII digits only.
INTEGER_TEXT = r"[+-]?[0-9]+"
# Text of a decimal number; '12d', 'NaN' and 'Infinity' are none.
NUMBER_TEXT = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _between_spaces(pattern: str) -> str:
    """Pattern of a whole text that is ``pattern`` with white space around it; group 1 is the text without."""
    return rf"(?U)^\s*({pattern})\s*\z"


def code_is(c: Column, code: str) -> Column:
    """True when the trimmed text equals ``code``; never null.

    ' 1 ' and a JSON number 1 match '1'; '1.0', '01' and null do not.
    """
    return F.coalesce(c.rlike(_between_spaces(re.escape(code))), F.lit(False))


def integer_text_value(c: Column) -> Column:
    """The integer written by a text, else null ('6.0', 'x' and null give null)."""
    return F.regexp_extract(c, _between_spaces(INTEGER_TEXT), 1).try_cast("int")


def number_text_value(c: Column) -> Column:
    """The number written by a text, else null."""
    return F.regexp_extract(c, _between_spaces(NUMBER_TEXT), 1).try_cast("double")
