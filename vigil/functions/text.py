"""Whitespace handling and the drug-name key.

Patterns carry ``(?U)`` so that ``\\s``, ``\\d`` and ``\\b`` follow Unicode,
as text tools in Python do; Spark's ``trim`` would leave tabs and newlines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text.
EDGE_SPACES = r"(?U)^\s+|\s+$"
# A text of white space only.
ONLY_SPACES = r"(?U)^\s*\z"
# A run of white space inside a text, other than one plain space.
SPACE_RUN = r"(?U) \s+|[^\S ]\s*"
# The usable start of a drug name: everything before the first '-', '/', '(' or ')'.
NAME_HEAD = r"^[^-/()]*"
# A dose inside a drug name: a number, optional spaces and a unit (MG, ML, MCG,
# G, UNIT, UNITS or %), matched case-insensitively between word boundaries.
# Looking for a digit first is faster than testing every place for a boundary.
DOSE = r"(?iU)(?=\d)\b\d+\s*(MG|ML|MCG|G|UNITS?|%)\b"


def strip_spaces(c: Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(c, EDGE_SPACES, "")


def collapse_spaces(c: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(c, SPACE_RUN, " ")


def is_blank(c: Column) -> Column:
    """True for an empty or all-space text, null for null."""
    return c.rlike(ONLY_SPACES)


def normalize_drug_name(raw: Column) -> Column:
    """Key of a raw drug name.

    Upper-case (full Unicode mapping, so 'ß' becomes 'SS'); keep the
    text before the first '-', '/', '(' or ')'; trim; delete doses; trim;
    collapse white space.  'Metformin HCl 500mg tablet' gives
    'METFORMIN HCL TABLET', 'co-trimoxazole' gives 'CO' and 'ramipril 2.5mg'
    gives 'RAMIPRIL 2.'.  The key may be empty; null gives null.
    """
    name = strip_spaces(F.regexp_extract(F.upper(raw), NAME_HEAD, 0))
    name = strip_spaces(F.regexp_replace(name, DOSE, ""))
    return collapse_spaces(name)
