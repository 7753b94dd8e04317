"""Column expressions shared by the operators."""

from vigil.functions.codes import code_is, integer_text_value
from vigil.functions.json import string_list
from vigil.functions.text import collapse_spaces, normalize_drug_name, strip_spaces

__all__ = [
    "code_is",
    "collapse_spaces",
    "integer_text_value",
    "normalize_drug_name",
    "string_list",
    "strip_spaces",
]
