"""Fields that JSON sources send as a string or as a list of strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.text import is_blank


def string_list(v: Column) -> Column:
    """Turn a ``variant`` holding a string or a list of strings into ``array<string>``.

    A list stays as it is, a blank string becomes an empty list, any other
    string a one-element list; an absent or null field stays null.  The list
    form is tried first because a list also converts to its JSON text.
    """
    as_list = F.try_variant_get(v, "$", "array<string>")
    as_text = F.try_variant_get(v, "$", "string")
    return F.coalesce(
        as_list,
        F.when(as_text.isNull(), F.lit(None).cast("array<string>"))
        .when(is_blank(as_text), F.array().cast("array<string>"))
        .otherwise(F.array(as_text)),
    )
