"""Drug labels: warning flags and the lookup of the label that decides a key.

A label matches a report drug key when one of its searchable names,
normalized like a drug key, equals the key.  The four searchable name fields
are tried in priority order (openfda generic name, openfda brand name,
generic name, brand name); substance names are never searched.  The deciding
label has the smallest priority, then the smallest ``label_id``; only it
decides, even when another match carries a warning.

The lookup is an equi-join on the normalized name: label names are exploded
and aggregated to one row per name first, so the join is one-to-one and the
label side is only as large as the number of distinct label names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import is_blank, normalize_drug_name

# Searchable label name fields, in priority order (priority 1 first).
SEARCH_FIELDS = ("openfda_generic_name", "openfda_brand_name", "generic_name", "brand_name")


def _any(values: Column, test) -> Column:
    return F.coalesce(F.exists(values, test), F.lit(False))


def warning_flag() -> Column:
    """1 when a label shows a boxed warning, else 0.

    Any non-blank ``boxed_warning`` or ``black_box_warning`` element, or any
    ``has_black_box_warning`` element that upper-cases to exactly 'YES'
    without trimming.  Free text is never searched.
    """
    signal = (
        _any(F.col("boxed_warning"), lambda x: ~is_blank(x))
        | _any(F.col("has_black_box_warning"), lambda x: F.upper(x) == F.lit("YES"))
        | _any(F.col("black_box_warning"), lambda x: ~is_blank(x))
    )
    return signal.cast("int")


def label_warning_flags(docs: DataFrame) -> DataFrame:
    """label_id, warning for every label document."""
    return docs.select("label_id", warning_flag().alias("warning"))


def label_names(docs: DataFrame) -> DataFrame:
    """One row per searchable label name: name (normalized), priority, label_id, warning."""
    prioritized = F.array(
        *[
            F.struct(F.lit(i + 1).alias("priority"), F.col(field).alias("names"))
            for i, field in enumerate(SEARCH_FIELDS)
        ]
    )
    per_field = docs.select(
        "label_id", warning_flag().alias("warning"), F.inline(prioritized)
    )
    exploded = per_field.select("priority", "label_id", "warning", F.explode("names").alias("raw"))
    return exploded.select(
        normalize_drug_name(F.col("raw")).alias("name"), "priority", "label_id", "warning"
    ).where(F.col("name").isNotNull())


def name_phrases(names: DataFrame) -> DataFrame:
    """Every contiguous run of words of every normalized label name.

    Words are separated by single spaces after normalization, so a name of
    ``w`` words yields ``w * (w + 1) / 2`` phrases; 'BRAND ZORVEX XR' yields
    'ZORVEX' among others, but never 'ZORVEXA'.
    """
    words = names.select("*", F.split("name", " ").alias("_words"))
    n = F.size("_words")
    starts = words.select("*", F.explode(F.sequence(F.lit(1), n)).alias("_start"))
    spans = starts.select(
        "*", F.explode(F.sequence(F.lit(1), n - F.col("_start") + F.lit(1))).alias("_len")
    )
    return spans.select(
        F.array_join(F.slice("_words", F.col("_start"), F.col("_len")), " ").alias("name"),
        "priority",
        "label_id",
        "warning",
    ).where(F.col("name") != "")


def decide_names(names: DataFrame) -> DataFrame:
    """One row per normalized name: the deciding label and the first warned label.

    Columns: name, label_id, priority, warning (of the deciding label) and
    warned_label_id (smallest label_id among matching labels with a warning).
    """
    decided = names.groupBy("name").agg(
        F.min(F.struct("priority", "label_id", "warning")).alias("chosen"),
        F.min(F.when(F.col("warning") == 1, F.col("label_id"))).alias("warned_label_id"),
    )
    return decided.select(
        "name",
        F.col("chosen.label_id").alias("label_id"),
        F.col("chosen.priority").alias("priority"),
        F.col("chosen.warning").alias("warning"),
        "warned_label_id",
    )


def match_keys(keys: DataFrame, decided: DataFrame) -> DataFrame:
    """Deciding label of each distinct key: drug_key, label_id, priority, warning,
    warned_label_id; nulls when no label matches."""
    return keys.join(
        decided.withColumnRenamed("name", "drug_key"), on="drug_key", how="left"
    ).select("drug_key", "label_id", "priority", "warning", "warned_label_id")


def match_drug_labels(keys: DataFrame, docs: DataFrame, phrases: bool = False) -> DataFrame:
    """Label decision of each distinct key, by exact or phrase matching."""
    names = label_names(docs)
    if phrases:
        names = name_phrases(names)
    return match_keys(keys, decide_names(names))


def label_match_priority_counts(matches: DataFrame) -> DataFrame:
    """Keys matched at each priority 1 to 4 and without a label (priority null)."""
    counts = matches.agg(
        *[
            F.count_if(F.col("priority") == p).alias(f"k{p}")
            for p in (1, 2, 3, 4)
        ],
        *[
            F.count_if((F.col("priority") == p) & (F.col("warning") == 1)).alias(f"w{p}")
            for p in (1, 2, 3, 4)
        ],
        F.count_if(F.col("priority").isNull()).alias("k0"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(p).cast("int").alias("priority"),
                F.col(f"k{p}").cast("bigint").alias("keys"),
                F.col(f"w{p}").cast("bigint").alias("warned_keys"),
            )
            for p in (1, 2, 3, 4)
        ],
        F.struct(
            F.lit(None).cast("int").alias("priority"),
            F.col("k0").cast("bigint").alias("keys"),
            F.lit(0).cast("bigint").alias("warned_keys"),
        ),
    )
    return counts.select(F.inline(rows))


def priority_masked_warnings(matches: DataFrame) -> DataFrame:
    """Keys whose deciding label has no warning while another matching label has one."""
    return matches.where(
        (F.col("warning") == 0) & F.col("warned_label_id").isNotNull()
    ).select(
        "drug_key",
        F.col("label_id").alias("chosen_label_id"),
        F.col("priority").alias("chosen_priority"),
        F.col("warned_label_id"),
    )
