"""Flatten nested reports into the feature table.

Everything here is a projection over the nested report, so a scan, the
feature ``select`` and any later filter run in one stage.  The only exchange
is the choice of one copy per report id, which is done on the narrow feature
rows rather than on the nested reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.codes import code_is, integer_text_value, number_text_value
from vigil.functions.text import is_blank, normalize_drug_name, strip_spaces
from vigil.schemas import DATASET_COLUMNS

ENTRY_TYPE = (
    "array<struct<is_suspect: boolean, is_concomitant: boolean, route: string, "
    "candidate: string, drug_key: string>>"
)


def name_candidate(drug: Column) -> Column:
    """Raw name text that decides a drug entry's key.

    The first of openfda generic, brand and substance name that is a
    non-empty list gives its first element, even when blank; a null first
    element falls through.  Then the product name when not blank; else null.
    """
    openfda = drug["openfda"]
    return F.coalesce(
        F.get(openfda["generic_name"], 0),
        F.get(openfda["brand_name"], 0),
        F.get(openfda["substance_name"], 0),
        F.when(~is_blank(drug["medicinalproduct"]), drug["medicinalproduct"]),
    )


def drug_entries(drugs: Column) -> Column:
    """Per drug, in list order: role flags, route, raw name and its key.

    A null list counts as empty.
    """
    entries = F.transform(
        drugs,
        lambda d: F.struct(
            code_is(d["drugcharacterization"], "1").alias("is_suspect"),
            code_is(d["drugcharacterization"], "2").alias("is_concomitant"),
            d["drugadministrationroute"].alias("route"),
            name_candidate(d).alias("candidate"),
        ),
    )
    keyed = F.transform(
        entries, lambda e: e.withField("drug_key", normalize_drug_name(e["candidate"]))
    )
    return F.coalesce(keyed, F.array().cast(ENTRY_TYPE))


def report_keys(entries: Column) -> Column:
    """Ordered distinct non-empty keys of the suspect drugs, or of all drugs
    when none is suspect, even if the suspects have no usable name."""
    suspects = F.filter(entries, lambda e: e["is_suspect"])
    candidates = F.when(F.size(suspects) > 0, suspects).otherwise(entries)
    keys = F.transform(candidates, lambda e: e["drug_key"])
    return F.array_distinct(F.filter(keys, lambda k: k.isNotNull() & (k != F.lit(""))))


def with_drug_entries(reports: DataFrame) -> DataFrame:
    """Add ``entries`` (see :func:`drug_entries`) computed once per report."""
    return reports.withColumn("entries", drug_entries(F.col("patient.drug")))


def feature_columns(entries: Column) -> list[Column]:
    """The eleven features, the target (with a warning flag of 0) and the keys."""
    suspects = F.filter(entries, lambda e: e["is_suspect"])
    primary = F.coalesce(F.get(suspects, 0), F.get(entries, 0))
    outcomes = F.transform(
        F.col("patient.reaction"), lambda r: integer_text_value(r["reactionoutcome"])
    )
    return [
        number_text_value(F.col("patient.patientonsetage")).alias("patient_age"),
        F.size(entries).cast("int").alias("nb_drugs"),
        F.coalesce(F.size(F.col("patient.reaction")), F.lit(0)).cast("int").alias("nb_reactions"),
        F.array_max(outcomes).alias("worst_reaction_outcome"),
        F.size(suspects).cast("int").alias("nb_suspect_drugs"),
        F.col("patient.patientsex").alias("patient_sex"),
        F.col("primarysource.qualification").alias("reporter_qualification"),
        primary["route"].alias("route_of_admin"),
        F.col("occurcountry").alias("country"),
        F.lit(0).alias("has_black_box_warning"),
        F.coalesce(F.exists(entries, lambda e: e["is_concomitant"]), F.lit(False))
        .cast("int")
        .alias("is_concomitant_present"),
        code_is(F.col("seriousnesshospitalization"), "1").cast("int").alias(
            "seriousnesshospitalization"
        ),
        report_keys(entries).alias("drug_keys"),
    ]


def flatten_reports(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One feature row per input row: ``keep`` columns, the features and ``drug_keys``.

    Works on the archive form and on landed reports converted at the scan,
    since both share the nested report schema.  No exchange.
    """
    keep = list(keep or [])
    staged = with_drug_entries(reports.select(*keep, "patient", "primarysource",
                                              "occurcountry", "seriousnesshospitalization"))
    return staged.select(*keep, *feature_columns(F.col("entries")))


def copy_order() -> Column:
    """A hash of all report fields that features and keys read, to order copies fetched at one time.

    Every job that chooses a copy uses this order, so all of them choose the same one.
    """
    drug, reaction = F.col("patient.drug"), F.col("patient.reaction")
    return F.xxhash64(
        "patient.patientonsetage", "patient.patientsex", reaction["reactionoutcome"],
        *[drug[name] for name in ("drugcharacterization", "drugadministrationroute", "medicinalproduct")],
        drug["openfda"],
        "primarysource.qualification", "occurcountry", "seriousnesshospitalization",
    )


def latest_copy(
    df: DataFrame, key: str | list[str] = "report_id", order: str = "landed_at"
) -> DataFrame:
    """Keep one row per ``key``: the latest ``order``, then the highest ``copy_order`` if there is one.

    Report copies repeat a page archived twice; one hash exchange on ``key``
    chooses the copy.  Columns not used downstream are pruned before it.  A
    key list such as ``[page_offset, report_id]`` reuses an input already
    hash-partitioned by ``page_offset``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranks = [F.col("copy_order").desc()] if "copy_order" in df.columns else []
    content = [c for c in df.columns if c not in (*keys, order, "copy_order")]
    tie = F.xxhash64(*content) if content else F.lit(0)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(), *ranks, tie.desc())
    return df.withColumn("_copy", F.row_number().over(w)).where("_copy = 1").drop("_copy", "copy_order")


def extract_report_features(reports: DataFrame) -> DataFrame:
    """Feature row of every distinct report id of an archive.

    Columns: report_id, the twelve dataset columns (``has_black_box_warning``
    is 0 until enrichment) and ``drug_keys``.
    """
    ordered = reports.withColumn("copy_order", copy_order())
    flat = flatten_reports(ordered, keep=["report_id", "landed_at", "copy_order"])
    return latest_copy(flat).select("report_id", *DATASET_COLUMNS, "drug_keys")


def drug_entry_keys(reports: DataFrame) -> DataFrame:
    """One row per drug entry of each distinct report id, with its key."""
    staged = with_drug_entries(reports.select("report_id", "landed_at", copy_order().alias("copy_order"), "patient"))
    one = latest_copy(staged.select("report_id", "landed_at", "copy_order", "entries"))
    return one.select(
        "report_id", F.posexplode("entries").alias("drug_position", "entry")
    ).select(
        "report_id",
        F.col("drug_position").cast("int").alias("drug_position"),
        F.col("entry.is_suspect").alias("is_suspect"),
        F.col("entry.drug_key").alias("drug_key"),
        F.col("entry.candidate").alias("candidate"),
    )


def report_drug_keys(reports: DataFrame) -> DataFrame:
    """Ordered distinct drug keys of each distinct report id."""
    staged = with_drug_entries(reports.select("report_id", "landed_at", copy_order().alias("copy_order"), "patient"))
    keyed = staged.select("report_id", "landed_at", "copy_order", report_keys(F.col("entries")).alias("drug_keys"))
    return latest_copy(keyed).select(
        "report_id", "drug_keys", F.size("drug_keys").cast("int").alias("nb_keys")
    )
