"""Explicit schemas of every table the library reads or writes.

Reports nest a patient with reactions and drugs.  In the archive every code is
text and every drug name field is a list of strings.  Landed JSON pages carry
the same reports, but a name field may be a string or a list, so it is read as
``variant`` and turned into a list once, at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Name fields of a drug entry's openfda block, in lookup order.
OPENFDA_NAME_FIELDS = ("generic_name", "brand_name", "substance_name")


def _report_struct(names: str, version: str) -> str:
    return (
        "safetyreportid string, "
        f"safetyreportversion {version}, "
        "receivedate string, companynumb string, serious string, "
        "seriousnesshospitalization string, seriousnessdeath string, "
        "seriousnesslifethreatening string, seriousnessother string, "
        "occurcountry string, "
        "primarysource struct<qualification: string, reportercountry: string>, "
        "patient struct<patientonsetage: string, patientonsetageunit: string, "
        "patientsex: string, "
        "reaction: array<struct<reactionmeddrapt: string, reactionoutcome: string>>, "
        "drug: array<struct<drugcharacterization: string, drugadministrationroute: string, "
        "medicinalproduct: string, drugindication: string, drugdosagetext: string, "
        "drugstartdate: string, drugbatchnumb: string, actiondrug: string, "
        "drugauthorizationnumb: string, "
        f"openfda: struct<generic_name: {names}, brand_name: {names}, substance_name: {names}>>>>"
    )


# One archived report, as stored in the paged archive.
REPORT_DDL = _report_struct("array<string>", "int")

# Top-level fields of a report, in schema order.
REPORT_FIELDS = [
    "safetyreportid",
    "safetyreportversion",
    "receivedate",
    "companynumb",
    "serious",
    "seriousnesshospitalization",
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnessother",
    "occurcountry",
    "primarysource",
    "patient",
]

# One report element of a landed page's ``results`` list, in JSON form.
LANDED_REPORT_DDL = _report_struct("variant", "string")

# A landed report page: ``{"meta": {...}, "results": [report, ...]}``.
LANDED_REPORT_PAGE_DDL = f"results array<struct<{LANDED_REPORT_DDL}>>"

# Columns of the report archive table.
ARCHIVE_DDL = (
    "report_id bigint, page_offset bigint, "
    + REPORT_DDL
    + ", landed_at timestamp"
)

# Fields of a label on a landed drug-label page.  Each name or warning field may be a string or a list.
_LABEL_FIELDS = (
    "id: string, set_id: string, version: string, "
    "effective_time: string, generic_name: variant, brand_name: variant, "
    "boxed_warning: variant, black_box_warning: variant, "
    "openfda: struct<generic_name: variant, brand_name: variant, "
    "substance_name: variant, manufacturer_name: variant, "
    "has_black_box_warning: variant>"
)
LABEL_PAGE_DDL = f"results array<struct<{_LABEL_FIELDS}>>"
# The same page with the long warning texts, which few jobs read.
LABEL_TEXT_PAGE_DDL = f"results array<struct<{_LABEL_FIELDS}, warnings: variant>>"

# Landed files, one row per file, as delivered by the landing zone.
LANDED_FILES_DDL = "path string, landed_at timestamp, body string"

# Key-to-flag cache.
FLAG_CACHE_DDL = "drug_key string, flag int, cached_at timestamp"

# Page size of the report source: a page offset is a multiple of it.
PAGE_SIZE = 300

# The feature table: eleven features and the target, in export order.
FEATURE_FIELDS = [
    ("patient_age", T.DoubleType()),
    ("nb_drugs", T.IntegerType()),
    ("nb_reactions", T.IntegerType()),
    ("worst_reaction_outcome", T.IntegerType()),
    ("nb_suspect_drugs", T.IntegerType()),
    ("patient_sex", T.StringType()),
    ("reporter_qualification", T.StringType()),
    ("route_of_admin", T.StringType()),
    ("country", T.StringType()),
    ("has_black_box_warning", T.IntegerType()),
    ("is_concomitant_present", T.IntegerType()),
    ("seriousnesshospitalization", T.IntegerType()),
]
DATASET_COLUMNS = [name for name, _ in FEATURE_FIELDS]

NUMERIC_COLUMNS = [
    "patient_age",
    "nb_drugs",
    "nb_reactions",
    "worst_reaction_outcome",
    "nb_suspect_drugs",
]
CATEGORICAL_COLUMNS = [
    "patient_sex",
    "reporter_qualification",
    "route_of_admin",
    "country",
    "has_black_box_warning",
    "is_concomitant_present",
]
TARGET_COLUMN = "seriousnesshospitalization"

# Seriousness fields of a report.  Only the hospitalization flag becomes a
# column (the target); the others give the outcome away.
SERIOUSNESS_FIELDS = [
    "serious",
    "seriousnesshospitalization",
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnessother",
]

DATASET_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in FEATURE_FIELDS]
)


class ColumnRoles:
    """Which columns are numeric, categorical or the target.

    Integer-coded categories (0/1 flags) are categorical, so they stay out of
    numeric statistics.  Columns absent from a table are skipped.
    """

    def __init__(
        self,
        numeric: list[str] | None = None,
        categorical: list[str] | None = None,
        target: str = TARGET_COLUMN,
    ) -> None:
        self.numeric = list(NUMERIC_COLUMNS if numeric is None else numeric)
        self.categorical = list(CATEGORICAL_COLUMNS if categorical is None else categorical)
        self.target = target

    def role_of(self, column: str) -> str | None:
        if column == self.target:
            return "target"
        if column in self.numeric:
            return "numeric"
        if column in self.categorical:
            return "categorical"
        return None

    def present(self, columns: list[str]) -> "ColumnRoles":
        cols = set(columns)
        return ColumnRoles(
            [c for c in self.numeric if c in cols],
            [c for c in self.categorical if c in cols],
            self.target,
        )


DEFAULT_ROLES = ColumnRoles()
