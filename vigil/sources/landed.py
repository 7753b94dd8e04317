"""Landed JSON pages: usable files, quarantine reasons and page elements.

A landed file is one row ``(path, landed_at, body)``; the body is the JSON
text of a page ``{"meta": {...}, "results": [...]}``.  A file is used when its
name is exactly ``batch_<digits>.json`` (reports) or ``label_<digits>.json``
(labels), its body is a JSON object and that object has a ``results`` list.
Of the usable files sharing an offset only the latest counts (ties: the
greater path); the others are superseded.

Bodies are parsed once, with an explicit schema, and exploded into one row
per page element.  Later steps work on those narrow element rows: the choice
of the latest file per offset is a window over rows partitioned by offset,
so no body ever crosses an exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.functions.codes import integer_text_value
from vigil.functions.json import string_list
from vigil.schemas import LABEL_PAGE_DDL, LABEL_TEXT_PAGE_DDL, LANDED_REPORT_PAGE_DDL, PAGE_SIZE

# File names of usable landed pages; the number is the page offset.
REPORT_FILE_NAME = r"^batch_([0-9]+)\.json\z"
LABEL_FILE_NAME = r"^label_([0-9]+)\.json\z"

# Quarantine reasons, in the order they are tested.
REASONS = ("name", "json", "no_results", "superseded")
# Tasks that share the pages of a table, per core: several, since pages differ in length.
PAGE_TASKS_PER_CORE = 4


def spread_pages(files: DataFrame) -> DataFrame:
    """Deal landed files out to all cores by path, whatever files they are stored in.

    A Parquet file of hundreds of pages is often one row group, which only one
    task can read, and parsing a page takes far longer than moving it.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(PAGE_TASKS_PER_CORE * cores, "path")


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*\z", 0)


def page_offset_of(path: Column, pattern: str) -> Column:
    """Offset written in a usable file name, else null."""
    name = file_name(path)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1).try_cast("bigint"))


def parse_pages(files: DataFrame, pattern: str, page_ddl: str) -> DataFrame:
    """One row per landed file: path, landed_at, page_offset, reason, n_results and results.

    ``reason`` is 'name', 'json', 'no_results' or null.  Files failing the
    name test are never parsed.  The JSON parser stops behind the first
    value, so a body counts only if it is one item of a list that goes on.
    """
    offset = page_offset_of(F.col("path"), pattern)
    whole = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(",0]"))).eqNullSafe(F.lit(2))
    staged = files.select(
        "path",
        "landed_at",
        offset.alias("page_offset"),
        F.when(offset.isNotNull() & whole, F.from_json("body", page_ddl)["results"]).alias("results"),
        "body",
    )
    reason = (
        F.when(F.col("page_offset").isNull(), F.lit("name"))
        .when(F.col("results").isNotNull(), F.lit(None).cast("string"))
        .when(~whole | F.json_object_keys("body").isNull(), F.lit("json"))
        .otherwise(F.lit("no_results"))
    )
    return staged.select(
        "path",
        "landed_at",
        "page_offset",
        reason.alias("reason"),
        F.size("results").alias("n_results"),
        "results",
    )


def explode_pages(files: DataFrame, pattern: str, page_ddl: str) -> DataFrame:
    """One row per element of every landed file, plus one row per file without elements.

    Columns: those of :func:`parse_pages` with position (null on the file's
    own row when it has no elements) and element in place of results.
    """
    return parse_pages(files, pattern, page_ddl).select(
        "path",
        "landed_at",
        "page_offset",
        "reason",
        F.when(F.col("reason").isNull(), F.col("n_results")).cast("int").alias("n_results"),
        F.posexplode_outer("results").alias("position", "element"),
    )


def _latest_file() -> Column:
    w = Window.partitionBy("page_offset")
    return F.max(F.struct("landed_at", "path")).over(w)


def file_status(rows: DataFrame) -> DataFrame:
    """One row per landed file: path, landed_at, page_offset, n_results, reason.

    ``reason`` is null for the used file of each offset and 'superseded' for
    an older usable file of the same offset.
    """
    files = rows.where(F.col("position").isNull() | (F.col("position") == 0)).select(
        "path", "landed_at", "page_offset", "n_results", "reason"
    )
    usable = files.where(F.col("reason").isNull()).withColumn("_latest", _latest_file())
    usable = usable.select(
        "path",
        "landed_at",
        "page_offset",
        "n_results",
        F.when(F.struct("landed_at", "path") == F.col("_latest"), F.lit(None).cast("string"))
        .otherwise(F.lit("superseded"))
        .alias("reason"),
    )
    return files.where(F.col("reason").isNotNull()).unionByName(usable)


def current_elements(rows: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Rows of the used file of every offset.

    With ``keep_empty_pages`` the row of a used file without elements is kept
    (``position`` null), so a page that landed empty can still replace an
    older page.
    """
    usable = rows.where(F.col("reason").isNull()).withColumn("_latest", _latest_file())
    current = usable.where(F.struct("landed_at", "path") == F.col("_latest")).drop("_latest")
    if keep_empty_pages:
        return current
    return current.where(F.col("position").isNotNull())


def quarantine(status: DataFrame, source: str) -> DataFrame:
    """Files that cannot or must not be ingested: source, path, reason."""
    return status.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "path", "reason"
    )


# ---------------------------------------------------------------- reports


def explode_report_pages(files: DataFrame) -> DataFrame:
    """Element rows of landed report pages (see :func:`explode_pages`)."""
    return explode_pages(files, REPORT_FILE_NAME, LANDED_REPORT_PAGE_DDL)


def to_archive_form(report: Column) -> Column:
    """Convert a landed report (JSON form) to the archive's nested form.

    Drug name fields become lists (a string is a one-element list, a blank
    string an empty list) and the version becomes an integer or null.
    """
    def openfda_lists(openfda: Column) -> Column:
        return F.when(
            openfda.isNotNull(),
            F.struct(
                string_list(openfda["generic_name"]).alias("generic_name"),
                string_list(openfda["brand_name"]).alias("brand_name"),
                string_list(openfda["substance_name"]).alias("substance_name"),
            ),
        )

    drugs = F.transform(
        report["patient"]["drug"], lambda d: d.withField("openfda", openfda_lists(d["openfda"]))
    )
    patient = F.when(
        report["patient"].isNotNull(), report["patient"].withField("drug", drugs)
    )
    return report.withField("patient", patient).withField(
        "safetyreportversion", integer_text_value(report["safetyreportversion"])
    )


def landed_report_rows(rows: DataFrame) -> DataFrame:
    """Element rows with the report in archive form, spread into top-level columns.

    Columns: path, landed_at, page_offset, position, report_id and every
    archive report field.  Rows of files without elements keep null fields.
    """
    converted = rows.select(
        "path",
        "landed_at",
        "page_offset",
        "reason",
        "n_results",
        F.col("position").cast("int").alias("position"),
        (F.col("page_offset") + F.col("position")).alias("report_id"),
        to_archive_form(F.col("element")).alias("report"),
    )
    return converted.select(
        "path", "landed_at", "page_offset", "reason", "n_results", "position", "report_id",
        "report.*",
    )


def scan_report_pages(files: DataFrame) -> DataFrame:
    """Raw scan: one row per report element of every usable file, superseded included."""
    rows = explode_report_pages(files)
    return rows.where(F.col("reason").isNull() & F.col("position").isNotNull()).select(
        "path",
        "page_offset",
        F.col("position").cast("int").alias("position"),
        (F.col("page_offset") + F.col("position")).alias("report_id"),
        F.col("element.safetyreportid").alias("safetyreportid"),
        integer_text_value(F.col("element.safetyreportversion")).alias("safetyreportversion"),
        F.coalesce(F.size("element.patient.drug"), F.lit(0)).cast("int").alias("drug_entries"),
        F.coalesce(F.size("element.patient.reaction"), F.lit(0)).cast("int").alias(
            "reaction_entries"
        ),
    )


def report_file_status(files: DataFrame) -> DataFrame:
    """File status of landed report pages."""
    return file_status(explode_report_pages(files))


def ingest_progress(status: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Resume state over the used files: pages, reports and the next offset.

    An empty page counts no reports but still advances the next offset.
    """
    used = status.where(F.col("reason").isNull())
    return used.agg(
        F.count_distinct("page_offset").alias("pages"),
        F.coalesce(F.sum("n_results"), F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce(F.max("page_offset") + F.lit(page_size), F.lit(0)).cast("bigint").alias(
            "next_offset"
        ),
    )


# ---------------------------------------------------------------- labels


def explode_label_pages(files: DataFrame, page_ddl: str = LABEL_PAGE_DDL) -> DataFrame:
    """Element rows of landed label pages (see :func:`explode_pages`)."""
    return explode_pages(files, LABEL_FILE_NAME, page_ddl)


def label_docs(rows: DataFrame, more_lists: tuple[str, ...] = ()) -> DataFrame:
    """One row per label of the used label files, names and warnings as lists."""
    current = current_elements(rows)
    e = F.col("element")
    return current.select(
        (F.col("page_offset") + F.col("position")).alias("label_id"),
        e["id"].alias("doc_id"),
        string_list(e["openfda"]["generic_name"]).alias("openfda_generic_name"),
        string_list(e["openfda"]["brand_name"]).alias("openfda_brand_name"),
        string_list(e["openfda"]["substance_name"]).alias("openfda_substance_name"),
        string_list(e["generic_name"]).alias("generic_name"),
        string_list(e["brand_name"]).alias("brand_name"),
        string_list(e["boxed_warning"]).alias("boxed_warning"),
        string_list(e["black_box_warning"]).alias("black_box_warning"),
        string_list(e["openfda"]["has_black_box_warning"]).alias("has_black_box_warning"),
        *[string_list(e[name]).alias(name) for name in more_lists],
    )


def scan_label_docs(files: DataFrame) -> DataFrame:
    """Label documents of landed label pages."""
    return label_docs(explode_label_pages(files))


def scan_label_texts(files: DataFrame) -> DataFrame:
    """Label documents with the texts of their ``warnings`` field as well."""
    return label_docs(explode_label_pages(files, LABEL_TEXT_PAGE_DDL), ("warnings",))


def invalid_landed_files(report_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Quarantine list of both landing tables: source, path, reason."""
    reports = quarantine(file_status(explode_report_pages(report_files)), "report_pages")
    labels = quarantine(file_status(explode_label_pages(label_files)), "label_pages")
    return reports.unionByName(labels)


def _raw_files(reader, landing_dir: str) -> DataFrame:
    text = reader.format("text").option("wholetext", True).option("recursiveFileLookup", True).load(landing_dir)
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw landed files of a folder and those below it, as ``(path, landed_at, body)`` rows.

    ``landed_at`` is the file's modification time.
    """
    return _raw_files(spark.read, landing_dir)


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 10_000) -> DataFrame:
    """The same rows as a stream.  Files must be immutable once they appear.

    A file that arrives late counts however old it is.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", "36500d")
    return _raw_files(reader, landing_dir)
