"""Streams of landed report files that keep tables current as files arrive.

A stream yields landed files ``(path, landed_at, body)`` in micro-batches;
the query's checkpoint records which files were processed, so a restart
resumes where it stopped and a rerun without new files does nothing.

Each micro-batch parses its files once and appends their flattened rows to
a log; files without reports and unusable files leave one row each.  Nothing
is looked up or replaced then, so a batch costs what its files cost.  Readers
choose the latest usable file of every page offset (landed_at, then path).
A batch that is replayed after a stop appends its rows again under a later
attempt, and readers take a file's latest attempt only.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.functions.codes import code_is
from vigil.operators import enrich as E
from vigil.operators.features import flatten_reports
from vigil.operators.labels import decide_names, label_names
from vigil.schemas import DATASET_COLUMNS, FLAG_CACHE_DDL, LANDED_FILES_DDL, LANDED_REPORT_PAGE_DDL
from vigil.sources import landed as LD

ROW_COLUMNS = [
    "path", "landed_at", "page_offset", "reason", "n_results", "position", "report_id",
    "safetyreportid", "safetyreportversion",
]
RAW_COLUMNS = ["report_id", "page_offset", *DATASET_COLUMNS, "drug_keys"]
# Part files of a table that one batch takes up: enough for all cores of a cluster, while a stop repeats one batch only.
MAX_FILES_PER_BATCH = 200


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def table_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream landed-file rows stored as Parquet files of ``folder`` matching ``file_glob``.

    A table that is itself a folder of part files is streamed from that folder.
    A batch takes many files and deals their pages out to all cores.
    """
    table = f"{folder.rstrip('/')}/{file_glob}"
    if "*" not in file_glob and not any(f.endswith(f"/{file_glob}") for f in spark.read.schema(LANDED_FILES_DDL).parquet(table).inputFiles()):
        folder, file_glob = table, "*"
    return LD.spread_pages(
        spark.readStream.schema(LANDED_FILES_DDL)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", file_glob)
        .parquet(folder)
    )


def landed_rows(files: DataFrame) -> DataFrame:
    """Flattened rows of landed report files: one per report, and one per file without reports."""
    return flatten_reports(LD.landed_report_rows(LD.explode_report_pages(files)), keep=ROW_COLUMNS)


def _append(rows: DataFrame, path: str, batch_id: int) -> None:
    marked = rows.withColumns({"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(time.time_ns())})
    marked.write.mode("append").parquet(path)


def read_page_table(spark: SparkSession, log_dir: str, columns: list[str]) -> DataFrame:
    """Current rows of the pages in a log: those of the latest usable file of each offset."""
    log = read_or_none(spark, log_dir)
    if log is None:
        nothing = landed_rows(spark.createDataFrame([], LANDED_FILES_DDL))
        return nothing.select(*columns)
    latest = F.max(F.struct("landed_at", "path", "attempt")).over(Window.partitionBy("page_offset"))
    current = log.where(F.col("reason").isNull()).withColumn("_latest", latest)
    current = current.where(F.struct("landed_at", "path", "attempt") == F.col("_latest"))
    return current.where(F.col("position").isNotNull()).select(*columns)


def unused_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Quarantine list of a log: source, path and reason of every file that is not used."""
    log = read_or_none(spark, log_dir)
    if log is None:
        log = landed_rows(spark.createDataFrame([], LANDED_FILES_DDL))
    files = log.where(F.coalesce("position", F.lit(0)) == 0).select("path", "landed_at", "page_offset", "n_results", "reason", "position")
    return LD.quarantine(LD.file_status(files.dropDuplicates(["path"])), "report_pages")


def _start(files: DataFrame, sink, checkpoint_dir: str, trigger: dict, mode: str = "append") -> StreamingQuery:
    writer = files.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ------------------------------------------------------------ raw features


def start_incremental_ingest(files: DataFrame, log_dir: str, checkpoint_dir: str, **trigger) -> StreamingQuery:
    """Start the stream that logs the raw feature rows of landed pages (see :func:`read_page_table`)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _append(landed_rows(batch), log_dir, batch_id)

    return _start(files, sink, checkpoint_dir, trigger)


# ------------------------------------------------------------ enriched rows


class EnrichedSink:
    """``foreachBatch`` handler: features, boxed-warning flags and cache growth.

    New keys of a batch get their label decision and are appended to the
    cache; keys are new relative to the starting cache and the entries of
    earlier batches only, so a replay finds and decides the same keys.
    """

    def __init__(self, log_dir: str, cache_dir: str, base_cache: DataFrame, decided_names: DataFrame) -> None:
        self.log_dir = log_dir
        self.cache_dir = cache_dir
        self.base_cache = base_cache.select("drug_key", "flag")
        self.decided = decided_names.select(F.col("name").alias("drug_key"), "warning")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = landed_rows(batch).persist()
        try:
            cache = self.base_cache
            added = read_or_none(spark, self.cache_dir)
            if added is not None:
                earlier = added.where(F.col("batch_id") < batch_id).select("drug_key", "flag").distinct()
                cache = cache.unionByName(earlier)
            keys = E.distinct_report_keys(rows.where(F.col("position").isNotNull()))
            new = E.uncached_drug_keys(keys, cache).join(self.decided, on="drug_key", how="left")
            new = new.select("drug_key", F.coalesce("warning", F.lit(0)).cast("int").alias("flag"), F.current_timestamp().alias("cached_at"))
            _append(new, self.cache_dir, batch_id)
            added = spark.read.parquet(self.cache_dir).where(F.col("batch_id") == batch_id)
            flagged = cache.unionByName(added.select("drug_key", "flag")).where(F.col("flag") == 1)
            # Superseded files of one batch can share report ids, so rows are told apart by file and position.
            row = F.struct("path", "position")
            flags = E.backfill_boxed_warning(rows.withColumn("report_id", row), flagged).select(
                F.col("report_id.path").alias("path"), F.col("report_id.position").alias("position"), "has_black_box_warning"
            )
            enriched = rows.drop("has_black_box_warning").join(flags.where(F.col("position").isNotNull()), on=["path", "position"], how="left")
            _append(enriched, self.log_dir, batch_id)
        finally:
            rows.unpersist()


def start_enriched_ingest(
    files: DataFrame,
    label_files: DataFrame,
    base_cache: DataFrame,
    work_dir: str,
    **trigger,
) -> StreamingQuery:
    """Start the stream keeping the enriched table current and the cache growing.

    Label decisions per normalized name are computed once and written under
    ``work_dir`` before the stream starts.
    """
    spark = files.sparkSession
    decided_path = f"{work_dir}/label_decisions"
    if read_or_none(spark, decided_path) is None:
        decide_names(label_names(LD.scan_label_docs(label_files))).write.mode("overwrite").parquet(
            decided_path
        )
    sink = EnrichedSink(f"{work_dir}/enriched", f"{work_dir}/cache_additions", base_cache, spark.read.parquet(decided_path))
    return _start(files, sink, f"{work_dir}/checkpoint", trigger)


def refreshed_cache(spark: SparkSession, base_cache: DataFrame, work_dir: str) -> DataFrame:
    """Starting cache plus every entry the enriched stream has added."""
    added = read_or_none(spark, f"{work_dir}/cache_additions")
    base = base_cache.select("drug_key", "flag", F.lit("cache").alias("source"))
    if added is None:
        return base
    return base.unionByName(added.select("drug_key", "flag", F.lit("lookup").alias("source")).distinct())


# ------------------------------------------------------------ class counts


def page_class_counts(files: DataFrame) -> DataFrame:
    """Reports per target class in the latest usable file of every page offset.

    On a stream this is an aggregation whose state holds one row per page: a
    later file takes the place of an earlier one, whose reports stop counting.
    """
    pages = LD.parse_pages(files, LD.REPORT_FILE_NAME, LANDED_REPORT_PAGE_DDL).where(F.col("page_offset").isNotNull())
    hospitalized = F.size(F.filter("results", lambda r: F.coalesce(code_is(r["seriousnesshospitalization"], "1"), F.lit(False))))
    counted = pages.select("page_offset", "landed_at", "path", "n_results", "reason", hospitalized.alias("class_1"))
    # Unusable files are left out here, since a filter on the reason would parse every page a second time.
    usable = F.when(F.col("reason").isNull(), F.struct("landed_at", "path", "n_results", "class_1"))
    latest = counted.groupBy("page_offset").agg(F.max(usable).alias("latest")).where(F.col("latest").isNotNull())
    return latest.select("page_offset", (F.col("latest.n_results") - F.col("latest.class_1")).alias("class_0"), "latest.class_1")


def start_class_counts(files: DataFrame, work_dir: str, **trigger) -> StreamingQuery:
    """Start the stream that keeps the reports per class; each batch writes one row of totals."""

    def sink(pages: DataFrame, batch_id: int) -> None:
        totals = pages.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("class_0", "class_1")])
        _append(totals, f"{work_dir}/class_counts", batch_id)

    return _start(page_class_counts(files), sink, f"{work_dir}/checkpoint", trigger, mode="complete")


def current_class_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Reports per class 0 and 1 after the last batch, with shares."""
    totals = read_or_none(spark, f"{work_dir}/class_counts")
    if totals is None:
        totals = spark.createDataFrame([], "class_0 long, class_1 long, batch_id long")
    last = totals.agg(F.max_by(F.struct("class_0", "class_1"), "batch_id").alias("last"))
    counts = [F.coalesce(F.col(f"last.class_{k}"), F.lit(0)) for k in (0, 1)]

    def share(count: Column) -> Column:
        return F.coalesce(F.try_divide(count.cast("double"), counts[0] + counts[1]), F.lit(0.0))

    rows = [F.struct(F.lit(k).alias("seriousnesshospitalization"), n.alias("reports"), share(n).alias("share")) for k, n in enumerate(counts)]
    return last.select(F.inline(F.array(*rows)))


def empty_cache(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FLAG_CACHE_DDL)
