"""Collection from folders of raw JSON pages into an output folder that the caller names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.plans.dataset import enrich
from vigil.schemas import DATASET_COLUMNS
from vigil.sources import landed as LD
from vigil.sources.flag_cache import read_flag_cache
from vigil.streaming import ingest as S


def collect_page_folder(
    spark: SparkSession, pages_dir: str, labels_dir: str, cache_path: str, out_dir: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Turn raw report pages into the enriched dataset in ``out_dir``, and go on there on the next run.

    Report pages are read as files, each once: their rows are added to
    ``<out_dir>/page_rows``, and ``<out_dir>/checkpoint`` knows the files used.
    If there are new ones, the dataset, the refreshed flag cache and the list
    of unused files are written to a folder of their own, and a row in
    ``<out_dir>/results`` makes it the current one.  So readers never see half
    a result, and a run after a stop takes up what is missing.  Label pages
    decide the drug keys that neither the cache at ``cache_path`` nor an
    earlier run has decided.  Returns the current dataset.
    """
    rows = f"{out_dir}/page_rows"
    S.start_incremental_ingest(LD.landed_file_stream(spark, pages_dir, max_files_per_batch), rows, f"{out_dir}/checkpoint").awaitTermination()
    log = S.read_or_none(spark, rows)
    last = -1 if log is None else log.agg(F.max("batch_id")).first()[0]
    results = S.read_or_none(spark, f"{out_dir}/results")
    current = None if results is None else results.orderBy(F.desc("last_batch"), "folder").first()
    if current is None or current["last_batch"] < last:
        folder = f"result-{uuid.uuid4().hex}"
        path = f"{out_dir}/{folder}"
        cache = read_flag_cache(spark, f"{out_dir}/{current['folder']}/flag_cache" if current else cache_path)
        labels = LD.landed_files(spark, labels_dir)
        unused = S.unused_files(spark, rows).unionByName(LD.quarantine(LD.file_status(LD.explode_label_pages(labels)), "label_pages"))
        unused.write.mode("errorifexists").parquet(f"{path}/unused_files")
        enrich(spark, S.read_page_table(spark, rows, S.RAW_COLUMNS), labels, cache, path)
        spark.createDataFrame([(last, folder)], "last_batch long, folder string").coalesce(1).write.mode("append").parquet(f"{out_dir}/results")
    else:
        folder = current["folder"]
    return spark.read.parquet(f"{out_dir}/{folder}/dataset").select("report_id", *DATASET_COLUMNS)
