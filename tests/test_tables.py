"""Laws of the jobs over the smallest generated tables."""

import duckdb
from pyspark.sql import functions as F

from vigil.plans import dataset as D
from vigil.plans import keys as K
from vigil.plans import landing as LP


def test_enrichment_laws(spark, small_tables):
    ds = D.enrich_boxed_warning(spark, small_tables)
    n = duckdb.sql(f"select count(distinct report_id) from '{small_tables}/reports.parquet'").fetchall()[0][0]
    assert ds.count() == n == ds.select("report_id").distinct().count()
    by_flag = D.hospitalization_by_boxed_warning(spark, small_tables).collect()
    assert sum(r["reports"] for r in by_flag) == n
    hosp = ds.where(F.col("seriousnesshospitalization") == 1).count()
    assert sum(r["hospitalized"] for r in by_flag) == hosp
    assert ds.where(F.col("has_black_box_warning").isNull()).count() == 0


def test_key_jobs_agree(spark, small_tables):
    index = K.drug_report_index(spark, small_tables)
    exact = index.select("drug_key").distinct().count()
    approx = K.approx_distinct_drug_keys(spark, small_tables).first()["distinct_keys"]
    assert abs(approx - exact) <= 0.05 * exact
    cov = K.drug_key_coverage(spark, small_tables).first()
    assert cov["distinct_keys"] == exact == cov["cached_keys"] + cov["uncached_keys"]
    assert K.uncached_drug_keys(spark, small_tables).count() == cov["uncached_keys"]
    top = K.top_drug_keys(spark, small_tables).orderBy("rank").collect()
    counts = index.groupBy("drug_key").count().orderBy(F.desc("count"), "drug_key").limit(20).collect()
    assert [(r["drug_key"], r["reports"]) for r in top] == [(r["drug_key"], r["count"]) for r in counts]
    dictionary = K.drug_name_dictionary(spark, small_tables)
    entries = K.drug_entry_keys(spark, small_tables)
    assert dictionary.agg(F.sum("entries")).first()[0] == entries.where(F.col("drug_key").isNotNull()).count()


def test_refresh_is_stable(spark, small_tables):
    refreshed = K.refresh_flag_cache(spark, small_tables)
    cache = duckdb.sql(f"select count(*) from '{small_tables}/flag_cache.parquet'").fetchall()[0][0]
    assert refreshed.where("source = 'cache'").count() == cache
    assert refreshed.select("drug_key").distinct().count() == refreshed.count()


def test_landed_laws(spark, small_tables):
    scan = LP.scan_report_pages(spark, small_tables)
    per_file = scan.groupBy("path").agg(F.max("position").alias("m"), F.count("*").alias("n"))
    assert per_file.where(F.col("m") + 1 != F.col("n")).count() == 0
    ingest = LP.ingest_report_pages(spark, small_tables)
    progress = LP.ingest_progress(spark, small_tables).first()
    assert ingest.count() == progress["reports"]
    assert ingest.select("report_id").distinct().count() == ingest.count()
