"""The review list of newly landed reports, on the small tables."""

from pyspark.sql import functions as F

from vigil.plans import landing, modelling


def test_only_new_reports_are_ranked(spark, small_tables):
    ranked = modelling.rank_reports_for_review(spark, small_tables).collect()
    current = {r["report_id"]: r["seriousnesshospitalization"] for r in landing.ingest_report_pages(spark, small_tables).collect()}
    archived = {(r[0], r[1]) for r in spark.read.parquet(f"{small_tables}/reports.parquet").select("safetyreportid", "safetyreportversion").distinct().collect()}
    files = landing.scan_report_pages(spark, small_tables).withColumn("file", F.struct("path", "page_offset"))
    versions = {}
    for r in files.collect():
        versions.setdefault((r["report_id"], r["safetyreportid"]), set()).add(r["safetyreportversion"])
    assert ranked and [r["position"] for r in sorted(ranked, key=lambda r: (-r["score"], r["report_id"]))] == list(range(1, len(ranked) + 1))
    for r in ranked:
        assert r["label"] == current[r["report_id"]] and 0 <= r["score"] <= 1
        assert any(None in (r["safetyreportid"], v) or (r["safetyreportid"], v) not in archived for v in versions[r["report_id"], r["safetyreportid"]])
    listed = {r["report_id"] for r in ranked}
    for (report_id, number), found in versions.items():
        if report_id in current and all((number, v) not in archived for v in found) and len([k for k in versions if k[0] == report_id]) == 1:
            assert report_id in listed
