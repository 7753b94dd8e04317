from pyspark.sql import functions as F

from tests.helpers import landed_frame, page_body
from vigil.operators.paging import take_pages_to_target
from vigil.plans.landing import ingest_landed
from vigil.sources import landed as LD
from vigil.sources.archive import LISTING_TASKS, archive_rows, read_archive, write_pages


def _rep(srid, role="1", product="p", hosp=None):
    return {"safetyreportid": srid, "seriousnesshospitalization": hosp,
            "patient": {"drug": [{"drugcharacterization": role, "medicinalproduct": product}]}}


def _files(spark):
    return landed_frame(
        spark,
        [
            ("landing/reports/d1/batch_0.json", "2026-05-01 00:00:00", page_body([_rep("a"), _rep("b")])),
            ("landing/reports/d1/batch_300.json", "2026-05-01 00:00:00", page_body([_rep("c")])),
            ("landing/reports/d2/batch_300.json", "2026-05-02 00:00:00", page_body([_rep("c2"), _rep("d2")])),
            ("landing/reports/d3/batch_1200.json", "2026-05-03 00:00:00", page_body([])),
            ("landing/reports/d3/batch_skip9.json", "2026-05-03 00:00:00", page_body([_rep("z")])),
            ("landing/reports/d3/batch_600.json.part", "2026-05-03 00:00:00", page_body([_rep("z")])),
            ("landing/reports/d3/batch_900.json", "2026-05-03 00:00:00", '{"results": [{"a": 1},'),
            ("landing/reports/d3/batch_1500.json", "2026-05-03 00:00:00", '{"error": {"code": "X"}}'),
            ("landing/reports/d4/batch_0.json", "2026-05-01 00:00:00", page_body([_rep("tie")])),
        ],
    )


def test_quarantine_reasons(spark):
    status = LD.report_file_status(_files(spark))
    got = {r["path"]: r["reason"] for r in LD.quarantine(status, "report_pages").collect()}
    assert got == {
        "landing/reports/d3/batch_skip9.json": "name",
        "landing/reports/d3/batch_600.json.part": "name",
        "landing/reports/d3/batch_900.json": "json",
        "landing/reports/d3/batch_1500.json": "no_results",
        "landing/reports/d1/batch_300.json": "superseded",
        # Same landed_at: the greater path wins.
        "landing/reports/d1/batch_0.json": "superseded",
    }


def test_damaged_pages_do_not_count(spark):
    good = page_body([_rep("a")])
    bodies = {"batch_0.json": good + " trailing", "batch_1.json": good + good, "batch_2.json": good + ", {}", "batch_3.json": f"[{good}]",
              "batch_4.json": good[:-1], "batch_5.json": "", "batch_6.json\n": good, "batch_7.json": f" {good}\n", "batch_8.json": good + "}"}
    files = landed_frame(spark, [(f"landing/{name}", "2026-05-01 00:00:00", body) for name, body in bodies.items()])
    got = {r["path"].removeprefix("landing/"): r["reason"] for r in LD.report_file_status(files).collect()}
    assert got == dict.fromkeys(bodies, "json") | {"batch_6.json\n": "name", "batch_7.json": None}


def test_progress_counts_empty_page(spark):
    row = LD.ingest_progress(LD.report_file_status(_files(spark))).first()
    assert (row["pages"], row["reports"], row["next_offset"]) == (3, 3, 1500)


def test_no_files_progress(spark):
    empty = landed_frame(spark, [("landing/reports/x/readme.txt", "2026-05-01 00:00:00", "{}")])
    row = LD.ingest_progress(LD.report_file_status(empty)).first()
    assert (row["pages"], row["reports"], row["next_offset"]) == (0, 0, 0)


def test_scan_includes_superseded(spark):
    rows = LD.scan_report_pages(_files(spark)).collect()
    assert len(rows) == 2 + 1 + 2 + 1
    assert {r["report_id"] for r in rows if r["path"].endswith("d2/batch_300.json")} == {300, 301}


def test_ingest_uses_latest_file(spark, scratch):
    features, _ = ingest_landed(spark, _files(spark), scratch)
    got = sorted((r["report_id"], r["drug_keys"]) for r in features.collect())
    assert got == [(0, ["P"]), (300, ["P"]), (301, ["P"])]


def test_archive_pages_replaced_whole(spark, scratch):
    archive = spark.createDataFrame(
        [(0, 0, "a"), (1, 0, "b"), (300, 300, "c"), (301, 300, "d"), (1200, 1200, "e")],
        "report_id long, page_offset long, safetyreportid string",
    )
    for name in ("safetyreportversion", "receivedate", "companynumb", "serious",
                 "seriousnesshospitalization", "seriousnessdeath", "seriousnesslifethreatening",
                 "seriousnessother", "occurcountry", "primarysource", "patient"):
        archive = archive.withColumn(name, F.lit(None))
    archive = archive.withColumn("landed_at", F.current_timestamp())
    write_pages(archive_rows(archive.repartition("page_offset"), "archive"), f"{scratch}/archive")
    rows = LD.landed_report_rows(LD.explode_report_pages(_files(spark)))
    landed = archive_rows(LD.current_elements(rows, keep_empty_pages=True), "landed")
    write_pages(landed, f"{scratch}/archive")
    first = sorted((r["report_id"], r["source"]) for r in read_archive(spark, f"{scratch}/archive").collect())
    write_pages(landed, f"{scratch}/archive")
    second = sorted((r["report_id"], r["source"]) for r in read_archive(spark, f"{scratch}/archive").collect())
    assert first == second == [(0, "landed"), (300, "landed"), (301, "landed")]


def test_take_pages_to_target(spark):
    pages = spark.createDataFrame([(o * 300, 300) for o in range(40)], "page_offset long, reports long")
    taken = take_pages_to_target(pages, 10_000).orderBy("page_offset").collect()
    assert len(taken) == 34 and taken[-1]["rows_before"] == 33 * 300
    small = spark.createDataFrame([(0, 5), (300, 0), (600, 5)], "page_offset long, reports long")
    assert [r["page_offset"] for r in take_pages_to_target(small, 100).orderBy("page_offset").collect()] == [0, 300]


def test_few_tasks_list_the_pages_of_an_archive(spark, scratch):
    context = spark.sparkContext
    pages = 2 * context.defaultParallelism + 40
    rows = spark.range(pages).selectExpr("id * 300 as report_id", "id * 300 as page_offset", "0 as position")
    write_pages(rows.repartition("page_offset"), f"{scratch}/archive")
    before = spark.conf.get(LISTING_TASKS)
    context.setJobGroup(scratch, "read the archive")
    try:
        archive = read_archive(spark, f"{scratch}/archive")
        status = context.statusTracker()
        stages = [s for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds]
        tasks = [status.getStageInfo(s).numTasks for s in stages]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= context.defaultParallelism
    assert archive.count() == pages and spark.conf.get(LISTING_TASKS) == before
