import contextlib
import io
import os

from pyspark.sql import functions as F

from tests.helpers import landed_frame, page_body
from vigil.plans.landing import ingest_landed
from vigil.plans.streams import streaming_enriched_ingest
from vigil.plans.tables import SourceTables
from vigil.streaming import ingest as S


def _rep(srid, hosp=None, product="p"):
    return {"safetyreportid": srid, "seriousnesshospitalization": hosp,
            "patient": {"drug": [{"drugcharacterization": "1", "medicinalproduct": product}]}}


WAVES = [
    [("landing/reports/d1/batch_0.json", "2026-05-01 00:00:00", page_body([_rep("a", "1"), _rep("b")])),
     ("landing/reports/d1/batch_skip3.json", "2026-05-01 00:00:00", page_body([_rep("z")]))],
    [("landing/reports/d2/batch_300.json", "2026-05-02 00:00:00", page_body([_rep("c"), _rep("d", "1")]))],
    [("landing/reports/d3/batch_0.json", "2026-05-03 00:00:00", page_body([_rep("a2", "2")])),
     ("landing/reports/d3/batch_600.json", "2026-05-03 00:00:00", page_body([]))],
    [("landing/reports/d0/batch_300.json", "2026-04-01 00:00:00", page_body([_rep("old", "1")]))],
]


def _land(spark, folder, wave, index):
    landed_frame(spark, wave).coalesce(1).write.parquet(os.path.join(folder, f"wave_{index}"))


def _rows(spark, table_dir):
    return sorted(
        (r["report_id"], r["seriousnesshospitalization"]) for r in S.read_page_table(spark, table_dir, S.RAW_COLUMNS).collect()
    )


def test_stream_resumes_and_replaces_pages(spark, scratch):
    landing, table, checkpoint = (os.path.join(scratch, d) for d in ("landing", "table", "cp"))
    os.makedirs(landing)

    def run():
        files = (
            spark.readStream.schema("path string, landed_at timestamp, body string")
            .option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(landing)
        )
        S.start_incremental_ingest(files, table, checkpoint).awaitTermination()

    _land(spark, landing, WAVES[0], 0)
    run()
    assert _rows(spark, table) == [(0, 1), (1, 0)]
    run()
    assert _rows(spark, table) == [(0, 1), (1, 0)]
    _land(spark, landing, WAVES[1], 1)
    _land(spark, landing, WAVES[2], 2)
    _land(spark, landing, WAVES[3], 3)
    run()
    streamed = _rows(spark, table)
    assert streamed == [(0, 0), (300, 0), (301, 1)]

    every = landed_frame(spark, [f for wave in WAVES for f in wave])
    batch, _ = ingest_landed(spark, every, os.path.join(scratch, "batch"))
    assert sorted((r["report_id"], r["seriousnesshospitalization"]) for r in batch.collect()) == streamed
    reasons = {r["path"]: r["reason"] for r in S.unused_files(spark, table).collect()}
    assert reasons["landing/reports/d1/batch_skip3.json"] == "name"
    assert reasons["landing/reports/d0/batch_300.json"] == "superseded"
    assert reasons["landing/reports/d1/batch_0.json"] == "superseded"


def test_class_counts_follow_replaced_pages(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, wave in enumerate(WAVES):
        _land(spark, landing, wave, i)
    stream = (
        spark.readStream.schema("path string, landed_at timestamp, body string")
        .option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(landing)
    )
    S.start_class_counts(stream, os.path.join(scratch, "work")).awaitTermination()
    got = {r["seriousnesshospitalization"]: (r["reports"], r["share"]) for r in S.current_class_counts(spark, os.path.join(scratch, "work")).collect()}
    assert got == {0: (2, 2 / 3), 1: (1, 1 / 3)}


def test_class_counts_go_on_after_a_restart(spark, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    os.makedirs(landing)
    assert {(r["reports"], r["share"]) for r in S.current_class_counts(spark, work).collect()} == {(0, 0.0)}
    seen = []
    for i, wave in enumerate(WAVES):
        _land(spark, landing, wave, i)
        for _ in range(2):  # the second run finds nothing new
            stream = spark.readStream.schema("path string, landed_at timestamp, body string").option("recursiveFileLookup", True).parquet(landing)
            S.start_class_counts(stream, work).awaitTermination()
            seen.append(tuple(r["reports"] for r in S.current_class_counts(spark, work).orderBy("seriousnesshospitalization").collect()))
    assert seen == [(1, 1), (1, 1), (2, 2), (2, 2), (2, 1), (2, 1), (2, 1), (2, 1)]


def test_a_replayed_batch_counts_once(spark, scratch):
    table = os.path.join(scratch, "rows")
    for _ in range(2):
        S._append(S.landed_rows(landed_frame(spark, WAVES[0])), table, 0)
    assert _rows(spark, table) == [(0, 1), (1, 0)]
    assert [r["reason"] for r in S.unused_files(spark, table).collect()] == ["name"]


def test_one_batch_takes_many_part_files(spark, scratch):
    for wave in WAVES:
        landed_frame(spark, wave).coalesce(1).write.mode("append").parquet(f"{scratch}/report_pages.parquet")
    label = page_body([{"id": "1", "generic_name": "p", "boxed_warning": "made up for the test"}])
    landed_frame(spark, [("landing/labels/d1/label_0.json", "2026-05-01 00:00:00", label)]).write.parquet(f"{scratch}/label_pages.parquet")
    rows = streaming_enriched_ingest(spark, scratch, f"{scratch}/work").collect()
    assert sorted((r["report_id"], r["seriousnesshospitalization"], r["has_black_box_warning"]) for r in rows) == [(0, 0, 1), (300, 0, 1), (301, 1, 1)]
    assert spark.read.parquet(f"{scratch}/work/enriched").select("batch_id").distinct().count() == 1


def test_class_counts_parse_each_page_once(spark):
    every = landed_frame(spark, [f for wave in WAVES for f in wave] + [("landing/reports/d4/batch_600.json", "2026-06-01 00:00:00", "{"), ("landing/reports/d4/batch_900.json", "2026-06-01 00:00:00", "{")])
    counts = S.page_class_counts(every)
    assert sorted(map(tuple, counts.collect())) == [(0, 1, 0), (300, 1, 1), (600, 0, 0)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        S.page_class_counts(every).explain(True)
    assert plan.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].count("from_json") == 1


def test_pages_of_one_file_are_parsed_by_many_tasks(spark, scratch):
    files = [(f"landing/reports/d1/batch_{300 * i}.json", "2026-05-01 00:00:00", page_body([_rep(f"r{i}")])) for i in range(40)]
    for name in ("report_pages", "label_pages"):
        landed_frame(spark, files).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    tasks = []

    def sink(batch, batch_id):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())

    S._start(S.table_stream(spark, scratch, "report_pages.parquet"), sink, f"{scratch}/checkpoint", {}).awaitTermination()
    tables = SourceTables(spark, scratch)
    tasks += [pages.select(F.spark_partition_id()).distinct().count() for pages in (tables.report_pages(), tables.label_pages())]
    assert len(tasks) == 3 and min(tasks) > 1
