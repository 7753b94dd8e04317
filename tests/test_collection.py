"""Collection from folders of raw pages; all reports and labels are made up for the tests."""

import json
import os

from tests.helpers import page_body
from vigil.plans.collection import collect_page_folder
from vigil.plans.dataset import enrich
from vigil.plans.landing import ingest_landed
from vigil.sources import landed as LD
from vigil.sources.flag_cache import empty_flag_cache


def _report(name, product, hosp="2"):
    drug = {"drugcharacterization": "1", "medicinalproduct": product}
    return {"safetyreportid": name, "seriousnesshospitalization": hosp, "occurcountry": "NA", "patient": {"drug": [drug], "patientonsetage": "048"}}


def _land(folder, name, body, at):
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(body)
    os.utime(os.path.join(folder, name), (at, at))


def test_runs_go_on_where_the_last_one_ended(spark, scratch):
    pages, labels, out = (os.path.join(scratch, x) for x in ("pages", "labels", "out"))
    label = {"id": "1", "generic_name": "Aspirin", "boxed_warning": "made up"}
    _land(labels, "d1/label_0.json", page_body([label]), 1_000)
    _land(labels, "d1/label_50.json", "{", 1_000)
    _land(pages, "d1/batch_0.json", page_body([_report("a", "aspirin"), _report("b", "other", "1")]), 5_000)
    _land(pages, "d1/batch_300.json", page_body([_report("c", "other")]), 5_000)
    _land(pages, "d1/batch_600.json", json.dumps({"error": "none"}), 5_000)

    def run():
        rows = collect_page_folder(spark, pages, labels, os.path.join(scratch, "no-cache"), out).collect()
        return {r["report_id"]: (r["has_black_box_warning"], r["seriousnesshospitalization"], r["country"]) for r in rows}

    first = {0: (1, 0, "NA"), 1: (0, 1, "NA"), 300: (0, 0, "NA")}
    assert run() == first
    results = spark.read.parquet(f"{out}/results").collect()
    assert run() == first and spark.read.parquet(f"{out}/results").collect() == results
    unused = spark.read.parquet(f"{out}/{results[0]['folder']}/unused_files").collect()
    assert {(os.path.basename(r["path"]), r["reason"]) for r in unused} == {("batch_600.json", "no_results"), ("label_50.json", "json")}

    _land(pages, "d2/batch_0.json", page_body([_report("a2", "other")]), 6_000)
    _land(pages, "d0/batch_300.json", page_body([_report("old", "aspirin")]), 100)  # arrives late, but is older
    _land(pages, "d2/batch_600.json", page_body([_report("d", "aspirin", "1")]), 6_000)
    again = run()
    assert again == {0: (0, 0, "NA"), 300: (0, 0, "NA"), 600: (1, 1, "NA")}

    features, _ = ingest_landed(spark, LD.landed_files(spark, pages), os.path.join(scratch, "batch"))
    whole = enrich(spark, features, LD.landed_files(spark, labels), empty_flag_cache(spark), os.path.join(scratch, "whole")).dataset
    assert {r["report_id"]: (r["has_black_box_warning"], r["seriousnesshospitalization"], r["country"]) for r in whole.collect()} == again
