"""Builders of small nested reports for tests (all values invented)."""

from __future__ import annotations

import json

from vigil.schemas import ARCHIVE_DDL


def drug(role=None, route=None, product=None, generic=None, brand=None, substance=None):
    openfda = None
    if generic is not None or brand is not None or substance is not None:
        openfda = {"generic_name": generic, "brand_name": brand, "substance_name": substance}
    return {
        "drugcharacterization": role,
        "drugadministrationroute": route,
        "medicinalproduct": product,
        "openfda": openfda,
    }


def report(report_id, drugs=None, reactions=None, hosp=None, age=None, sex=None, country=None,
           qualification=None, page_offset=0, landed_at="2026-05-01 00:00:00", srid=None, version=1):
    patient = {
        "patientonsetage": age,
        "patientsex": sex,
        "reaction": None if reactions is None else [{"reactionoutcome": r} for r in reactions],
        "drug": drugs,
    }
    return {
        "report_id": report_id,
        "page_offset": page_offset,
        "safetyreportid": srid or f"R{report_id}",
        "safetyreportversion": version,
        "seriousnesshospitalization": hosp,
        "occurcountry": country,
        "serious": "1",
        "primarysource": None if qualification is None else {"qualification": qualification},
        "patient": patient,
        "landed_at": landed_at,
    }


def archive_frame(spark, rows):
    """An archive DataFrame from report dicts (missing fields are null)."""
    text = [json.dumps(r) for r in rows]
    return spark.read.schema(ARCHIVE_DDL).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").json(
        spark.sparkContext.parallelize(text, 1)
    )


def page_body(results):
    return json.dumps({"meta": {"note": "made up for the test"}, "results": results})


def landed_frame(spark, files):
    """Landed files (path, landed_at, body) from (path, 'YYYY-mm-dd HH:MM:SS', body) tuples."""
    df = spark.createDataFrame(files, "path string, landed_at string, body string")
    return df.selectExpr("path", "to_timestamp(landed_at) as landed_at", "body")
