from pyspark.sql import functions as F

from tests.helpers import archive_frame, drug, report
from vigil.operators.features import drug_entry_keys, extract_report_features, report_drug_keys


def _one(spark, rep):
    return extract_report_features(archive_frame(spark, [rep])).first().asDict()


def test_empty_report(spark):
    row = _one(spark, {"report_id": 1, "page_offset": 0, "landed_at": "2026-05-01 00:00:00"})
    assert row["nb_drugs"] == 0 and row["nb_reactions"] == 0 and row["nb_suspect_drugs"] == 0
    assert row["is_concomitant_present"] == 0 and row["seriousnesshospitalization"] == 0
    assert row["has_black_box_warning"] == 0 and row["drug_keys"] == []
    assert row["patient_age"] is None and row["worst_reaction_outcome"] is None
    assert row["route_of_admin"] is None


def test_roles_outcomes_and_target(spark):
    drugs = [drug(" 1 "), drug("1"), drug("1.0"), drug("01"), drug(None), drug("2")]
    row = _one(spark, report(1, drugs=drugs, reactions=["x", "6.0", None, " 3 "], hosp=" 1", age="45.5"))
    assert row["nb_suspect_drugs"] == 2
    assert row["nb_drugs"] == 6
    assert row["is_concomitant_present"] == 1
    assert row["worst_reaction_outcome"] == 3
    assert row["nb_reactions"] == 4
    assert row["seriousnesshospitalization"] == 1
    assert row["patient_age"] == 45.5
    assert _one(spark, report(2, reactions=["5", "6"], hosp="2"))["worst_reaction_outcome"] == 6
    assert _one(spark, report(3, hosp="2"))["seriousnesshospitalization"] == 0


def test_primary_route_is_chosen_before_its_route(spark):
    row = _one(spark, report(1, drugs=[drug("1", None, "A"), drug("1", "048", "B")]))
    assert row["route_of_admin"] is None
    row = _one(spark, report(2, drugs=[drug("2", "048", "A"), drug("2", "001", "B")]))
    assert row["route_of_admin"] == "048"
    assert row["drug_keys"] == ["A", "B"]


def test_key_rules(spark):
    cases = [
        (report(1, drugs=[drug("1", generic=[""], brand=["B"])]), []),
        (report(2, drugs=[drug("1", generic=[None, "X"], brand=["B"])]), ["B"]),
        (report(3, drugs=[drug("1", product="   "), drug("2", product="named")]), []),
        (report(4, drugs=[drug("1", product="b"), drug("1", product="a"), drug("1", product="b")]), ["B", "A"]),
        (report(5, drugs=[drug("1", generic=[], brand=[], substance=["Sub 10 mg"], product="p")]), ["SUB"]),
        (report(6, drugs=[drug("1", generic=["Gen"], product="p")]), ["GEN"]),
    ]
    got = {
        r["report_id"]: r["drug_keys"]
        for r in report_drug_keys(archive_frame(spark, [c for c, _ in cases])).collect()
    }
    assert got == {c["report_id"]: keys for c, keys in cases}


def test_latest_copy_wins(spark):
    old = report(7, reactions=["1"], landed_at="2026-01-01 00:00:00")
    new = report(7, reactions=["4"], landed_at="2026-02-01 00:00:00")
    rows = extract_report_features(archive_frame(spark, [old, new, old])).collect()
    assert len(rows) == 1 and rows[0]["worst_reaction_outcome"] == 4


def test_drug_entry_positions(spark):
    rep = report(1, drugs=[drug("2", product="x 5 mg"), drug("1", product="(y)"), drug(None)])
    rows = drug_entry_keys(archive_frame(spark, [rep])).orderBy("drug_position").collect()
    assert [(r["drug_position"], r["is_suspect"], r["drug_key"]) for r in rows] == [
        (0, False, "X"), (1, True, ""), (2, False, None)
    ]


def test_feature_plan_has_no_python_and_one_exchange(spark, capsys):
    reports = archive_frame(spark, [report(1, drugs=[drug("1", product="a")])])
    capsys.readouterr()
    extract_report_features(reports).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_suspects_never_exceed_drugs(spark, small_tables):
    from vigil.sources.tables import read_table

    feats = extract_report_features(read_table(spark, small_tables, "reports"))
    assert feats.where(F.col("nb_suspect_drugs") > F.col("nb_drugs")).count() == 0
    assert feats.count() == read_table(spark, small_tables, "reports").select("report_id").distinct().count()
