import random

from pyspark.sql import functions as F

from vigil.operators import modelling as M
from vigil.operators.ranking import positions, running_totals
from vigil.schemas import NUMERIC_COLUMNS


def _scored(spark, rows):
    return spark.createDataFrame(rows, "report_id long, label int, score double, predicted int")


def _brute_ap(rows):
    pos = [r for r in rows if r[1] == 1]
    total = 0.0
    for r in pos:
        above = [x for x in rows if x[2] >= r[2]]
        total += sum(x[1] for x in above) / len(above)
    return total / len(pos)


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 40)), rnd.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k double, v long").groupBy("k").agg(F.sum("v").alias("v"))
    got = {r["k"]: r["cum_v"] for r in running_totals(df, "k", ["v"], ranges=7).collect()}
    for k in got:
        assert got[k] == sum(v for kk, v in rows if kk <= k)
    desc = {r["k"]: r["cum_v"] for r in running_totals(df, "k", ["v"], descending=True, ranges=5).collect()}
    for k in desc:
        assert desc[k] == sum(v for kk, v in rows if kk >= k)


def test_evaluation_and_threshold_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        label = 1 if rnd.random() < 0.2 else 0
        s = round(min(1.0, max(0.0, rnd.gauss(0.3 + 0.3 * label, 0.2))), 2)
        rows.append((i, label, s, int(s >= 0.5)))
    ev = M.classifier_evaluation(_scored(spark, rows)).first()
    p = sum(r[1] for r in rows)
    tp = sum(1 for r in rows if r[1] == 1 and r[3] == 1)
    pp = sum(r[3] for r in rows)
    assert (ev["positives"], ev["true_positives"], ev["predicted_positives"]) == (p, tp, pp)
    assert abs(ev["pr_auc"] - _brute_ap(rows)) < 1e-9
    assert abs(ev["f1"] - 2 * (tp / p) * (tp / pp) / (tp / p + tp / pp)) < 1e-9

    th = M.recall_threshold_choice(_scored(spark, rows)).first()
    best = max(s for s in {r[2] for r in rows} if sum(1 for r in rows if r[1] == 1 and r[2] >= s) >= 0.8 * p)
    assert th["threshold"] == best
    caught = sum(1 for r in rows if r[1] == 1 and r[2] >= best)
    assert abs(th["recall"] - caught / p) < 1e-12 and th["recall"] >= 0.8


def test_evaluation_without_positives(spark):
    ev = M.classifier_evaluation(_scored(spark, [(1, 0, 0.2, 0), (2, 0, 0.7, 1)])).first()
    assert ev["positives"] == 0 and ev["recall"] is None and ev["pr_auc"] is None


def test_holdout_is_repeatable_and_about_a_fifth(spark):
    ids = spark.range(20000).withColumnRenamed("id", "report_id")
    a = ids.where(M.holdout_flag()).count()
    b = ids.repartition(7).where(M.holdout_flag()).count()
    assert a == b and 0.18 < a / 20000 < 0.22


def test_impute_fills_from_observed_values(spark):
    df = spark.createDataFrame(
        [(None, 1, None, "US", 0), (30.0, 2, 6, None, 1), (50.0, 3, 1, "US", 0), (40.0, 4, 3, "FR", None)],
        "patient_age double, nb_drugs int, worst_reaction_outcome int, country string, has_black_box_warning int",
    )
    for c in ["nb_reactions", "nb_suspect_drugs"]:
        df = df.withColumn(c, F.lit(1))
    for c in ["patient_sex", "reporter_qualification", "route_of_admin"]:
        df = df.withColumn(c, F.lit("1"))
    df = df.withColumn("is_concomitant_present", F.lit(0))
    out = M.impute_missing_features(df).collect()
    assert all(v is not None for r in out for v in r)
    assert 30.0 <= out[0]["patient_age"] <= 50.0 and out[1]["country"] == "US"
    assert 1 <= out[0]["worst_reaction_outcome"] <= 6


def test_the_classifier_finds_a_rule_behind_many_rare_countries(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        route, country = rng.choice(["048", "042"]), rng.choice(["US", f"C{rng.randrange(900)}"])
        hosp = int(rng.random() < (0.4 if route == "042" else 0.05))
        rows.append((i, float(rng.randint(0, 90)), 1, 1, rng.choice([1, 5, None]), 1, "1", None, route, country, 0, 0, hosp))
    columns = ["report_id", *NUMERIC_COLUMNS, "patient_sex", "reporter_qualification", "route_of_admin", "country", *M.FLAG_FEATURES, "seriousnesshospitalization"]
    types = ["long", "double", "int", "int", "int", "int", "string", "string", "string", "string", "int", "int", "int"]
    inputs = M.model_inputs(spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(columns, types))))
    held = M.holdout_flag()
    classifier = M.train_classifier(inputs.where(~held), penalties=(0.01, 0.1))
    assert classifier.frequent["country"] == ["US"] and set(classifier.frequent["route_of_admin"]) == {"048", "042"}
    result = M.classifier_evaluation(M.score(classifier, inputs.where(held))).first()
    share = inputs.where(held).agg({"_label": "avg"}).first()[0]
    assert result["pr_auc"] >= 1.5 * share and result["recall"] > 0.8


def test_positions_have_no_gaps_among_ties(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([0.5, 0.5, rng.random()])) for i in range(2000)]
    found = positions(spark.createDataFrame(rows, "report_id long, score double"), [F.desc("score"), F.asc("report_id")]).collect()
    assert {r["report_id"]: r["position"] for r in found} == {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
