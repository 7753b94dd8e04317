"""Preparing the dataset for a classifier, training it and judging it.

Fill values and clip bounds come from one aggregate each; categorical codes
are joined from the small code table by broadcast after a row-count check.
The classifier is an MLlib pipeline trained on reports chosen by a seeded
hash of their id.  Ranking metrics (average precision, the recall threshold)
use distributed running totals over the distinct scores, never a window
over all rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.profile import unpivot_text, value_counts
from vigil.operators.ranking import running_totals
from vigil.schemas import CATEGORICAL_COLUMNS, DEFAULT_ROLES, NUMERIC_COLUMNS, TARGET_COLUMN
from vigil.session import bounded_broadcast

# Share of reports held out for evaluation, and the salt of the hash that picks them.
HOLDOUT_SHARE = 0.2
HOLDOUT_SALT = 20260507
# Largest category-code table joined by broadcast.
MAX_BROADCAST_CODES = 1_000_000
# Recall the decision threshold must keep.
TARGET_RECALL = 0.8

TEXT_CATEGORIES = ["patient_sex", "reporter_qualification", "route_of_admin", "country"]
FLAG_FEATURES = ["has_black_box_warning", "is_concomitant_present"]
# Outcome codes have an order, but it isn't one of severity throughout (6 is unknown).
MODEL_CATEGORIES = [*TEXT_CATEGORIES, "worst_reaction_outcome"]
# Categories with a smaller share of the training rows are taken together.
LEAST_CATEGORY_SHARE = 0.01
# Penalty of the regression; on archives of 5,000 and 50,000 reports, folds of the training rows chose it over 0.01 and 1.
PENALTY = 0.1
TUNING_FOLDS = 3
FOLD_SALT = 11


def impute_missing_features(dataset: DataFrame) -> DataFrame:
    """Fill every null feature: numeric columns with their median (rounded for
    integer columns), categorical columns with their most frequent value.

    Fill values come from the features alone, never from the target.
    """
    types = dict(dataset.dtypes)
    med = dataset.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, 10_000).alias(c) for c in NUMERIC_COLUMNS]
    ).first()
    fills: dict[str, object] = {}
    for c in NUMERIC_COLUMNS:
        if med[c] is None:
            continue
        fills[c] = float(med[c]) if types[c] == "double" else int(round(med[c]))
    counts = value_counts(dataset, CATEGORICAL_COLUMNS).where(F.col("value").isNotNull())
    modes = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("value").alias("value"))).alias("top")
    )
    for row in modes.select("column_name", "top.value").collect():
        c, v = row["column_name"], row["value"]
        fills[c] = v if types[c] == "string" else int(v)
    return dataset.fillna(fills)


def clip_outliers(
    dataset: DataFrame,
    columns: tuple[str, ...] = ("nb_drugs", "nb_reactions", "nb_suspect_drugs"),
    upper: float = 0.99,
) -> DataFrame:
    """Cap skewed count features at their ``upper`` quantile (nulls stay null)."""
    bounds = dataset.agg(
        *[F.percentile_approx(F.col(c).cast("double"), upper, 10_000).alias(c) for c in columns]
    ).first()
    out = dataset
    for c in columns:
        if bounds[c] is not None:
            cap = F.lit(bounds[c]).cast(dict(dataset.dtypes)[c])
            out = out.withColumn(c, F.when(F.col(c) > cap, cap).otherwise(F.col(c)))
    return out


def encode_categories(dataset: DataFrame, codes: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS,
                      max_broadcast_codes: int = MAX_BROADCAST_CODES) -> DataFrame:
    """Long form report_id, column_name, value, code (null codes as -1).

    ``codes`` is the category-code table (read back from storage so the
    size check is cheap); it is small, so the skewed values of the long
    table never meet a shuffle.
    """
    long = unpivot_text(dataset, columns, keep=["report_id"])
    table = bounded_broadcast(codes.select("column_name", F.col("value").alias("_v"), "code"), max_broadcast_codes)
    joined = long.join(
        table,
        on=(long["column_name"] == table["column_name"]) & long["value"].eqNullSafe(table["_v"]),
        how="left",
    )
    return joined.select(
        "report_id", long["column_name"], "value", F.coalesce("code", F.lit(-1)).cast("int").alias("code")
    )


def holdout_flag(id_col: str = "report_id", share: float = HOLDOUT_SHARE, salt: int = HOLDOUT_SALT) -> Column:
    """True for about ``share`` of the ids, chosen by a seeded hash of the id alone."""
    u = F.xxhash64(F.lit(salt), F.col(id_col)).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    return u < F.lit(share)


@dataclass
class Classifier:
    """A trained model, and the values of each text category that it tells apart."""

    frequent: dict[str, list[str]]
    model: PipelineModel


def frequent_values(train: DataFrame, least_share: float = LEAST_CATEGORY_SHARE) -> dict[str, list[str]]:
    """Values of each text category with ``least_share`` of the rows or more, so at most 1 / ``least_share``."""
    counts = value_counts(train, MODEL_CATEGORIES).withColumn("total", F.sum("rows").over(Window.partitionBy("column_name")))
    frequent: dict[str, list[str]] = {c: [] for c in MODEL_CATEGORIES}
    for row in counts.where(F.col("rows") >= F.col("total") * least_share).collect():
        frequent[row["column_name"]].append(row["value"])
    return frequent


def group_rare_values(rows: DataFrame, frequent: dict[str, list[str]]) -> DataFrame:
    """Give all other values of a category one name: a few reports say little about a country or a route."""
    return rows.withColumns({c: F.when(F.col(c) == "", "(empty)").when(F.col(c).isin(values), F.col(c)).otherwise("(rare)") for c, values in frequent.items()})


def feature_pipeline() -> Pipeline:
    """Median imputation and one-hot categories, assembled into one vector."""
    numeric_in = [f"_num_{c}" for c in NUMERIC_COLUMNS]
    numeric_out = [f"_imp_{c}" for c in NUMERIC_COLUMNS]
    indexed, encoded = ([f"{kind}_{c}" for c in MODEL_CATEGORIES] for kind in ("_idx", "_oh"))
    return Pipeline(stages=[
        StringIndexer(inputCols=MODEL_CATEGORIES, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=numeric_in, outputCols=numeric_out, strategy="median"),
        VectorAssembler(inputCols=[*numeric_out, *encoded, *(f"_flag_{c}" for c in FLAG_FEATURES)], outputCol="_features", handleInvalid="keep"),
    ])


def model_inputs(dataset: DataFrame, target: str = TARGET_COLUMN) -> DataFrame:
    """The eleven features in model form, the label and report_id; nothing else."""
    return dataset.select(
        "report_id",
        F.col(target).cast("double").alias("_label"),
        *[F.col(c).cast("double").alias(f"_num_{c}") for c in NUMERIC_COLUMNS],
        *[F.coalesce(F.col(c).cast("string"), F.lit("(missing)")).alias(c) for c in MODEL_CATEGORIES],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"_flag_{c}") for c in FLAG_FEATURES],
    )


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight class 1 by the ratio of class 0 to class 1 rows."""
    counts = train.agg(
        F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg")
    ).first()
    ratio = (counts["neg"] / counts["pos"]) if counts["pos"] else 1.0
    return train.withColumn("_weight", F.when(F.col("_label") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))


def train_classifier(train: DataFrame, penalties: tuple[float, ...] = (PENALTY,)) -> Classifier:
    """A weighted logistic regression; of several penalties, the one that does best over folds of the training rows."""
    frequent = frequent_values(train)
    weighted = group_rare_values(with_class_weights(train), frequent)
    features = feature_pipeline().fit(weighted)
    fold = F.pmod(F.xxhash64(F.lit(FOLD_SALT), "report_id"), F.lit(TUNING_FOLDS)).cast("int")
    ready = features.transform(weighted).select("_features", "_label", "_weight", fold.alias("_fold")).persist()
    try:
        regression = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", maxIter=50)
        grid = ParamGridBuilder().addGrid(regression.regParam, penalties).build()
        judge = BinaryClassificationEvaluator(labelCol="_label", metricName="areaUnderPR")
        folds = ready.groupBy("_fold").agg(F.count_distinct("_label").alias("labels")).where("labels = 2")
        if len(penalties) > 1 and folds.count() == TUNING_FOLDS:
            tuning = CrossValidator(estimator=regression, estimatorParamMaps=grid, evaluator=judge, numFolds=TUNING_FOLDS, foldCol="_fold", parallelism=len(penalties))
            best = tuning.fit(ready).bestModel
        else:  # one penalty, or too few rows to judge them by
            best = regression.setRegParam(penalties[0]).fit(ready)
    finally:
        ready.unpersist()
    return Classifier(frequent, PipelineModel(stages=[*features.stages, best]))


def score(classifier: Classifier, rows: DataFrame) -> DataFrame:
    """report_id, label, score in [0, 1] and predicted (score >= 0.5)."""
    scored = classifier.model.transform(group_rare_values(rows, classifier.frequent))
    p = F.get(vector_to_array("probability"), 1)
    return scored.select(
        "report_id",
        F.col("_label").cast("int").alias("label"),
        p.alias("score"),
        (p >= 0.5).cast("int").alias("predicted"),
    )


def hospitalization_classifier(dataset: DataFrame) -> DataFrame:
    """Hold out about a fifth of the reports, train on the rest, score the held-out ones."""
    inputs = model_inputs(dataset).where(F.col("_label").isNotNull())
    held = holdout_flag()
    model = train_classifier(inputs.where(~held))
    return score(model, inputs.where(held))


def score_curve(scored: DataFrame) -> DataFrame:
    """Per distinct score, descending: rows and positives at or above it."""
    per_score = scored.groupBy("score").agg(
        F.count("*").alias("n"), F.sum("label").cast("bigint").alias("pos")
    )
    return running_totals(per_score, "score", ["n", "pos"], descending=True)


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _f1(recall: Column, precision: Column) -> Column:
    return F.try_divide(F.lit(2.0) * recall * precision, recall + precision)


def classifier_evaluation(scored: DataFrame) -> DataFrame:
    """positives, predicted_positives, true_positives, recall, precision, f1 and pr_auc.

    pr_auc is the average precision: the mean over label-1 rows of the
    precision among rows scoring at least as high.
    """
    counts = scored.agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("predicted") == 1).alias("predicted_positives"),
        F.count_if((F.col("label") == 1) & (F.col("predicted") == 1)).alias("true_positives"),
    )
    curve = score_curve(scored)
    ap = curve.agg(
        _ratio(F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_n")), F.sum("pos")).alias("pr_auc")
    )
    recall = _ratio(F.col("true_positives"), F.col("positives"))
    precision = _ratio(F.col("true_positives"), F.col("predicted_positives"))
    both = counts.withColumn("_k", F.lit(1)).join(F.broadcast(ap.withColumn("_k", F.lit(1))), on="_k")
    return both.select(
        "positives",
        "predicted_positives",
        "true_positives",
        recall.alias("recall"),
        precision.alias("precision"),
        _f1(recall, precision).alias("f1"),
        "pr_auc",
    )


def recall_threshold_choice(scored: DataFrame, target_recall: float = TARGET_RECALL) -> DataFrame:
    """The largest threshold whose rule catches at least ``target_recall`` of the positives."""
    curve = score_curve(scored)
    total = scored.agg(F.count_if(F.col("label") == 1).alias("P"))
    staged = curve.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), on="_k")
    ok = staged.where((F.col("P") > 0) & (F.col("cum_pos") >= F.lit(target_recall) * F.col("P")))
    best = ok.agg(F.max(F.struct("score", "cum_pos", "cum_n", "P")).alias("b"))
    recall = _ratio(F.col("b.cum_pos"), F.col("b.P"))
    precision = _ratio(F.col("b.cum_pos"), F.col("b.cum_n"))
    return best.select(
        F.col("b.score").alias("threshold"),
        recall.alias("recall"),
        precision.alias("precision"),
        _f1(recall, precision).alias("f1"),
    )
