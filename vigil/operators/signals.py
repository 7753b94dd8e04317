"""Which drugs and reactions are reported together, how often with hospitalization, and which no label warns of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.codes import code_is
from vigil.operators.features import copy_order, latest_copy, report_keys, with_drug_entries
from vigil.session import bounded_broadcast

MIN_INTERACTION_REPORTS = 3
# Largest set of distinct reactions by which label texts are filtered before a shuffle.
MAX_BROADCAST_REACTIONS = 1_000_000


def report_terms(reports: DataFrame) -> DataFrame:
    """One row per distinct report id: its drug keys, distinct reaction terms and the target.

    Columns: report_id, drug_keys, reactions, hospitalized (0 or 1). Terms compare exactly; null
    terms are left out. A report without drugs or reactions keeps its row, with empty lists.
    """
    staged = with_drug_entries(
        reports.select("report_id", "landed_at", copy_order().alias("copy_order"), "patient", "seriousnesshospitalization")
    )
    terms = F.array_distinct(F.filter("patient.reaction.reactionmeddrapt", lambda t: t.isNotNull()))
    return latest_copy(staged.select(
        "report_id", "landed_at", "copy_order",
        report_keys(F.col("entries")).alias("drug_keys"),
        F.coalesce(terms, F.array().cast("array<string>")).alias("reactions"),
        code_is(F.col("seriousnesshospitalization"), "1").cast("int").alias("hospitalized"),
    )).drop("landed_at")


def reaction_term_rates(terms: DataFrame) -> DataFrame:
    """Per reaction term: reports naming it, hospitalized ones among them and their share."""
    counted = terms.select(F.explode("reactions").alias("reaction"), "hospitalized").groupBy("reaction").agg(
        F.count("*").alias("reports"), F.sum("hospitalized").cast("bigint").alias("hospitalized")
    )
    return counted.withColumn("rate", F.col("hospitalized") / F.col("reports"))


def drug_pair_counts(drug_keys: DataFrame) -> DataFrame:
    """Reports carrying both drugs of each pair, the first key before the second.

    ``drug_keys`` has one row per report with its distinct keys. Pairs are made one at a time and
    counted before the shuffle, so a frequent pair costs one row per task.
    """
    ordered = drug_keys.where(F.size("drug_keys") > 1).select(F.array_sort("drug_keys").alias("keys"))
    first = ordered.select("keys", F.posexplode("keys").alias("place", "drug_key_a"))
    later = F.expr("slice(keys, place + 2, size(keys))")
    pairs = first.select("drug_key_a", F.explode(later).alias("drug_key_b"))
    return pairs.groupBy("drug_key_a", "drug_key_b").agg(F.count("*").alias("reports"))


def drug_reaction_signals(terms: DataFrame) -> DataFrame:
    """Proportional reporting ratio of every drug and reaction reported together.

    The ratio divides the reaction's share among reports with the drug by its share among those
    without; it is null when no report without the drug names the reaction. ``terms`` is read
    several times, so pass a stored table.
    """
    pairs = terms.select(F.explode("drug_keys").alias("drug_key"), "reactions").select("drug_key", F.explode("reactions").alias("reaction"))
    pairs = pairs.groupBy("drug_key", "reaction").agg(F.count("*").alias("reports"))
    drugs = terms.select(F.explode("drug_keys").alias("drug_key")).groupBy("drug_key").agg(F.count("*").alias("drug_reports"))
    reactions = terms.select(F.explode("reactions").alias("reaction")).groupBy("reaction").agg(F.count("*").alias("reaction_reports"))
    total = terms.agg(F.count("*").alias("total"))  # one row
    counted = pairs.join(drugs, "drug_key").join(reactions, "reaction").crossJoin(F.broadcast(total))
    others = (F.col("reaction_reports") - F.col("reports")) / (F.col("total") - F.col("drug_reports"))
    ratio = F.when(F.col("reaction_reports") > F.col("reports"), F.col("reports") / F.col("drug_reports") / others)
    return counted.select("drug_key", "reaction", "reports", "drug_reports", "reaction_reports", ratio.alias("prr"))


def drug_interaction_signals(terms: DataFrame, min_reports: int = MIN_INTERACTION_REPORTS) -> DataFrame:
    """Reactions whose share is higher among reports with two drugs than among those with either alone.

    Listed are drugs and reactions that ``min_reports`` reports or more have together, provided that
    each drug is also reported without the other. Reports with one drug alone are never gathered:
    their counts are those of all its reports less those of the pair. ``terms`` is read several
    times, so pass a stored table.
    """
    keys = F.posexplode(F.array_sort("drug_keys")).alias("place", "drug_key_a")
    first = terms.where("size(drug_keys) > 1 and size(reactions) > 0").select(F.array_sort("drug_keys").alias("keys"), "reactions", keys)
    pairs = first.select("drug_key_a", F.explode(F.expr("slice(keys, place + 2, size(keys))")).alias("drug_key_b"), "reactions")
    together = pairs.select("drug_key_a", "drug_key_b", F.explode("reactions").alias("reaction")).groupBy("drug_key_a", "drug_key_b", "reaction")
    together = together.agg(F.count("*").alias("reports")).where(F.col("reports") >= min_reports)

    carried = terms.select(F.explode("drug_keys").alias("drug_key"), "reactions")
    drugs = carried.groupBy("drug_key").agg(F.count("*").alias("n"))
    named = carried.select("drug_key", F.explode("reactions").alias("reaction")).groupBy("drug_key", "reaction").agg(F.count("*").alias("n_named"))
    found = together.join(drug_pair_counts(terms).withColumnRenamed("reports", "pair_reports"), ["drug_key_a", "drug_key_b"])
    for side in ("a", "b"):
        found = found.join(drugs.toDF(f"drug_key_{side}", f"n_{side}"), f"drug_key_{side}")
        found = found.join(named.toDF(f"drug_key_{side}", "reaction", f"named_{side}"), [f"drug_key_{side}", "reaction"])
        found = found.where(f"n_{side} > pair_reports").withColumn(f"rate_{side}", F.expr(f"(named_{side} - reports) / (n_{side} - pair_reports)"))
    found = found.withColumn("rate_both", F.col("reports") / F.col("pair_reports")).where("rate_both > rate_a and rate_both > rate_b")
    return found.select("drug_key_a", "drug_key_b", "reaction", "reports", "pair_reports", "rate_both", "rate_a", "rate_b")


def text_words(text: Column) -> Column:
    """The runs of letters and digits of a text, upper-cased; null for null."""
    return F.filter(F.split(F.upper(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")), " "), lambda w: w != "")


def unwarned_reactions(terms: DataFrame, matches: DataFrame, labels: DataFrame) -> DataFrame:
    """Drugs and reactions reported together although the drug's label doesn't name the reaction.

    ``matches`` has the ``label_id`` of each ``drug_key``, ``labels`` the warning texts of each
    ``label_id``. A label names a reaction whose words follow one another in one of its texts. Texts
    are cut into runs of as many words as reactions have, so naming is an equality; runs that are
    no reaction go before the shuffle. Reactions without a word are left out. ``terms`` is read
    several times, so pass a stored table.
    """
    pairs = terms.select(F.explode("drug_keys").alias("drug_key"), "reactions", "hospitalized")
    pairs = pairs.select("drug_key", F.explode("reactions").alias("reaction"), "hospitalized").groupBy("drug_key", "reaction")
    pairs = pairs.agg(F.count("*").alias("reports"), F.sum("hospitalized").cast("bigint").alias("hospitalized"))
    labelled = pairs.join(matches.where("label_id is not null").select("drug_key", "label_id"), "drug_key")
    labelled = labelled.withColumn("phrase", F.array_join(text_words(F.col("reaction")), " ")).where("phrase != ''")

    reactions = terms.select(F.explode("reactions").alias("reaction")).distinct()
    phrases = reactions.select(F.array_join(text_words(F.col("reaction")), " ").alias("phrase")).where("phrase != ''").distinct()
    lengths = phrases.select(F.size(F.split("phrase", " ")).alias("n")).distinct()
    texts = F.concat(*[F.coalesce(c, F.array().cast("array<string>")) for c in ("warnings", "boxed_warning", "black_box_warning")])
    words = labels.select("label_id", F.explode(texts).alias("text")).select("label_id", text_words(F.col("text")).alias("words"))
    # A row for each length of a reaction in words: a handful.
    runs = words.join(F.broadcast(lengths), F.size("words") >= F.col("n"))
    runs = runs.select("label_id", F.explode(F.expr("transform(sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))")).alias("phrase"))
    named = runs.join(bounded_broadcast(phrases, MAX_BROADCAST_REACTIONS), "phrase", "left_semi").distinct()
    return labelled.join(named, ["label_id", "phrase"], "left_anti").select("drug_key", "reaction", "label_id", "reports", "hospitalized")
