"""Learned queries: reviewer-verdict prediction, target imputation, expected
tonnage, payload outlier scores and aircraft alias suggestions.

Models are fitted when a query is built (Spark ML jobs over distributed training
rows); the returned DataFrame scores lazily. Rows whose mission_id is divisible
by 5 are held out of training wherever a model is evaluated, so the held-out
accuracy measures generalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortiekit.functions.numeric import FRAG, HE, INC, TOTAL
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.operators.learning import (
    VERDICT_FEATURES,
    accuracy,
    anomaly_features,
    fit_backoff,
    predict_verdicts,
    robust_z,
    select_backoff,
    tonnage_pipeline,
    verdict_pipeline,
)
from sortiekit.functions.names import matches_any_rule
from sortiekit.plans.missions import cleaning_rules, enriched_missions
from sortiekit.session import cut_lineage
from sortiekit.sources.tables import read_aircraft_types, read_anomaly_reviews

HOLDOUT_MODULUS = 5


def _held_out() -> F.Column:
    return F.col("mission_id") % HOLDOUT_MODULUS == 0


# --- verdicts -----------------------------------------------------------------------

def verdict_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reported mission id: the evidence of its most recently keyed
    flagged row (a partial-aggregated ``max`` by keying time)."""
    flagged = enriched_missions(spark, data_dir, names=False).where(F.col("is_anomaly"))
    null_parts = sum(F.col(c).isNull().cast("int") for c in (HE, INC, FRAG))
    feats = anomaly_features(F.col("component_sum"), F.col(TOTAL), null_parts)
    rows = flagged.select("mission_id", "entered_at", *[v.alias(k) for k, v in feats.items()])
    best = rows.groupBy("mission_id").agg(F.max(F.struct("entered_at", *VERDICT_FEATURES)).alias("_f"))
    return best.select("mission_id", *[F.col(f"_f.{c}").alias(c) for c in VERDICT_FEATURES])


def verdict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mission's latest decided verdict (by reviewed_at, then review_id)."""
    decided = read_anomaly_reviews(spark, data_dir).where(F.col("verdict").isNotNull())
    g = decided.groupBy("mission_id").agg(F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("_l"))
    return g.select("mission_id", F.col("_l.verdict").alias("verdict"))


def _verdict_model(spark: SparkSession, data_dir: str):
    feats = verdict_features(spark, data_dir)
    labelled = feats.join(verdict_labels(spark, data_dir), "mission_id")
    model = verdict_pipeline().fit(labelled.where(~_held_out()))
    return model, feats, labelled


def anomaly_verdict_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted reviewer verdict and its confidence for every reported mission,
    learned from decided reviews of missions outside the held-out fifth."""
    model, feats, _ = _verdict_model(spark, data_dir)
    return predict_verdicts(model, feats).select("mission_id", "predicted_verdict", "confidence")


def verdict_holdout_accuracy(spark: SparkSession, data_dir: str) -> float:
    """Accuracy of the verdict model on labelled held-out missions."""
    model, _, labelled = _verdict_model(spark, data_dir)
    scored = predict_verdicts(model, labelled.where(_held_out()))
    return accuracy(scored, "verdict", "predicted_verdict")


# --- target imputation --------------------------------------------------------------

# Candidate back-off chains, most specific key set first; theater alone is always a
# candidate, so the chosen chain is at least as accurate on validation.
TARGET_CHAINS = (
    (("theater",),),
    (("theater", "target_city"), ("theater",)),
    (("theater", "unit_id"), ("theater",)),
    (("theater", "aircraft_series"), ("theater",)),
    (("theater", "lat_band", "lon_band"), ("theater",)),
)


def _target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_missions(spark, data_dir).withColumns({
        "lat_band": F.floor(F.col("target_latitude") / 5),
        "lon_band": F.floor(F.col("target_longitude") / 5),
    })


def _target_model(rows: DataFrame):
    known = rows.where(F.col("target_country").isNotNull() & ~_held_out())
    keys = dict.fromkeys(k for chain in TARGET_CHAINS for level in chain for k in level)
    train, validation = (part.select("target_country", *keys) for part in known.randomSplit([0.85, 0.15], seed=17))
    # Written once, as every chain reads them.
    examples = cut_lineage(train.withColumn("_validation", F.lit(False)).unionByName(
        validation.withColumn("_validation", F.lit(True))))
    return select_backoff(examples, "_validation", TARGET_CHAINS, "target_country")


def missing_target_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted target country for clean missions that have none (and for the
    held-out fifth), from the most common target of the best-validated key chain."""
    rows = _target_rows(spark, data_dir)
    model = _target_model(rows)
    todo = rows.where(F.col("target_country").isNull() | _held_out())
    return model.predict(todo, "predicted_target").select("mission_id", "predicted_target")


def target_imputation_scores(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """(model accuracy, per-theater majority accuracy) on held-out rows with a target."""
    rows = _target_rows(spark, data_dir)
    model = _target_model(rows)
    held = rows.where(F.col("target_country").isNotNull() & _held_out())
    train = rows.where(F.col("target_country").isNotNull() & ~_held_out())
    base = fit_backoff(train, [["theater"]], "target_country", min_support=1)
    return (accuracy(model.predict(held, "_p"), "target_country", "_p"),
            accuracy(base.predict(held, "_p"), "target_country", "_p"))


# --- tonnage regression -------------------------------------------------------------

TONNAGE_CATEGORIES = ("aircraft_series",)


def _tonnage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = enriched_missions(spark, data_dir).where((F.col("attacking_aircraft") > 0) & (F.col(TOTAL) > 0))
    return rows.withColumns({"_log_aircraft": F.log(F.col("attacking_aircraft").cast("double")),
                             "_log_tons": F.log(F.col(TOTAL))})


def mission_tonnage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected tonnage of each mission from its aircraft count and cleaned aircraft
    type (log-linear model fitted outside the held-out fifth), and the ratio of
    recorded to expected tonnage."""
    rows = _tonnage_rows(spark, data_dir)
    model = tonnage_pipeline(TONNAGE_CATEGORIES).fit(rows.where(~_held_out()))
    scored = model.transform(rows).withColumn("predicted_tons", F.exp("prediction"))
    return scored.select("mission_id", TOTAL, "predicted_tons",
                         (F.col(TOTAL) / F.col("predicted_tons")).alias("ratio"))


def tonnage_holdout_error(spark: SparkSession, data_dir: str) -> float:
    """Median relative error |total - predicted| / total on held-out missions."""
    scored = mission_tonnage_regression(spark, data_dir).where(_held_out())
    err = F.abs(F.col(TOTAL) - F.col("predicted_tons")) / F.col(TOTAL)
    return float(scored.agg(F.percentile_approx(err, 0.5, 100_000)).first()[0])


# --- payload outliers ---------------------------------------------------------------

def payload_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsupervised outlier score per clean mission.

    Two robust z-scores, each against the mission's own cleaned aircraft type:
    ``size_z`` for log tonnage per attacking aircraft (log total when the count
    is missing; null for a zero total) and ``mix_z`` for the
    incendiary-plus-fragmentation share of the component sum. ``outlier_score``
    is their Euclidean length (a missing part counts as 0); large means unusual
    for that aircraft.
    """
    rows = enriched_missions(spark, data_dir)
    per_plane = F.when(F.col(TOTAL) <= 0, F.lit(None).cast("double")) \
        .when(F.col("attacking_aircraft") > 0, F.col(TOTAL) / F.col("attacking_aircraft")) \
        .otherwise(F.col(TOTAL))
    parts = F.col("component_sum")
    mix = F.when(parts > 0, (F.coalesce(F.col(INC), F.lit(0.0)) + F.coalesce(F.col(FRAG), F.lit(0.0))) / parts)
    rows = rows.select("mission_id", "aircraft_series", TOTAL, "attacking_aircraft",
                       F.log(per_plane).alias("_size"), F.coalesce(mix, F.lit(0.0)).alias("mix_share"))
    rows = robust_z(rows, "aircraft_series", "_size", "size_z")
    rows = robust_z(rows, "aircraft_series", "mix_share", "mix_z")
    return rows.select("mission_id", "aircraft_series", TOTAL, "attacking_aircraft", "mix_share", "size_z",
                       "mix_z", F.sqrt(F.coalesce(F.col("size_z"), F.lit(0.0)) ** 2
                                       + F.coalesce(F.col("mix_z"), F.lit(0.0)) ** 2).alias("outlier_score"))


# --- aircraft aliases ---------------------------------------------------------------

def aircraft_alias_suggestions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """For raw aircraft texts that no rewrite rule touches and whose cleaned name
    is not in the aircraft list, up to ``top`` known series that resemble them.

    Evidence per (unknown, known) pair: cosine similarity of the two types' unit
    profiles (share of missions per unit), closeness of their median load per
    aircraft, and similarity of the names with case, spaces and hyphens removed
    (1 - edit distance / longer length). Candidates are pairs that share a unit:
    per-type unit counts are joined on the unit, so no all-pairs product of mission
    rows is formed. A name that shares no unit with a known type is compared with the
    listed series that have a letter or digit in common with it. Texts without any
    candidate are listed with nulls.
    """
    clean = enriched_missions(spark, data_dir)
    known = read_aircraft_types(spark, data_dir).select(F.col("series").alias("aircraft_series")).distinct()
    small_known = broadcast_if_small(known)
    rules = cleaning_rules(spark, data_dir)
    uncovered = ~matches_any_rule("raw_aircraft_series", list(rules.aircraft_rules))
    unknown_rows = clean.join(small_known, "aircraft_series", "left_anti").where(uncovered)
    known_rows = clean.join(small_known, "aircraft_series", "left_semi")

    def profile(rows: DataFrame) -> DataFrame:
        per_unit = rows.where(F.col("unit_id").isNotNull()).groupBy("aircraft_series", "unit_id") \
            .agg(F.count(F.lit(1)).alias("_n"))
        norm = per_unit.groupBy("aircraft_series").agg(F.sqrt(F.sum(F.col("_n") ** 2)).alias("_norm"))
        return per_unit.join(norm, "aircraft_series").select(
            "aircraft_series", "unit_id", (F.col("_n") / F.col("_norm")).alias("_w"))

    def load(rows: DataFrame) -> DataFrame:
        per = rows.where(F.col("attacking_aircraft") > 0) \
            .withColumn("_per", F.col(TOTAL) / F.col("attacking_aircraft"))
        return per.groupBy("aircraft_series").agg(F.percentile_approx("_per", 0.5, 10_000).alias("_load"))

    def squash(c: F.Column) -> F.Column:
        return F.regexp_replace(F.upper(c), "[^A-Z0-9]", "")

    u, k = profile(unknown_rows), profile(known_rows)
    pairs = u.alias("u").join(k.alias("k"), "unit_id").groupBy(
        F.col("u.aircraft_series").alias("cleaned_series"), F.col("k.aircraft_series").alias("suggested_series")
    ).agg(F.sum(F.col("u._w") * F.col("k._w")).alias("unit_similarity"))
    pairs = cut_lineage(pairs)
    alone = unknown_rows.select("aircraft_series").distinct().join(
        pairs.select(F.col("cleaned_series").alias("aircraft_series")).distinct(), "aircraft_series", "left_anti")

    def characters(names: DataFrame, name: str) -> DataFrame:
        each = F.explode(F.array_distinct(F.split(squash(F.col("aircraft_series")), "")))
        return names.select(F.col("aircraft_series").alias(name), each.alias("_character")).where("_character != ''")
    by_name = characters(alone, "cleaned_series").join(characters(small_known, "suggested_series"), "_character")
    pairs = pairs.unionByName(by_name.select("cleaned_series", "suggested_series").distinct().withColumn("unit_similarity", F.lit(0.0)))
    lu = load(unknown_rows).withColumnRenamed("aircraft_series", "cleaned_series").withColumnRenamed("_load", "_lu")
    lk = load(known_rows).withColumnRenamed("aircraft_series", "suggested_series").withColumnRenamed("_load", "_lk")
    pairs = pairs.join(lu, "cleaned_series", "left").join(lk, "suggested_series", "left")
    load_sim = F.coalesce(F.least("_lu", "_lk") / F.greatest("_lu", "_lk"), F.lit(0.0))

    a, b = squash(F.col("cleaned_series")), squash(F.col("suggested_series"))
    name_sim = F.when(F.greatest(F.length(a), F.length(b)) > 0,
                      1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).otherwise(0.0)
    scored = pairs.withColumns({"load_similarity": load_sim, "name_similarity": name_sim})
    scored = scored.withColumn("score", 0.5 * F.col("name_similarity") + 0.3 * F.col("unit_similarity")
                               + 0.2 * F.col("load_similarity"))
    w = Window.partitionBy("cleaned_series").orderBy(F.col("score").desc(), "suggested_series")
    best = scored.withColumn("suggestion_rank", F.row_number().over(w)).where(F.col("suggestion_rank") <= top)
    raw = unknown_rows.groupBy(F.col("raw_aircraft_series").alias("raw_aircraft_series"),
                               F.col("aircraft_series").alias("cleaned_series")) \
        .agg(F.count(F.lit(1)).alias("missions"))
    return raw.join(best, "cleaned_series", "left").select(
        "raw_aircraft_series", "cleaned_series", "missions", "suggestion_rank", "suggested_series", "score",
        "name_similarity", "unit_similarity", "load_similarity")
