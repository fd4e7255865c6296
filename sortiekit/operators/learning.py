"""Learned models over missions, trained and applied with Spark ML and DataFrame
aggregations so training data and scoring stay distributed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.operators.joins import broadcast_if_small
from sortiekit.session import cut_lineage

# --- weight-anomaly verdicts ------------------------------------------------------

VERDICT_FEATURES = ("log_ratio", "abs_diff", "rel_diff", "pounds_like", "cents_apart", "null_parts",
                    "sum_above")


def anomaly_features(s: Column, t: Column, null_parts: Column) -> dict[str, Column]:
    """Numeric evidence about one disagreement between a component sum ``s`` and a
    recorded total ``t``: how far apart (absolute, relative, in decades), whether
    the sum is about 2000 times the total (pounds keyed as tons), whether they
    are within a couple of cents, and which side is larger."""
    ratio = F.when((t > 0) & (s > 0), s / t)
    return {
        "log_ratio": F.coalesce(F.log10(ratio), F.lit(-9.0)),
        "abs_diff": F.abs(s - t),
        "rel_diff": F.abs(s - t) / F.greatest(F.abs(s), F.abs(t), F.lit(1e-9)),
        "pounds_like": F.when(F.abs(ratio - 2000) <= 1, 1.0).otherwise(0.0),
        "cents_apart": F.when(F.abs(s - t) <= 0.021, 1.0).otherwise(0.0),
        "null_parts": null_parts.cast("double"),
        "sum_above": F.when(s > t, 1.0).otherwise(0.0),
    }


def verdict_pipeline(label: str = "verdict", seed: int = 11) -> Pipeline:
    """String-index the verdict, assemble the evidence, and fit a random forest."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=list(VERDICT_FEATURES), outputCol="_features")
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", numTrees=40, maxDepth=6,
                                    seed=seed)
    return Pipeline(stages=[indexer, assembler, forest])


def predict_verdicts(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Apply a fitted verdict pipeline: predicted verdict and its class probability."""
    labels = model.stages[0].labels
    out = PipelineModel(stages=model.stages[1:]).transform(features)
    out = IndexToString(inputCol="prediction", outputCol="predicted_verdict", labels=labels).transform(out)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


# --- majority back-off classifier -------------------------------------------------

@dataclass
class BackoffModel:
    """Most common label per key, tried from the most specific key set down."""

    levels: list[tuple[list[str], DataFrame]]
    fallback: str

    def predict(self, df: DataFrame, out: str) -> DataFrame:
        pred = None
        cur = df
        for i, (keys, table) in enumerate(self.levels):
            name = f"_p{i}"
            side = table.select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], F.col("_mode").alias(name))
            cond = [cur[k].eqNullSafe(side[f"_k{j}"]) for j, k in enumerate(keys)]
            cur = cur.join(broadcast_if_small(side), cond, "left").drop(*[f"_k{j}" for j in range(len(keys))])
            pred = F.col(name) if pred is None else F.coalesce(pred, F.col(name))
        cur = cur.withColumn(out, F.coalesce(pred, F.lit(self.fallback)) if pred is not None
                             else F.lit(self.fallback))
        return cur.drop(*[f"_p{i}" for i in range(len(self.levels))])


def mode_table(train: DataFrame, keys: Sequence[str], label: str, min_support: int, rows: str | None = None) -> DataFrame:
    """Per key, the most frequent label (ties to the smaller label), for keys seen
    at least ``min_support`` times. Counting is a partial aggregation; the
    window only ranks the few labels of one key. If given, the column ``rows`` says how
    many rows each row stands for."""
    counts = train.groupBy(*keys, label).agg(_row_count(rows).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col(label))
    ranked = counts.withColumns({"_r": F.row_number().over(w), "_support": F.sum("_n").over(Window.partitionBy(*keys))})
    return ranked.where((F.col("_r") == 1) & (F.col("_support") >= min_support)) \
        .select(*keys, F.col(label).alias("_mode"))


def _row_count(rows: str | None) -> Column:
    return F.count(F.lit(1)) if rows is None else F.sum(rows)


def fit_backoff(train: DataFrame, chain: Sequence[Sequence[str]], label: str, min_support: int = 5,
                rows: str | None = None) -> BackoffModel:
    levels = [(list(keys), mode_table(train, keys, label, min_support, rows)) for keys in chain]
    fallback = train.groupBy(label).agg(_row_count(rows).alias("_n")).orderBy(F.col("_n").desc(), F.col(label)).first()[label]
    return BackoffModel(levels, fallback)


def accuracy(df: DataFrame, label: str, pred: str, rows: str | None = None) -> float:
    right = F.when(F.col(label) == F.col(pred), F.lit(1) if rows is None else F.col(rows)).otherwise(0)
    row = df.agg((F.sum(right) / _row_count(rows)).alias("a")).first()
    return float(row["a"] or 0.0)


def select_backoff(examples: DataFrame, validation: str, chains: Sequence[Sequence[Sequence[str]]],
                   label: str, min_support: int = 5) -> BackoffModel:
    """Fit each candidate chain on the examples whose column ``validation`` is false and
    keep the one most accurate on the others; then refit it on both.

    Each chain reads the examples once, to count them by its keys and the label."""
    best, best_acc = None, -1.0
    for chain in chains:
        keys = list(dict.fromkeys(k for level in chain for k in level))
        counts = cut_lineage(examples.groupBy(validation, *keys, label).agg(F.count(F.lit(1)).alias("_rows")))
        model = fit_backoff(counts.where(~F.col(validation)), chain, label, min_support, "_rows")
        acc = accuracy(model.predict(counts.where(validation), "_pred"), label, "_pred", "_rows")
        if acc > best_acc:
            best, best_acc = (counts, chain), acc
    return fit_backoff(*best, label, min_support, "_rows")


# --- tonnage regression -------------------------------------------------------------

def tonnage_pipeline(categorical: Sequence[str]) -> Pipeline:
    """Log-linear tonnage model: log(tons) from log(aircraft count) and one-hot
    categorical columns (unseen categories get their own slot)."""
    idx = [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep") for c in categorical]
    enc = OneHotEncoder(inputCols=[f"_{c}_i" for c in categorical], outputCols=[f"_{c}_v" for c in categorical],
                        handleInvalid="keep")
    asm = VectorAssembler(inputCols=["_log_aircraft"] + [f"_{c}_v" for c in categorical], outputCol="_x")
    reg = LinearRegression(featuresCol="_x", labelCol="_log_tons", regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[*idx, enc, asm, reg])


# --- robust outlier scores --------------------------------------------------------

def robust_z(df: DataFrame, group: str, value: str, name: str, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score of ``value`` within ``group``: distance from the group median
    in units of 1.4826 median absolute deviations (a group with no spread gets 0,
    a null value stays null).
    Medians come from percentile_approx per group, joined back as a small table."""
    med = df.groupBy(F.col(group).alias("_g")).agg(F.percentile_approx(value, 0.5, accuracy).alias("_med"))
    with_med = df.join(broadcast_if_small(med), df[group].eqNullSafe(med["_g"]), "left").drop("_g")
    dev = with_med.withColumn("_dev", F.abs(F.col(value) - F.col("_med")))
    mad = dev.groupBy(F.col(group).alias("_g")).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("_mad"))
    out = dev.join(broadcast_if_small(mad), dev[group].eqNullSafe(mad["_g"]), "left").drop("_g")
    z = (F.when(F.col(value).isNull(), F.lit(None).cast("double"))
         .when(F.col("_mad") > 0, (F.col(value) - F.col("_med")) / (F.lit(1.4826) * F.col("_mad")))
         .otherwise(0.0))
    return out.withColumn(name, z).drop("_med", "_dev", "_mad")
