"""k-means on two-dimensional points, refined to an exact fixed point."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.session import cut_lineage

MAX_ROUNDS = 1000
# Exact per-cluster sums: coordinates have at most 10 decimals here.
_COORD = "decimal(30,10)"


def _nearest(x: Column, y: Column, centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance, ties to the lower index)."""
    dists = [F.struct(((x - F.lit(cx)) ** 2 + (y - F.lit(cy)) ** 2).alias("d"), F.lit(i).alias("i"))
             for i, (cx, cy) in enumerate(centres)]
    return F.array_min(F.array(*dists))["i"]


def _means(assigned: DataFrame, x: str, y: str) -> dict[int, tuple[float, float]]:
    rows = assigned.groupBy("cluster").agg(
        (F.sum(F.col(x).cast(_COORD)) / F.count(F.lit(1))).cast("double").alias("cx"),
        (F.sum(F.col(y).cast(_COORD)) / F.count(F.lit(1))).cast("double").alias("cy"),
    ).collect()
    return {r["cluster"]: (r["cx"], r["cy"]) for r in rows}


def kmeans_fixed_point(points: DataFrame, x: str, y: str, k: int, seed: int = 7) -> DataFrame:
    """Cluster distinct points into ``k`` non-empty clusters such that every centre
    is the mean of its points and every point is in a cluster with a nearest
    centre (a Lloyd fixed point).

    Spark ML's k-means|| gives the start; exact Lloyd rounds then run until the
    centres stop moving. Means are exact decimal averages, so a repeated
    assignment reproduces the same centres bit for bit. An emptied cluster is
    reseeded with the point farthest from its centre. Only the ``k`` centres are
    brought to the driver; points stay distributed (checkpointed once).

    Returns the points with ``cluster``, ``centre_<x>`` and ``centre_<y>``.
    """
    pts = cut_lineage(points.select(x, y).distinct())
    n = pts.count()
    if n < k:
        raise ValueError(f"{n} distinct points cannot form {k} non-empty clusters")
    features = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=20).fit(features)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while len(centres) < k:
        centres.append(centres[-1])
    for _ in range(MAX_ROUNDS):
        assigned = pts.withColumn("cluster", _nearest(F.col(x), F.col(y), centres))
        means = _means(assigned, x, y)
        missing = [i for i in range(k) if i not in means]
        if missing:
            for i in missing:
                far = assigned.withColumn(
                    "_d", (F.col(x) - F.lit(centres[i][0])) ** 2 + (F.col(y) - F.lit(centres[i][1])) ** 2
                ).orderBy(F.col("_d").desc(), x, y).select(x, y).first()
                centres[i] = (far[x], far[y])
            continue
        new = [means[i] for i in range(k)]
        if new == centres:
            break
        centres = new
    else:
        raise RuntimeError(f"k-means did not reach a fixed point within {MAX_ROUNDS} rounds")
    final = pts.withColumn("cluster", _nearest(F.col(x), F.col(y), centres).cast("int"))
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("cluster") + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("cluster") + 1)
    return final.withColumns({f"centre_{x}": cx, f"centre_{y}": cy})
