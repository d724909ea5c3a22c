"""k-means clustering of rows by numeric features, refined to a fixed point.

Features are standardized (mean 0, population standard deviation 1; a
constant feature becomes 0). Initial centres come from Spark ML's scalable
k-means|| ; Lloyd iterations then continue as plain DataFrame aggregations
until the centres stop moving, so every row ends nearest to the mean of its
own cluster. Each iteration is one pass that assigns rows by comparing
distances to the k centres (a column expression, no join) and sums features
per cluster; only k centre rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardized(df: DataFrame, features: Sequence[str], prefix: str = "_z_") -> DataFrame:
    """Add ``prefix + f``: each feature standardized over all rows."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    stats = df.agg(*aggs).first()
    cols = {}
    for f in features:
        mean, std = stats[f"m_{f}"], stats[f"s_{f}"]
        if mean is None or not std:
            cols[prefix + f] = F.lit(0.0)
        else:
            cols[prefix + f] = (F.col(f).cast("double") - F.lit(mean)) / F.lit(std)
    return df.withColumns(cols)


def _nearest(zcols: Sequence[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dists = [
        sum(((F.col(z) - F.lit(c[j])) * (F.col(z) - F.lit(c[j])) for j, z in enumerate(zcols)), F.lit(0.0))
        for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr.otherwise(F.lit(0))


def kmeans_labels(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    out: str = "cluster",
    seed: int = 7,
    max_iter: int = 200,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Label every row of ``df`` with a cluster 0..k-1 by its standardized features.

    Raises a ``RuntimeError`` if the centres have not settled after ``max_iter``
    rounds, since labels would then not be those of the nearest centre.
    """
    if df.limit(1).count() == 0:
        return df.withColumn(out, F.lit(None).cast("int"))
    z = standardized(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    zcols = [f"_z_{f}" for f in features]
    try:
        vec = VectorAssembler(inputCols=zcols, outputCol="_v").transform(z)
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=max_iter, tol=0.0).fit(vec)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
        for _ in range(max_iter):
            assigned = z.withColumn(out, _nearest(zcols, centres))
            rows = assigned.groupBy(out).agg(*[F.avg(c).alias(c) for c in zcols]).collect()
            moved = 0.0
            new = [list(c) for c in centres]
            for r in rows:
                i = r[out]
                new[i] = [float(r[c]) for c in zcols]
                moved = max(moved, max(abs(a - b) for a, b in zip(new[i], centres[i])))
            centres = new
            if moved <= tolerance:
                break
        else:
            raise RuntimeError(f"the cluster centres still moved after {max_iter} rounds; allow more with max_iter")
        return z.withColumn(out, _nearest(zcols, centres).cast("int")).drop(*zcols)
    finally:
        z.unpersist()
