"""Connected components of links between ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import materialize


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Hang every id's larger (or smaller) neighbours on the smallest id near it.

    The smallest neighbour is a map-side minimum and the rows are never
    gathered by id, so a hub with a third of all links is spread like the rest.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not upward:
        both = both.filter("b < a")
    near = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(near, "a")
    if upward:
        hung = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            near.select("a", F.col("low").alias("b"))
        )
    return hung.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links``, whose two columns hold linked ids.

    ``component`` is the smallest id that can be reached. Links to itself or
    with a null end are ignored. The rounds needed grow with the logarithm of
    the longest chain; each round's links are checkpointed.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
    now = materialize(now.filter("x <> y").select("a", "b").distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        seen = state
        now = materialize(_star(_star(now, upward=True), upward=False))
