"""Product recommendations from what is ordered together.

Counts of product pairs are bounded by the catalog. Where they fit, they are
sent to the tasks that hold the customers' purchases, which score one customer
at a time and keep only the best products. A catalog too large for that is
scored by a join instead, with the same result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.exact import ratio
from salescope.operators.cooccurrence import pair_counts
from salescope.session import materialize
from salescope.sources.star import DEFAULT_BROADCAST_BYTES, Star

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_BYTES = 24
SCORE = "decimal(21,6)"


def _scored(pairs: pd.DataFrame, k: int):
    """A function that ranks the products of each customer's neighbours.

    ``pairs`` has a row for each product, a candidate and in how many orders both
    are (``together``), with the orders that hold the candidate (``orders``).
    """
    pairs = pairs.sort_values("product_key", kind="stable")
    products, begins = np.unique(pairs["product_key"].to_numpy(), return_index=True)
    ends = np.append(begins[1:], len(pairs))
    candidates, at = np.unique(pairs["candidate"].to_numpy(), return_inverse=True)
    orders = np.ones(len(candidates), np.int64)
    orders[at] = pairs["orders"].to_numpy()
    together = pairs["together"].to_numpy().astype(np.float64)  # sums of orders stay exact in 53 bits

    def places(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
        at_or_after = np.searchsorted(sorted_keys, keys)
        inside = at_or_after < len(sorted_keys)
        found = at_or_after[inside]
        return found[sorted_keys[found] == keys[inside]]

    def best(bought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = places(products, bought)
        if not len(rows):
            return candidates[:0], orders[:0]
        near = [slice(begin, end) for begin, end in zip(begins[rows].tolist(), ends[rows].tolist())]
        total = np.bincount(
            np.concatenate([at[span] for span in near]), np.concatenate([together[span] for span in near]), len(candidates)
        ).astype(np.int64)
        total[places(candidates, bought)] = 0
        found = np.flatnonzero(total)
        # Millionths, rounded half up, without leaving 64 bits.
        whole, rest = np.divmod(total[found], orders[found])
        score = whole * 1_000_000 + (2_000_000 * rest + orders[found]) // (2 * orders[found])
        least = max(1, np.partition(score, -k)[-k]) if 0 < k < len(score) else 1
        found, score = found[score >= least], score[score >= least]
        order = np.argsort(-score, kind="stable")[:k]
        return candidates[found[order]], score[order]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [best(np.asarray(items, np.int64)) for items in batch["bought"]]
            sizes = [len(keys) for keys, _ in results]
            if sum(sizes):
                yield pd.DataFrame({
                    "customer_key": np.repeat(batch["customer_key"].to_numpy(), sizes),
                    "recommendation_rank": np.concatenate([np.arange(1, size + 1, dtype=np.int32) for size in sizes]),
                    "product_key": np.concatenate([keys for keys, _ in results]),
                    "millionths": np.concatenate([score for _, score in results]),
                })

    return run


def _by_join(purchases: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The same ranking by a join of purchases and pairs."""
    sums = purchases.join(pairs, "product_key").groupBy("customer_key", "candidate").agg(
        F.sum("together").alias("together"), F.first("orders").alias("orders")
    )
    bought = purchases.withColumnRenamed("product_key", "candidate")
    new = sums.join(bought, ["customer_key", "candidate"], "left_anti").withColumn("score", ratio("together", "orders", 6, SCORE))
    best = Window.partitionBy("customer_key").orderBy(F.col("score").desc(), "candidate")
    ranked = new.where(F.col("score") > 0).withColumn("recommendation_rank", F.row_number().over(best))
    return ranked.where(F.col("recommendation_rank") <= k).select(
        "customer_key", "recommendation_rank", F.col("candidate").alias("product_key"), "score"
    )


def recommend_products(star: Star, *, k: int = 5, min_orders: int = 5, pair_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """For each customer, the ``k`` products they lack that go best with those they have.

    A product scores the orders it shares with each product that the customer has
    bought (pairs in fewer than ``min_orders`` orders count as none), summed and
    divided by all orders that hold it. Only products of the catalog are
    recommended; equal scores go by product key.
    """
    lines = star.dated_lines().where(F.col("product_key").isNotNull())
    orders = lines.groupBy("product_key").agg(F.count_distinct("order_number").alias("orders"))
    both = pair_counts(lines.select("order_number", "product_key"), "order_number", "product_key", min_orders)
    ways = F.array(F.struct(F.col("item_a").alias("product_key"), F.col("item_b").alias("candidate")),
                   F.struct(F.col("item_b").alias("product_key"), F.col("item_a").alias("candidate")))
    directed = both.select(F.explode(ways).alias("pair"), F.col("baskets").alias("together")).select("pair.*", "together")
    known = star.with_products(orders, []).withColumnRenamed("product_key", "candidate")
    pairs = materialize(directed.join(known, "candidate").select("product_key", "candidate", "together", "orders"))
    purchases = lines.where(F.col("customer_key").isNotNull()).select("customer_key", "product_key").distinct()
    if pairs.count() * PAIR_BYTES <= pair_bytes:
        bought = purchases.groupBy("customer_key").agg(F.collect_set("product_key").alias("bought"))
        schema = "customer_key long, recommendation_rank int, product_key long, millionths long"
        found = bought.mapInPandas(_scored(pairs.toPandas(), k), schema)
        found = found.withColumn("score", (F.col("millionths").cast("decimal(20,0)") / F.lit(1_000_000)).cast(SCORE))
    else:
        found = _by_join(purchases, pairs, k)
    named = star.with_products(found, ["product_name"])
    return named.select("customer_key", "recommendation_rank", "product_key", "product_name", "score")
