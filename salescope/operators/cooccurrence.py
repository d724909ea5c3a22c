"""Co-occurrence counts of items within baskets, without emitting pairs.

For baskets (orders) holding sets of items (products), the number of baskets
containing both ``a`` and ``b`` is entry ``(a, b)`` of ``M^T M``, where ``M``
is the basket-by-item incidence matrix. Each task multiplies the incidence
matrix of its own batch of baskets with a dense matrix product and emits one
partial count per item pair it saw; Spark then sums the partial counts per
pair. No row per (basket, pair) is ever created, and the partial output of a
task is bounded by the square of the items it holds, however large a single
basket or the whole table is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task code with the job, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_SCHEMA = "item_a long, item_b long, baskets long"
CROSS_SCHEMA = "left_item long, right_item long, baskets long"

# Baskets multiplied per block, and the cell budget of one incidence block
# (16M float32 cells, 64 MiB): a block holds fewer baskets when the catalog
# seen by the task is wide. The Gram matrix is items x items, so this method
# suits catalogs of up to some tens of thousands of products.
_BLOCK = 4096
_CELLS = 1 << 24


def _block_counts(baskets: list[np.ndarray]) -> pd.DataFrame:
    sizes = np.fromiter((len(b) for b in baskets), dtype=np.int64, count=len(baskets))
    flat = np.concatenate(baskets).astype(np.int64)
    items, cols = np.unique(flat, return_inverse=True)
    rows = np.repeat(np.arange(len(baskets)), sizes)
    incidence = np.zeros((len(baskets), len(items)), dtype=np.float32)
    incidence[rows, cols] = 1.0
    gram = incidence.T @ incidence
    a, b = np.nonzero(np.triu(gram, k=1))
    return pd.DataFrame({"item_a": items[a], "item_b": items[b], "baskets": gram[a, b].astype(np.int64)})


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        baskets = [np.asarray(x) for x in pdf["items"] if x is not None and len(x) > 1]
        if not baskets:
            continue
        width = len(np.unique(np.concatenate(baskets)))
        step = max(1, min(_BLOCK, _CELLS // max(width, 1)))
        for start in range(0, len(baskets), step):
            yield _block_counts(baskets[start : start + step])


def pair_counts(df: DataFrame, basket: str, item: str, min_baskets: int = 1) -> DataFrame:
    """Unordered item pairs (``item_a < item_b``) found together in baskets.

    Returns ``item_a, item_b, baskets`` for pairs in at least ``min_baskets``
    distinct baskets. Null items are ignored and repeated (basket, item) rows
    count once. The item sets are gathered per basket with a map-side
    ``collect_set``, so a basket's set is bounded by the item catalog.
    """
    sets = (
        df.where(F.col(item).isNotNull())
        .groupBy(basket)
        .agg(F.collect_set(F.col(item).cast("long")).alias("items"))
        .where(F.size("items") > 1)
    )
    partial = sets.select("items").mapInPandas(_partial_counts, PAIR_SCHEMA)
    totals = partial.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))
    return totals.where(F.col("baskets") >= min_baskets)


def _block_cross(left: list[np.ndarray], right: list[np.ndarray]) -> pd.DataFrame:
    def incidence(sets: list[np.ndarray]):
        sizes = np.fromiter((len(x) for x in sets), dtype=np.int64, count=len(sets))
        flat = np.concatenate(sets).astype(np.int64) if sizes.sum() else np.zeros(0, dtype=np.int64)
        items, cols = np.unique(flat, return_inverse=True)
        m = np.zeros((len(sets), len(items)), dtype=np.float32)
        m[np.repeat(np.arange(len(sets)), sizes), cols] = 1.0
        return items, m

    left_items, a = incidence(left)
    right_items, b = incidence(right)
    counts = a.T @ b
    i, j = np.nonzero(counts)
    return pd.DataFrame(
        {"left_item": left_items[i], "right_item": right_items[j], "baskets": counts[i, j].astype(np.int64)}
    )


def _partial_cross(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pairs = [
            (np.asarray(x), np.asarray(y))
            for x, y in zip(pdf["left_items"], pdf["right_items"])
            if x is not None and y is not None and len(x) and len(y)
        ]
        if not pairs:
            continue
        width = len(np.unique(np.concatenate([x for x, _ in pairs]))) + len(np.unique(np.concatenate([y for _, y in pairs])))
        step = max(1, min(_BLOCK, _CELLS // max(width, 1)))
        for start in range(0, len(pairs), step):
            block = pairs[start : start + step]
            yield _block_cross([x for x, _ in block], [y for _, y in block])


def cross_counts(df: DataFrame, left: str, right: str) -> DataFrame:
    """For rows holding two item sets, count rows per (left item, right item).

    ``left`` and ``right`` are array columns of item codes (each set bounded
    by a catalog). The result ``left_item, right_item, baskets`` is the
    product of the two incidence matrices, computed per task and summed.
    """
    sets = df.select(F.col(left).alias("left_items"), F.col(right).alias("right_items"))
    partial = sets.mapInPandas(_partial_cross, CROSS_SCHEMA)
    return partial.groupBy("left_item", "right_item").agg(F.sum("baskets").alias("baskets"))
