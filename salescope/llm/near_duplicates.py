"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A document is its set of distinct five-word shingles. Its sketch holds, for
each of 336 hash functions, the smallest hash over the set on an exponentially
spaced, truncated scale (SetSketch): sketches of parts merge by a maximum, and
equal registers are as likely as the sets are similar. Six registers make a
band; documents that agree in any of 56 bands are candidates (a pair at a
similarity of 0.75 is missed once in 60,000). The likelihood of the two
sketches, given the known set sizes, drops pairs that are far from similar,
and the full sets decide the others.

Equal sets are one class from the start. In each bucket every member is first
compared with one pivot, the smallest id; the links found join nearly all copies
of a text into one component at a cost linear in the bucket. Only members of
different components can still matter to the result. Their sketches are compared
in blocks of a bucket, which find each pair worth a look at the texts once. The
texts of such pairs meet in tiles, each text once a tile, as near copies just
below the threshold can be worth a look with all of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType

from salescope.llm.components import connected_components
from salescope.llm.shared import small_side, store
from salescope.llm.word_hashes import mix, shingle_sets, small_batches
from salescope.session import materialize

REGISTERS, BAND = 336, 6
BLOCK = 512  # members of a bucket that are compared with as many others in one group
TILE = 1 << 17  # shingles of the texts on each side of a tile; a longer text may exceed it
SPACING = np.log(1.001)  # of neighbouring register values
RATE = 20.0
TOP = 2**16 - 1
_random = np.random.default_rng(21)
_FACTORS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_BAND_FACTORS = _random.integers(1, 2**63, BAND, dtype=np.uint64)
_FLIPS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes, as unsigned 16-bit integers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for k in range(0, len(values), 4096):
        hashed = _FACTORS[:, None] * values[None, k : k + 4096]
        hashed ^= _FLIPS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / SPACING), 0, TOP).astype(np.uint16)


def _sketch_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            size, sums, sketches = [], ([], []), []
            for shingles in shingle_sets(batch.column(1), width):
                size.append(len(shingles))
                for k in (0, 1):
                    sums[k].append(int(mix(shingles + np.uint64(2 * k + 1)).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (size, *sums)), pa.array(sketches, pa.binary())],
                ["id", "size", "sum1", "sum2", "sketch"],
            )

    return run


def _band_keys(registers: np.ndarray) -> np.ndarray:
    key = mix((registers.reshape(len(registers), -1, BAND) * _BAND_FACTORS).sum(-1, dtype=np.uint64))
    return mix(key + np.arange(1, key.shape[1] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@F.pandas_udf(ArrayType(LongType()))
def band_buckets(sketches: pd.Series) -> pd.Series:
    """One bucket number for each band of a sketch."""
    key = _band_keys(np.frombuffer(b"".join(sketches), np.uint16).reshape(len(sketches), -1))
    return pd.Series(list(key.view(np.int64)))


def may_reach(first: np.ndarray, second: np.ndarray, n1: np.ndarray, n2: np.ndarray, least: float) -> np.ndarray:
    """Whether pairs of sketches leave a similarity of ``least`` possible.

    Larger, smaller and equal registers are counted over each pair (rows). With
    close spacing their chances are u - vJ, v - uJ and J(u + v), where u and v
    are the shares of the two set sizes. A pair is ruled out if ``least`` is
    five standard deviations less likely than the best fit, or exceeds the
    ratio of the sizes.
    """
    more, less = (first > second).sum(1), (first < second).sum(1)
    equal = first.shape[1] - more - less
    u = n1 / (n1 + n2)
    v = 1 - u
    small = 1e-9

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        chances = np.maximum(u - v * j, small), np.maximum(v - u * j, small), np.maximum(j, small)
        return more * np.log(chances[0]) + less * np.log(chances[1]) + equal * np.log(chances[2])

    highest = np.minimum(n1, n2) / np.maximum(n1, n2)
    at_least = np.maximum.reduce([log_likelihood(least + (highest - least) * k) for k in np.linspace(0, 1, 9)])
    below = np.maximum.reduce([log_likelihood(least * k) for k in np.linspace(0, 1, 33)])
    return (highest >= least - small) & (2 * (below - at_least) < 25)


def _likely(pairs: DataFrame, sketches: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) whose sketches leave a similarity of ``least`` percent possible."""

    @F.pandas_udf(BooleanType())
    def likely(s1: pd.Series, s2: pd.Series, n1: pd.Series, n2: pd.Series) -> pd.Series:
        stack = lambda s: np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1)
        return pd.Series(may_reach(stack(s1), stack(s2), n1.to_numpy(float), n2.to_numpy(float), least / 100))

    end = lambda key: sketches.select(F.col("id").alias(key), F.col("sketch").alias(f"{key}_sketch"), F.col("size").alias(f"{key}_size"))
    both = pairs.join(end("a"), "a").join(end("b"), "b")
    return both.filter(likely("a_sketch", "b_sketch", "a_size", "b_size")).select("a", "b")


TILES = "tile long, id long, others array<long>"


def _tiles(ids: np.ndarray, size: np.ndarray, pairs: np.ndarray, block: int) -> pa.Table:
    """Deal pairs of positions in a block to tiles: a row for each text that a tile needs, with those to compare it to."""
    place = (np.cumsum(size) - size).astype(np.int64) // TILE
    key = place[pairs] @ np.array([1 << 32, 1])
    tiles, rows, others, count = [], [], [], []
    for tile in np.unique(key):
        inside = pairs[key == tile]
        first, many = np.unique(inside[:, 0], return_counts=True)
        rest = np.setdiff1d(inside[:, 1], first)
        rows += [first, rest]
        others.append(inside[np.argsort(inside[:, 0], kind="stable"), 1])
        count += [many, np.zeros(len(rest), np.int64)]
        name = mix(np.array([block], np.int64).view(np.uint64) + mix(np.array([tile + 1], np.uint64))).view(np.int64)
        tiles.append(np.repeat(name, len(first) + len(rest)))
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    lists = pa.ListArray.from_arrays(np.cumsum([0, *join(count)]).astype(np.int32), pa.array(ids[join(others)], pa.int64()))
    return pa.table({"tile": join(tiles), "id": ids[join(rows)], "others": lists})


def _compare_block(least: int):
    """Tiles of the pairs worth a look at the texts, among the members of a block of one bucket."""

    def run(block: pa.Table) -> pa.Table:
        ids, part, component, band = (block[c].to_numpy() for c in ("id", "part", "component", "band"))
        size = block["size"].to_numpy().astype(float)
        registers = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint16).reshape(len(ids), -1)
        keys = _band_keys(registers)
        across = part.min() != part.max()
        # Six standard deviations below the threshold no likelihood needs to be worked out.
        least_equal = REGISTERS * (least / 100 - 6 * np.sqrt(least / 100 * (1 - least / 100) / REGISTERS))
        found = [np.zeros((0, 2), np.int64)]
        for i in range(len(ids) - 1):
            wanted = component[i + 1 :] != component[i]
            wanted &= 100 * np.minimum(size[i + 1 :], size[i]) >= least * np.maximum(size[i + 1 :], size[i])
            if across:
                wanted &= part[i + 1 :] != part[i]
            other = np.flatnonzero(wanted) + i + 1
            if len(other):
                other = other[(keys[other] == keys[i]).argmax(1) == band[0]]  # a pair belongs to its first common bucket
                other = other[(registers[other] == registers[i]).sum(1) >= least_equal]
            if len(other):
                near = may_reach(registers[i][None], registers[other], size[i], size[other], least / 100)
                found.append(np.stack([np.full(near.sum(), i), other[near]], 1))
        block_number = hash((block["bucket"][0].as_py(), block["part1"][0].as_py(), block["part2"][0].as_py()))
        return _tiles(ids, size, np.concatenate(found), block_number)

    return run


def _similar(one: np.ndarray, two: np.ndarray, least: int) -> bool:
    """Whether two sorted sets have ``100 * intersection >= least * union``."""
    place = np.minimum(np.searchsorted(two, one), len(two) - 1)
    common = int((two[place] == one).sum())
    return 100 * common >= least * (len(one) + len(two) - common)


def _tile_links(tiles: DataFrame, texts: DataFrame, least: int, width: int) -> DataFrame:
    """The pairs (a, b) of the tiles whose texts are similar."""

    def similar(tile: pa.Table) -> pa.Table:
        sets = dict(zip(tile["id"].to_pylist(), shingle_sets(tile["text"], width), strict=True))
        pairs = zip(tile["id"].to_pylist(), tile["others"].to_pylist(), strict=True)
        linked = [(a, b) for a, others in pairs for b in others if _similar(sets[a], sets[b], least)]
        return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})

    # As many partitions as the session asks for: few bytes, much work.
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = tiles.join(texts, "id").select("tile", "id", "others", "text").repartition(tasks, "tile")
    return rows.groupBy("tile").applyInArrow(similar, "a long, b long")


def _links(pairs: DataFrame, texts: DataFrame, least: int, width: int) -> DataFrame:
    """The pairs (a, b) of texts with ``100 * intersection >= least * union``."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in batches:
            for batch in small_batches([large], 2):
                first, second = (batch.column(k).dictionary_encode() for k in (2, 3))
                sets = [list(shingle_sets(x.dictionary, width)) for x in (first, second)]
                linked = []
                for i, j in zip(first.indices.to_pylist(), second.indices.to_pylist(), strict=True):
                    linked.append(_similar(sets[0][i], sets[1][j], least))
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    end = lambda key: texts.select(F.col("id").alias(key), F.col("text").alias(f"{key}_text"))
    both = pairs.join(end("a"), "a").join(end("b"), "b")
    return both.select("a", "b", "a_text", "b_text").mapInArrow(similar, "a long, b long")


def near_duplicates(
    docs: DataFrame, least: int = 75, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that share at least ``least`` percent of their shingles.

    Returns one row per document: the id, ``n_shingles`` (distinct windows of
    ``width`` words), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (it is that smallest id). A null text is an empty
    one; documents without words are linked with nothing. Shorter texts than
    ``width`` words count as a single shingle. Ids must be unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    marks = store(
        texts.mapInArrow(_sketch_batches(width), "id long, size long, sum1 long, sum2 long, sketch binary"), "sketches"
    )
    full = marks.filter("size > 0")
    classes = full.groupBy("sum1", "sum2", "size").agg(F.min("id").alias("class_id"))
    members = materialize(full.select("id", "sum1", "sum2", "size").join(classes, ["sum1", "sum2", "size"]).select("id", "class_id"))
    single = full.join(members.filter("id = class_id").select("id"), "id").select("id", "sketch", "size")

    # Sets whose sizes differ by more than the threshold cannot be similar enough.
    alike = f"100 * least(size, pivot.size) >= {least} * greatest(size, pivot.size)"
    buckets = single.select("id", "size", F.posexplode(band_buckets("sketch")).alias("band", "bucket"))
    pivots = buckets.groupBy("bucket").agg(F.min(F.struct("id", "size")).alias("pivot"), F.count("*").alias("n"))
    shared = store(buckets.join(pivots.filter("n > 1"), "bucket"), "buckets")
    wanted = materialize(shared.select("id").distinct())
    near = store(texts.join(small_side(wanted, 16), "id", "left_semi"), "near_texts")
    sketches = materialize(single.join(wanted, "id", "left_semi"))

    pairs = shared.filter(f"id <> pivot.id and {alike}").selectExpr("id a", "pivot.id b").distinct()
    links = materialize(_links(_likely(pairs, sketches, least), near, least, width))
    labels = materialize(connected_components(links))

    rows = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = materialize(rows.select("bucket", "band", "id", "component", "n"))
    unsettled = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = rows.join(unsettled.filter("low < high").select("bucket"), "bucket").join(sketches, "id")
    rows = rows.withColumn("parts", F.ceil(F.col("n") / BLOCK)).withColumn("part", F.expr("pmod(xxhash64(id), parts)"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    rows = rows.withColumn("part1", F.least("part", "other")).withColumn("part2", F.greatest("part", "other"))
    # Few bytes, much work: a set number of partitions is not merged into fewer.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.drop("n", "parts", "other").repartition(tasks, "bucket", "part1", "part2")
    tiles = materialize(rows.groupBy("bucket", "part1", "part2").applyInArrow(_compare_block(least), TILES))
    more = materialize(_tile_links(tiles, near, least, width))
    labels = materialize(connected_components(links.unionByName(more)))

    grouped = members.join(labels.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
    grouped = grouped.select("id", F.coalesce("component", "class_id").alias("component_id"))
    return (
        marks.select("id", "size").join(grouped, "id", "left")
        .select(
            F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
