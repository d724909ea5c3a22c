"""The prefix trie of conversations, by hashes of blocks of turns.

Conversations that begin with the same turns can share the work done on them.
They are first grouped by blocks of several turns, each known by the hash of all
turns up to its end. Only where blocks with the same past differ are their turns
compared one by one; all other blocks pass on their members as they are.

Hashes and positions of turns are running totals over ranges of the sorted turns,
so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.shared import store

# A node is known by its depth and two 64-bit hashes of the turns that lead to it.
NODE = ["depth", "x", "y"]
PARENT = ["parent_x", "parent_y"]


def add_running(placed: DataFrame, group: str, order: list, totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Add totals over the earlier rows of the same group.

    ``placed`` is sorted into ranges by group and ``order``, numbered by the column
    ``place``. ``totals`` names an aggregate, ``sum`` or ``bit_xor``, and its column.
    A range adds what earlier ones hold of a group; no more groups than there are
    ranges continue from one to the next, so these rows are broadcast.
    """
    join = {"sum": "+", "bit_xor": "^"}
    earlier = Window.partitionBy(group).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "place").agg(*(F.expr(f"{how}({column})").alias(name) for name, (how, column) in totals.items()))
    carried = ranges.select(
        group, "place", F.row_number().over(Window.partitionBy(group).orderBy("place")).alias("nth"),
        *(F.expr(f"{how}({name})").over(earlier).alias(f"{name}_before") for name, (how, _) in totals.items()),
    ).filter("nth > 1").drop("nth")
    inside = Window.partitionBy("place", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.select("*", *(F.expr(f"{how}({column})").over(inside).alias(name) for name, (how, column) in totals.items()))
    return summed.join(F.broadcast(carried), [group, "place"], "left").select(
        *placed.columns, *(F.expr(f"coalesce({name}, 0L) {join[how]} coalesce({name}_before, 0L)").alias(name) for name, (how, _) in totals.items())
    )


def join_unique(rows: DataFrame, keyed: DataFrame, on: list[str], most: int = 1024) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row a key, however many rows share a key.

    Fewer than ``most`` keys hold more than one in ``most`` rows each; what belongs
    to them is broadcast.
    """
    frequent = rows.groupBy(*on).count().filter(F.col("count") > rows.count() // most + 1).select(*on)
    hot = keyed.join(F.broadcast(frequent), on, "left_semi")
    rest = rows.join(F.broadcast(frequent), on, "left_anti")
    return rows.join(F.broadcast(hot), on).unionByName(rest.join(keyed, on))


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` turns of each conversation, with the node that each turn leads to."""
    placed = turns.repartitionByRange("conversation", F.col("turn").asc_nulls_first(), "digest").withColumn("place", F.spark_partition_id())
    placed = store(placed.withColumn("one", F.lit(1).cast("long")), "trie_turns")
    order = [F.col("turn").asc_nulls_first(), "digest"]
    placed = add_running(placed, "conversation", order, {"position": ("sum", "one"), "bytes_before": ("sum", "size")})
    placed = placed.withColumns({"turn_x": F.xxhash64("position", "digest"), "turn_y": F.xxhash64("digest", "position", F.lit("y"))})
    placed = add_running(placed, "conversation", ["position"], {"parent_x": ("bit_xor", "turn_x"), "parent_y": ("bit_xor", "turn_y")})
    node = F.struct(
        (F.col("position") + 1).alias("depth"), F.expr("parent_x ^ turn_x").alias("x"), F.expr("parent_y ^ turn_y").alias("y"),
        *PARENT, "bytes_before", "size",
    )
    blocks = placed.groupBy("conversation", F.expr(f"position div {size}").alias("block")).agg(F.sort_array(F.collect_list(node)).alias("nodes"))
    return store(blocks.select("conversation", "block", "nodes", F.element_at("nodes", -1).alias("end")).select("*", *(f"end.{c}" for c in NODE)), "trie_blocks")


def _nodes(members: DataFrame) -> DataFrame:
    """All nodes but the root, with totals over their members.

    ``members`` has a row for each block of each conversation and, for the
    conversation, ``shared`` and ``leaves``.
    """
    totals = {"n_convs": F.sum("n_convs"), "first": F.min("first"), "shared": F.sum("shared"), "leaves": F.sum("leaves")}
    single = members.withColumns({"n_convs": F.lit(1).cast("long"), "first": F.struct("conversation", "shared")})
    blocks = single.groupBy("block", *NODE).agg(F.first("nodes").alias("nodes"), *(total.alias(name) for name, total in totals.items()))
    blocks = store(blocks.withColumns({name: F.col("nodes")[0][name] for name in PARENT}), "trie_block_groups")

    columns = [c for c in blocks.columns if c not in PARENT]
    past = blocks.groupBy("block", *PARENT).agg(F.count("*").alias("siblings"), F.first(F.struct(*columns)).alias("only"))
    alone = past.filter("siblings = 1").select("only.*")
    diverging = blocks.select(*columns).join(alone.select(*NODE), NODE, "left_anti")
    spread = lambda groups: groups.select(F.explode("nodes").alias("node"), *totals).select("node.*", *totals)
    same = [*PARENT, "bytes_before", "size"]
    refined = spread(diverging).groupBy(*NODE).agg(*(F.first(c).alias(c) for c in same), *(total.alias(name) for name, total in totals.items()))
    return spread(alone).unionByName(refined)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, which come in order, joined by commas."""
    last, state = None, None
    row = lambda: pa.RecordBatch.from_pylist([dict(zip(NODE, last, strict=True)) | {"ends_sha256": state.hexdigest()}], schema=HASHED)
    for batch in batches:
        for *node, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if node == last:
                state.update(b",")
            else:
                if state:
                    yield row()
                last, state = node, hashlib.sha256()
            state.update(ids.encode())
    if state:
        yield row()


HASHED = pa.schema([("depth", pa.int64()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])


def _ends(lasts: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node; lists are joined in many tasks, in short pieces."""
    placed = lasts.select(*NODE, "conversation").repartitionByRange(*NODE, "conversation").withColumn("place", F.spark_partition_id())
    nth = F.row_number().over(Window.partitionBy("place", *NODE).orderBy("conversation"))
    pieces = placed.withColumn("piece", F.floor(nth / 1000))
    pieces = pieces.groupBy(*NODE, "place", "piece").agg(F.array_join(F.sort_array(F.collect_list("conversation")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "place", "piece")
    return ordered.select(*NODE, "ids").mapInArrow(_hash_ids, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The trie of all beginnings of conversations, one row a node.

    Turns are compared by role and text, where null is empty, in the order of their
    turn number, null first (rows with the same number: by a digest of both).
    ``conversations`` may list ids of conversations that have no turns. Turns
    without an id belong to no conversation and are left out; without any
    conversation there are no nodes.

    A node stands for the conversations that begin with the same ``depth`` turns;
    depth 0 is the root. Each has the id of its smallest conversation, by which it
    is known together with ``depth``, and that of its parent (``parent_conv_id``),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on),
    ``saved_tokens`` (UTF-8 bytes of text that need no further reading, from here
    on, if each node is read once) and ``ends_sha256``, the SHA-256 of the ids of
    the conversations that end here, ascending and joined by commas. These lists
    have no bound, so no column holds them.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), F.octet_length(text).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
    )
    blocks = _blocks(rows, block_turns)
    zero = F.lit(0).cast("long")
    nodes = store(_nodes(blocks.withColumns({"shared": zero, "leaves": zero})).withColumn("conversation", F.col("first.conversation")), "trie_nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie_children")

    # A conversation shares the turns before the first node that is its own, or all of them.
    own = nodes.groupBy("conversation").agg(F.min("bytes_before").alias("own"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    lasts = blocks.groupBy("conversation").agg(F.max("end").alias("end")).select(
        "conversation", *(F.col(f"end.{c}").alias(c) for c in NODE), F.expr("end.bytes_before + end.size").alias("bytes")
    )
    if conversations is not None:
        listed = conversations.select(F.col(id_col).alias("conversation")).filter("conversation is not null").distinct()
        lasts = listed.join(lasts, "conversation", "full").fillna(0, [*NODE, "bytes"])
    lasts = store(
        lasts.join(own, "conversation", "left").select(
            "conversation", *NODE, F.coalesce("own", "bytes").alias("shared"), F.coalesce("leaves", zero).alias("leaves")
        ), "trie_conversations",
    )

    found = _nodes(join_unique(blocks, lasts.select("conversation", "shared", "leaves"), ["conversation"]))
    root = lasts.agg(
        F.count("*").alias("n_convs"), F.min(F.struct("conversation", "shared")).alias("first"), F.sum("shared").alias("shared"), F.sum("leaves").alias("leaves"),
    ).filter("n_convs > 0").select("*", *(zero.alias(c) for c in [*NODE, "bytes_before", "size"]), *(F.lit(None).cast("long").alias(c) for c in PARENT))
    found = found.unionByName(root).join(children, NODE, "left").join(_ends(lasts), NODE, "left")
    found = store(
        found.select(
            *NODE, *PARENT, F.col("first.conversation").alias(id_col), "n_convs", F.coalesce("n_children", zero).alias("n_children"),
            F.greatest("leaves", F.lit(1).cast("long")).alias("n_leaves"),
            F.expr("shared - first.shared - (n_convs - 1) * bytes_before").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        ), "trie_found",
    )
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("parent_x"), F.col("y").alias("parent_y"), F.col(id_col).alias("parent_conv_id"))
    below = join_unique(found.filter("depth > 0"), parents, ["depth", *PARENT])
    top = found.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(found.schema[id_col].dataType))
    return below.unionByName(top).select(
        id_col, "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
