"""Exact duplicates, with the most frequent texts settled by a broadcast.

A Misra-Gries style summary (Spark's approximate top-k sketch) names the
digests that may be frequent. Their exact winners and group sizes come from a
map-side aggregation and are broadcast, so the rows of hot groups are never
shuffled. All other digests, each with less than one in 8192 of the rows, are
grouped by an ordinary shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import frequent_values
from salescope.session import materialize

FREQUENT = 2048


def exact_duplicates(
    docs: DataFrame, frequent: int = FREQUENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents with equal texts, where only the case of A-Z may differ.

    Of each group the row with the largest id stays. Returns one row per
    document: the id, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text with A-Z in lower case, in
    UTF-8). A null text is an empty one. ``frequent`` bounds the digests that
    are broadcast; it never changes the result.
    """
    text = F.translate(F.coalesce(text_col, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")))
    size = F.count("*").alias("group_size")
    top = frequent_values(rows.select(F.hex("digest").alias("digest")), "digest", frequent).filter("count > 1")
    hot = F.broadcast(materialize(top.select(F.unhex("value").alias("digest"))))
    winners = rows.join(hot, "digest", "left_semi").groupBy("digest").agg(F.max("id").alias("keep_id"), size)
    winners = F.broadcast(materialize(winners))
    settled = rows.join(winners, "digest")
    rest = rows.join(hot, "digest", "left_anti")
    groups = rest.groupBy("digest").agg(F.max("id").alias("keep_id"), size)
    grouped = settled.unionByName(rest.join(groups, "digest"))
    return grouped.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
