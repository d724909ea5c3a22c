"""Boilerplate lines that spread over many sites, found by distinct-count sketches.

Each line's hash gets a HyperLogLog sketch of the sites it is on; the sketches
are built in the tasks that read the lines and merge by aggregation, so a line
on a third of all pages costs one small row a task. Where an estimate is too
near the threshold to decide, the sites of that line are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import small_side, store

PRECISION = 10  # log2 of the sketch's buckets: a standard error of 3.3 percent
MARGIN = 0.15  # over four standard errors
BLANKS = " \t\r\f\v\x85\xa0\u2028\u2029\u3000\ufeff"


def _lines(docs: DataFrame, *columns: str) -> DataFrame:
    """One row for each line, with a 128-bit key of its trimmed lower-case text."""
    line = docs.select(*columns, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    plain = F.lower(F.btrim("line", F.lit(BLANKS)))
    return line.filter(F.length(plain) > 0).select(
        *columns, "at", "line", F.xxhash64(plain).alias("h1"), F.xxhash64(F.lit(1), plain).alias("h2")
    )


def site_boilerplate(lines: DataFrame, least_sites: int) -> DataFrame:
    """Keys (h1, h2) of the lines that are on at least ``least_sites`` distinct sites."""
    sketches = lines.groupBy("h1", "h2").agg(F.hll_sketch_agg("site", F.lit(PRECISION)).alias("sites"))
    estimated = sketches.select("h1", "h2", F.hll_sketch_estimate("sites").alias("sites"))
    low, high = int(least_sites * (1 - MARGIN)), least_sites * (1 + MARGIN) + 1
    spread = store(estimated.filter(F.col("sites") >= low), "spread_lines")
    close = spread.filter(F.col("sites") <= high).select("h1", "h2")
    exact = lines.join(small_side(close, 64), ["h1", "h2"], "left_semi").groupBy("h1", "h2")
    exact = exact.agg(F.countDistinct("site").alias("sites")).filter(F.col("sites") >= least_sites)
    return spread.filter(F.col("sites") > high).select("h1", "h2").unionByName(exact.select("h1", "h2"))


def remove_site_boilerplate(
    docs: DataFrame, least_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least ``least_sites`` different sites.

    Lines are equal up to case and surrounding white space, and count whatever their
    length; only blank lines always stay. Returns the rows of ``docs`` with the
    shortened text and ``removed_lines``; every document stays, if need be with an
    empty text, and a null text stays null. A null site is no site. Ids must be
    unique and not null.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"))
    lines = _lines(rows, "id", "site")
    common = store(site_boilerplate(lines.select("h1", "h2", F.col("site").cast("string").alias("site")), least_sites), "boilerplate")
    # Positions are part of the strings, so that removing them is one hashed set difference.
    tagged = lambda at, line: F.concat(at.cast("string"), F.lit(":"), line)
    hits = lines.join(small_side(common, 64), ["h1", "h2"], "left_semi").groupBy("id")
    hits = store(hits.agg(F.collect_list(tagged(F.col("at"), F.col("line"))).alias("hits")), "boilerplate_hits")
    # Longer than any column of the documents, so that no name occurs twice.
    hit_id, removed = (name + "_" * max(map(len, names)) for name in ("id", "hits"))
    hits = hits.toDF(hit_id, removed)
    found = docs.select(*names).join(small_side(hits, 400), F.col(id_col) == F.col(hit_id), "left")
    kept = F.array_except(F.transform(F.split(text_col, "\n"), lambda line, at: tagged(at, line)), removed)
    untagged = lambda x: F.substr(x, F.locate(":", x) + 1)
    text = F.array_join(F.transform(kept, untagged), "\n")
    text = F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(text)
    return found.select(
        *(text.alias(c) if c == text_col else F.col(c) for c in names), F.coalesce(F.size(removed), F.lit(0)).alias("removed_lines")
    )
