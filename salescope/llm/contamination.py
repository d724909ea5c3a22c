"""Benchmark passages in documents, found by spaced seeds and checked word by word.

A spaced seed hashes some positions of a short window of words and ignores the
others, so a substituted word at an ignored position does no harm. The two
masks below hit every stretch of 13 words in which up to two differ. Document
windows are looked up in the benchmark's hashes; around each hit the document
and the item are compared along that alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.word_hashes import small_batches, window_hashes, words_of

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN, SUBSTITUTED = 13, 2
FILTER_BITS = 22


class BenchmarkIndex:
    """Seed hashes of a block of items, sorted, with the word where each window begins."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = words_of(pa.array(texts, pa.large_string()))
        self.ids, self.words, self.first = np.array(ids, np.int64), words.hashes, words.first
        self.seeds = []
        for mask in MASKS:
            hashes = window_hashes(self.words, mask)
            at = np.arange(len(hashes))
            inside = np.searchsorted(self.first, at, "right") == np.searchsorted(self.first, at + mask[-1], "right")
            hashes, at = hashes[inside], at[inside]
            order = np.argsort(hashes, kind="stable")
            likely = np.zeros(1 << FILTER_BITS, bool)
            likely[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, hashes[order], at[order], likely))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Pairs (position in ``words``, position in the items) of equal seeds, as two rows."""
        found = []
        for mask, hashes, at, likely in self.seeds:
            own = window_hashes(words, mask)
            where = np.flatnonzero(likely[own >> np.uint64(64 - FILTER_BITS)])
            begin, end = (np.searchsorted(hashes, own[where], side) for side in ("left", "right"))
            count = end - begin
            spread = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found.append(np.stack([np.repeat(where, count), at[np.repeat(begin, count) + spread]]))
        return np.concatenate(found, axis=1)


def longest_overlaps(index: BenchmarkIndex, words: np.ndarray, first: np.ndarray):
    """Yield (text, item, words that agree) for every confirmed overlap, the best of each pair last.

    An overlap is confirmed where at least 11 of 13 aligned words agree, or for
    a shorter item all but its share of substitutions.
    """
    here, there = index.hits(words)
    text = np.searchsorted(first, here, "right") - 1
    item = np.searchsorted(index.first, there, "right") - 1
    for t, i, shift in sorted(set(zip(text.tolist(), item.tolist(), (here - there).tolist(), strict=True))):
        begin = max(index.first[i], first[t] - shift)
        end = min(index.first[i + 1], first[t + 1] - shift)
        span = min(SPAN, int(index.first[i + 1] - index.first[i]))
        if end - begin < span:
            continue
        equal = np.concatenate([[0], np.cumsum(index.words[begin:end] == words[begin + shift : end + shift])])
        near = equal[span:] - equal[:-span]
        if near.max() >= span - SUBSTITUTED * span // SPAN:
            yield t, i, int(equal[-1])


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[BenchmarkIndex]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "")
        if size > block_chars:
            yield BenchmarkIndex(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkIndex(ids, texts)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", block_chars: int = 8 << 20,
) -> DataFrame:
    """Find documents that hold a passage of a benchmark item.

    Words are compared without regard to the case of A-Z. Returns one row per
    input row, also where ids are null or repeated: the id, ``item_id`` (of the item with the most words in common, of
    several the smallest, null if none), ``overlap_words`` and ``kept`` (no passage was found). Items
    without words, and with fewer words than a seed spans (8), match nothing.
    The benchmark is broadcast in blocks of ``block_chars`` characters, each of
    which takes one pass over the documents.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    kind = docs.schema[id_col].dataType.simpleString()
    context = docs.sparkSession.sparkContext

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 1):
                words = words_of(batch.column(1))
                best = [(0, None)] * len(batch)
                for text, item, size in longest_overlaps(shared.value, words.hashes, words.first):
                    best[text] = max(best[text], (size, -int(shared.value.ids[item])), key=lambda x: (x[0], x[1] or 0))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), pa.array([None if i is None else -i for _, i in best], pa.int64()), pa.array([n for n, _ in best], pa.int64())],
                    ["id", "version", "item_id", "overlap_words"],
                )

        return run

    schema = f"id {kind}, version long, item_id long, overlap_words long"
    items = benchmark.select(F.col(item_id_col).cast("long"), item_text_col).filter(F.col(item_id_col).isNotNull())
    parts = [rows.mapInArrow(search(context.broadcast(index)), schema) for index in _blocks(items, block_chars)]
    if not parts:
        found = rows.selectExpr("id", "cast(null as long) item_id", "0L overlap_words")
    elif len(parts) == 1:
        found = parts[0].drop("version")
    else:
        # Rows equal in id and text meet in one group and come out as often as they went in.
        best = F.max(F.struct("overlap_words", (-F.col("item_id")).alias("rank"))).alias("best")
        copies = (F.count("*") / len(parts)).cast("int").alias("copies")
        found = reduce(DataFrame.unionByName, parts).groupBy("id", "version").agg(best, copies)
        found = found.select("id", (-F.col("best.rank")).alias("item_id"), "best.overlap_words", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")
    return found.withColumn("kept", F.col("item_id").isNull()).withColumnRenamed("id", id_col)
