"""Cross-tokenizer alignment of a corpus, with corpus-wide counts of linked tokens.

Tokens of two tokenizers are linked where their bytes overlap. Links are counted
by external spilling: tasks write them as sorted runs of (pair, document), radix-
partitioned by the second side's token and packed by Zstandard. A heap merges the
runs of a partition, shortest first, which counts each pair; as pairs are in the
order of the second side, the highest count of each of its tokens shows in the
same pass. The runs are then read once more to send each document its share.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import store
from salescope.llm.token_alignment import Chunks, TokenPairs, chunks_of
from salescope.llm.word_hashes import small_batches

RADIXES = 32


def pack_numbers(values: np.ndarray) -> bytes:
    """Non-negative integers by Zstandard, all lowest bytes first, then all second ones and so on."""
    planes = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    """What ``pack_numbers`` was given, as int64."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys, as steps, and the count of each."""
    return pack_numbers(np.concatenate([np.diff(keys, prepend=0), counts]))


def unpack_run(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What ``pack_run`` was given."""
    steps, counts = np.split(unpack_numbers(packed), 2)
    return np.cumsum(steps), counts


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct keys and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


class RunMerger:
    """Sums sorted runs of counted keys as they arrive, holding up to ``fan_in`` of them."""

    def __init__(self, fan_in: int = 8):
        self._fan_in, self._added = fan_in, 0
        self._runs: list[tuple] = []  # a heap: length, order of arrival, keys, counts

    def _push(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._added += 1
        heapq.heappush(self._runs, (len(keys), self._added, keys, counts))

    def _merge_shortest(self) -> None:
        (_, _, *a), (_, _, *b) = heapq.heappop(self._runs), heapq.heappop(self._runs)
        self._push(*sum_by_key(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])))

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._push(keys, counts)
        if len(self._runs) > self._fan_in:
            self._merge_shortest()

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        while len(self._runs) > 1:
            self._merge_shortest()
        return self._runs[0][2:]


@lru_cache(maxsize=2)
def _worker_pairs(shared) -> TokenPairs:
    return TokenPairs(*shared.value)


def _document_links(used: list[np.ndarray], aligned: Chunks) -> tuple[np.ndarray, np.ndarray]:
    """Ascending (pair, document) of a block, as pair times documents plus document, and how often each is linked."""
    flat = np.concatenate(used)
    begins = aligned.ends - (lengths := np.diff(aligned.ends, prepend=0))
    begins, lengths = begins[flat], lengths[flat]
    before = np.cumsum(lengths) - lengths
    positions = np.repeat(begins - before, lengths) + np.arange(int(lengths.sum()))
    documents = np.repeat(np.repeat(np.arange(len(used)), [len(chunks) for chunks in used]), lengths)
    return np.unique(aligned.links[positions] * len(used) + documents, return_counts=True)


def _encode(shared, digests: bool, size_a: int):
    """Align a block of documents at a time: a row for each document and one for each run of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, block = _worker_pairs(shared), TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, 1):
            block += 1
            known: dict[str, int] = {}
            used = [
                np.array([known.setdefault(chunk, len(known)) for chunk in chunks_of(text)], np.int64) for text in batch.column(1).to_pylist()
            ]
            aligned = pairs.align(list(known))
            used = [chunks if aligned.equal[chunks].all() else chunks[:0] for chunks in used]
            counts = np.array([aligned.counts[chunks].sum(axis=0) for chunks in used], np.int64)
            groups = ("".join(map(aligned.groups.__getitem__, chunks.tolist()))[:-1] for chunks in used)
            if digests:
                groups = (text and hashlib.sha256(text.encode()).hexdigest() for text in groups)
            size = len(batch)
            none = lambda kind, length=size: pa.nulls(length, kind)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, block)), pa.array(np.arange(size)), batch.column(0), *map(pa.array, np.ascontiguousarray(counts.T)),
                 pa.array(groups, pa.string()), none(pa.int32()), none(pa.binary())], NAMES,
            )
            keys, times = _document_links(used, aligned)
            radixes = keys // (size * size_a) % RADIXES
            present = np.unique(radixes)
            runs = [pack_run(keys[radixes == radix], times[radixes == radix]) for radix in present]
            length = len(runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(length, block)), pa.array(np.full(length, size)), none(batch.schema.field(0).type, length),
                 *[none(pa.int64(), length)] * 3, none(pa.string(), length), pa.array(present, pa.int32()), pa.array(runs, pa.binary())], NAMES,
            )

    return run


NAMES = ["block", "document", "id", "n_a", "n_b", "n_groups", "groups", "radix", "run"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge runs of (radix, documents, run), by radix: one run of counted pairs for each."""
    mergers: dict[int, RunMerger] = defaultdict(RunMerger)
    for batch in batches:
        for radix, documents, run in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            keys, counts = unpack_run(run)
            mergers[radix].add(*(sum_by_key(keys // documents, counts) if documents > 1 else (keys, counts)))
    for radix, merger in mergers.items():
        runs = pa.array([pack_run(*merger.result())], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([radix], pa.int32()), pa.array([1], pa.int64()), runs], ["radix", "document", "run"])


def _share(size_a: int):
    """Send each document of a run the counts of its pairs; the counts of a radix come before its runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = best = None
        for batch in batches:
            blocks, shares = [], []
            for block, documents, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                keys, times = unpack_run(packed)
                if block is None:
                    pairs, counts = keys, times
                    tokens = np.flatnonzero(np.diff(pairs // size_a, prepend=-1))
                    best = counts == np.repeat(np.maximum.reduceat(counts, tokens), np.diff(tokens, append=len(pairs)))
                    continue
                at, document = np.searchsorted(pairs, keys // documents), keys % documents
                share = np.zeros((2, documents), np.int64)
                np.add.at(share[0], document, times * best[at])
                np.add.at(share[1], document, times * counts[at])
                blocks.append(block)
                shares.append(pack_numbers(share.ravel()))
            if blocks:
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(shares, pa.binary())], ["block", "shares"])

    return run


def _add_shares(group: pa.Table) -> pa.Table:
    """The sums of a block's shares, a row for each document."""
    best, total = sum(map(unpack_numbers, group["shares"].to_pylist())).reshape(2, -1)
    block = np.full(len(best), group["block"][0].as_py())
    return pa.table({"block": block, "document": np.arange(len(best)), "n_best": best, "count_sum": total})


def align_corpus(
    docs: DataFrame, byte_level_path: str, pieces_path: str, digests: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of two tokenizers over all documents.

    Side A is a ``.json`` file with a byte-level vocabulary, side B a SentencePiece
    model that puts a blank before the text; both encode a blank and the text.
    Strings of special tokens are plain text. Tokens whose bytes overlap are
    linked, and offsets where tokens of both sides end part the text into groups.

    Returns a row for each row of ``docs``, whatever its id: the tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose pair of ids is
    the most frequent in the corpus for its id of B, ties included; ``count_sum``,
    the corpus-wide counts of the links' pairs; and ``groups``, like
    ``a1,a2|b1;a3|b2,b3``, or with ``digests`` its SHA-256, which spares storing it.
    A text that is null or empty, or that the tokens do not give back (U+2581
    stands for a blank in B), has no tokens: zeros and empty groups.

    Tasks hold a few MB of text; counted pairs are bounded by the vocabularies.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        sides = a.read(), b.read()
    size_a = TokenPairs(*sides).size_a
    shared = docs.sparkSession.sparkContext.broadcast(sides)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = f"block long, document long, id {kind}, n_a long, n_b long, n_groups long, groups string, radix int, run binary"
    blocks = store(rows.mapInArrow(_encode(shared, digests, size_a), schema), "token_links")

    runs = blocks.filter("radix is not null").select("radix", "document", "run", "block")
    counted = "radix int, document long, run binary"
    merged = runs.drop("block").mapInArrow(_count, counted).repartition(RADIXES, "radix").mapInArrow(_count, counted)
    # A radix is read in slices of some 64 runs, each with the counts before it.
    slices = 1 + runs.count() // (64 * RADIXES)
    before = merged.select("radix", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), F.lit(None).cast("long").alias("block"), "document", "run")
    parts = before.unionByName(runs.withColumn("slice", F.pmod(F.hash("block"), F.lit(slices))))
    parts = parts.repartition("radix", "slice").sortWithinPartitions("radix", "slice", F.col("block").asc_nulls_first())
    shares = parts.select("block", "document", "run").mapInArrow(_share(size_a), "block long, shares binary")
    sums = shares.groupBy("block").applyInArrow(_add_shares, "block long, document long, n_best long, count_sum long")

    found = blocks.filter("radix is null").drop("radix", "run").join(sums, ["block", "document"], "left")
    return found.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.expr("n_a + n_b - n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups",
    )
