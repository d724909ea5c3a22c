"""Vectorised hashes of the words and word windows of many texts at once.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
``A-Z`` count as ``a-z``. The work is done by NumPy on the UTF-8 bytes of an
Arrow column, about 10 ns a byte, in blocks that keep the memory near 15 MB
whatever the length of a text (a single word of more than a block's size takes
40 bytes for each of its own).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK + 4096), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if length <= 4 * BLOCK:
            _powers[base] = table
    return table


@dataclass(frozen=True)
class Words:
    """The words of a column of texts: hashes, byte positions and where each text begins."""

    hashes: np.ndarray  # uint64, one for each word of all texts in order
    begins: np.ndarray  # first byte of each word, in the joined bytes of the column
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # text i has the words first[i] up to first[i + 1]
    starts: np.ndarray  # text i has the bytes starts[i] up to starts[i + 1]
    data: np.ndarray  # the joined bytes


def _block_end(space: np.ndarray, starts: np.ndarray, at: int) -> int:
    """The first position from ``at`` on where no word is cut."""
    text = starts[np.searchsorted(starts, at)]
    while at < text:
        gaps = np.flatnonzero(space[at : min(at + BLOCK, text)])
        if len(gaps):
            return at + int(gaps[0])
        at = min(at + BLOCK, text)
    return int(text)


def words_of(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = _SPACE) -> Words:
    """Split and hash a column of texts; a null has no words.

    ``separators`` tells for each byte whether it parts words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = texts.buffers()
    starts = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[starts[0] : starts[-1]]
    starts = starts - starts[0]
    space = separators[data]
    hashes, begins, ends = [], [], []
    at = 0
    while at < len(data):
        end = _block_end(space, starts, at + BLOCK) if at + BLOCK < len(data) else len(data)
        inside = starts[np.searchsorted(starts, at) : np.searchsorted(starts, end)] - at
        solid = ~space[at:end]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        opens[inside] = solid[inside]
        before = inside[inside > 0] - 1
        closes[before] = solid[before]
        begin, close = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(_VALUES[data[at:end]] * _power_table(_BASE, end - at)[: end - at], out=sums[1:])
        hashes.append(mix((sums[close] - sums[begin]) * _power_table(_INVERSE, end - at)[begin]))
        begins.append(begin + at)
        ends.append(close + at)
        at = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    begins = join(begins, np.int64)
    return Words(join(hashes, np.uint64), begins, join(ends, np.int64), np.searchsorted(begins, starts), starts, data)


def window_hashes(words: np.ndarray, offsets: tuple[int, ...] | range) -> np.ndarray:
    """For each position, one hash of the words at the given offsets from it.

    The result is shorter than ``words`` by the largest offset.
    """
    length = max(0, len(words) - max(offsets))
    total = np.zeros(length, np.uint64)
    for k in offsets:
        total += words[k : k + length] * _WINDOW[k]
    return mix(total)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = 5):
    """Yield for each text the sorted distinct hashes of its windows of ``width`` words.

    A text with fewer words gives one hash of them all, one without words none.
    """
    words = words_of(texts)
    windows = window_hashes(words.hashes, range(width))
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= width:
            yield np.unique(windows[begin : end - width + 1])
        elif end > begin:
            yield window_hashes(words.hashes[begin:end], range(end - begin)) + np.uint64(end - begin)
        else:
            yield np.zeros(0, np.uint64)


def small_batches(batches: Iterable[pa.RecordBatch], text: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of column ``text`` take at most ``limit`` bytes, or are a single one."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(total, total[begin] - sizes[begin] + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
        # Several workers share an executor's memory: what this batch took goes back.
        pa.default_memory_pool().release_unused()
