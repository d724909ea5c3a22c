"""Packing documents into training sequences by best-fit decreasing.

Every task packs the documents that it reads, a pool at a time, so no text or
token is shuffled. Overlong documents first give full windows; their rests and
all shorter documents go, longest first, into the tightest window that has
room. A segment tree over the remaining capacities finds it in a few steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm.pretokens import WHITE_SPACE, byte_letters
from salescope.llm.word_hashes import small_batches

# What str.split() takes for white space, but Unicode and the tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile(f"[^{WHITE_SPACE}]+")


# Letters and a mark after them; the letters' lower case is one letter each.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-Þß-öø-ÿ]+)([.,;:!?]?)").fullmatch
_LETTERS = byte_letters()


class WordEncoder:
    """Token ids of texts, by a tokenizer that encodes each word between white space by itself.

    Words of up to 64 characters are remembered, ``most`` of them at a time.
    """

    def __init__(self, definition: str, most: int = 1 << 20):
        self._tokenizer, self._most = Tokenizer.from_str(definition), most
        self._known: dict[str, bytes] = {}
        words = ["one,", "TWO", "Für", "x"]
        alone = [self._encode([word])[0] for word in words]
        if self._tokenizer.encode(f" {' \n '.join(words)} ", add_special_tokens=False).ids != np.frombuffer(b"".join(alone), "<u4").tolist():
            raise ValueError("the tokenizer does not encode words by themselves")
        # Most words are plain letters: if the model alone encodes these alike, it spares the search for others.
        mark = self._encode([","])[0]
        self._direct = [self._letters("one") + mark, *map(self._letters, words[1:])] == alone

    def _letters(self, word: str) -> bytes:
        """The ids of lower-cased letters by the model alone."""
        word = word.lower()
        if not word.isascii():
            word = "".join(map(_LETTERS.__getitem__, word.encode()))
        return np.array([token.id for token in self._tokenizer.model.tokenize(word)], "<u4").tobytes()

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, found by encoding them all as one text."""
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        at = np.searchsorted([begin for begin, _ in found.offsets], starts)
        ids = np.array(found.ids, "<u4").tobytes()
        return [ids[4 * begin : 4 * end] for begin, end in zip(at[:-1].tolist(), at[1:].tolist())]

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Remember new words; those too long for that are returned."""
        known, other, long = self._known, [], {}
        for word in new:
            plain = self._direct and len(word) <= 64 and _PLAIN(word)
            if not plain:
                other.append(word)
                continue
            letters, mark = plain.groups()
            ids = known.get(letters)
            if ids is None:
                ids = known[letters] = self._letters(letters)
            if mark:
                if mark not in known:
                    known[mark] = self._encode([mark])[0]
                known[word] = ids + known[mark]
        for k in range(0, len(other), 2048):
            words = other[k : k + 2048]
            for word, ids in zip(words, self._encode(words), strict=True):
                (known if len(word) <= 64 else long)[word] = ids
        return long

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [_WORDS.findall(text) if _SEPARATORS.search(text) else text.split() for text in texts]
        if len(self._known) > self._most:
            self._known = {}
        known = self._known
        long = self._learn([word for word in set().union(*split) if word not in known])
        find = known.__getitem__ if not long else lambda word: known.get(word) or long.get(word, b"")
        return [np.frombuffer(b"".join(map(find, words)), "<u4") for words in split]


class OpenWindows:
    """Windows by remaining capacity, with a segment tree that counts those open in each range of it."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node >>= 1

    def add(self, window, room: int) -> None:
        self._windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int):
        """Remove the tightest window with room for ``length`` and return it with its room, or None."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last node of this level
                return None
        while node < self._leaves:
            node = 2 * node + (not self._open[2 * node])
        room = node - self._leaves
        self._count(room, -1)
        return self._windows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Positions in ``lengths`` grouped into windows of ``size``, by best-fit decreasing."""
    tree, windows = OpenWindows(size), []
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[item])
        if found is None:
            found = [], size
            windows.append(found[0])
        window, room = found
        window.append(item)
        tree.add(window, room - lengths[item])
    return windows


@dataclass(frozen=True)
class Piece:
    """Tokens of a document from its ``start``-th on; ``total`` is the length of the whole document."""

    document: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, begin: int, end: int) -> Piece:
        return Piece(self.document, self.start + begin, self.ids[begin:end], self.total)


def lay_end_to_end(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Cut ``pieces`` where windows end; what is left fills windows whose lengths are powers of two."""
    left = sum(len(piece.ids) for piece in pieces)
    windows, room = [], 0
    for piece in pieces:
        at = 0
        while at < len(piece.ids):
            if not room:
                room = size if left >= size else 1 << (left.bit_length() - 1)
                left -= room
                windows.append([])
            end = min(len(piece.ids), at + room)
            windows[-1].append(piece.cut(at, end))
            room -= end - at
            at = end
    return windows


def pack(pieces: list[Piece], size: int, slack: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of pieces, and the pieces that are left for the next pool.

    A window counts as packed with up to ``slack`` tokens of room; the pieces of
    looser ones wait for better company. In the last pool, or if they are more
    than half of this one, they are cut to fit instead.
    """
    packed, loose = [], []
    for positions in best_fit([len(piece.ids) for piece in pieces], size):
        window = [pieces[k] for k in positions]
        if sum(len(piece.ids) for piece in window) >= size - slack:
            packed.append(window)
        else:
            loose += window
    if last or 2 * len(loose) > len(pieces):
        return packed + lay_end_to_end(loose, size), []
    return packed, loose


@lru_cache(maxsize=2)
def _worker_encoder(shared) -> WordEncoder:
    return WordEncoder(shared.value)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048, slack: int | None = None, pool_tokens: int = 1 << 22,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size`` tokens.

    ``tokenizer_path`` is a ``.json`` file whose tokenizer encodes words between
    white space by themselves; others raise a ``ValueError``. ``end_id`` follows
    each document, so a null or empty text has this one token. Documents of more
    than ``size`` tokens give full windows first. A sequence is short of ``size``
    by up to ``slack`` tokens (by default, 1 in 128), which the reader pads. What fits no
    better at the end of a task is cut to fit; its last tokens form sequences
    whose lengths are powers of two, to be used without padding.

    Returns a row for each piece: the id, ``start`` (the document's tokens before
    it), ``length``, ``token_ids`` (binary of little-endian unsigned 32-bit ids),
    ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset`` (its
    place in the sequence). Each input row is a document of its own, whatever its
    id. A task holds one document and a pool of about ``pool_tokens`` tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    WordEncoder(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    slack = size // 128 if slack is None else slack
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = _worker_encoder(shared), TaskContext.get().partitionId() << 40
        kind, pool, held = None, [], 0

        def rows(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for begin in range(0, len(windows), 1024):
                pieces, sequences, offsets = [], [], []
                for window in windows[begin : begin + 1024]:
                    pieces += window
                    sequences += [sequence] * len(window)
                    offsets += np.cumsum([0, *(len(piece.ids) for piece in window[:-1])]).tolist()
                    sequence += 1
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([piece.document for piece in pieces], kind),
                    "start": pa.array([piece.start for piece in pieces], pa.int64()),
                    "length": pa.array([len(piece.ids) for piece in pieces], pa.int64()),
                    "token_ids": pa.array([piece.ids.tobytes() for piece in pieces], pa.binary()),
                    "doc_tokens": pa.array([piece.total for piece in pieces], pa.int64()),
                    "sequence_id": pa.array(sequences, pa.int64()),
                    "offset": pa.array(offsets, pa.int64()),
                })

        for batch in small_batches(batches, 1):
            kind = batch.schema.field(0).type
            for document, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                whole = Piece(document, 0, np.concatenate([ids, end]), len(ids) + 1)
                cut = whole.total // size * size
                yield from rows([[whole.cut(at, at + size)] for at in range(0, cut, size)])
                if cut < whole.total:
                    pool.append(whole.cut(cut, whole.total))
                    held += whole.total - cut
            if held > pool_tokens:
                windows, pool = pack(pool, size, slack, last=False)
                yield from rows(windows)
                held = sum(len(piece.ids) for piece in pool)
        if pool:
            yield from rows(pack(pool, size, slack, last=True)[0])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
