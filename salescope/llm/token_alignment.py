"""Aligning the tokens of a byte-level tokenizer with those of a SentencePiece model.

Texts are cut at blanks that no token of either side reaches across. Each distinct
chunk is encoded once, together with many others; the ends of the tokens' bytes
tell which of them overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from salescope.llm.pretokens import byte_letters, split_at_blanks

_BLANK = "▁"


def chunks_of(text: str) -> list[str]:
    """A blank and ``text``, in chunks from a blank after other text to the next one; nothing for an empty text."""
    return split_at_blanks(" " + text) if text else []


@dataclass
class Chunks:
    """Distinct chunks of text: how many tokens, groups and links each has, and these links and groups."""

    counts: np.ndarray  # a row for each chunk: tokens of A, tokens of B, groups
    links: np.ndarray  # pairs of all chunks in order: B's id times the size of A's vocabulary, plus A's id
    ends: np.ndarray  # chunk i has the links ends[i - 1] up to ends[i]
    groups: list[str]
    equal: np.ndarray  # whether the tokens' bytes are those of the chunk


class TokenPairs:
    """Encodes chunks of text by a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        entries = {number: piece for piece, number in self._a.get_vocab(with_added_tokens=True).items()}
        self.size_a = max(entries) + 1
        spelled = lambda piece: bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        self._bytes_a = [spelled(entries.get(k, "")) for k in range(self.size_a)]
        pieces = [self._b.id_to_piece(k) for k in range(self._b.vocab_size())]
        if any(_BLANK in piece.lstrip(_BLANK) for piece in pieces):
            raise ValueError("the SentencePiece model has pieces that reach across a blank")
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace(_BLANK, " ").encode() for k, piece in enumerate(pieces)
        ]
        self._length_a, self._length_b = (np.array([len(x) for x in side], np.int64) for side in (self._bytes_a, self._bytes_b))
        # How each id is written in a group, by what follows it there.
        texts = lambda size, marks: np.array([[f"{k}{mark}" for mark in marks] for k in range(size)], object)
        self._text_a, self._text_b = texts(self.size_a, ",|"), texts(len(pieces), ",;")

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.array(self._a.encode(text, add_special_tokens=False).ids, np.int64),
            np.array(self._b.encode(text[1:]) if len(text) > 1 else [self._b.piece_to_id(_BLANK)], np.int64),
        )

    def align(self, chunks: list[str]) -> Chunks:
        """Encode distinct chunks, which begin with a blank, many at a time."""
        if not chunks:
            nothing = np.zeros(0, np.int64)
            return Chunks(np.zeros((0, 3), np.int64), nothing, nothing, [], np.zeros(0, bool))
        parts, begin, size = [], 0, 0
        for k, chunk in enumerate(chunks):
            size += len(chunk)
            # White space at the end of a chunk could join the blank of the next one.
            if size > 1 << 14 or chunk[-1].isspace() or k + 1 == len(chunks):
                parts += self._align(chunks[begin : k + 1])
                begin, size = k + 1, 0
        join = lambda name: np.concatenate([getattr(part, name) for part in parts])
        return Chunks(join("counts"), join("links"), np.cumsum(np.concatenate([np.diff(part.ends, prepend=0) for part in parts])),
                      [group for part in parts for group in part.groups], join("equal"))

    def _align(self, chunks: list[str]) -> list[Chunks]:
        text = "".join(chunks)
        data = text.encode()
        a, b = self._encode(text)
        if b"".join(map(self._bytes_a.__getitem__, a)) != data or b"".join(map(self._bytes_b.__getitem__, b)) != data:
            if len(chunks) > 1:
                return [part for chunk in chunks for part in self._align([chunk])]
            return [Chunks(np.zeros((1, 3), np.int64), a[:0], np.zeros(1, np.int64), [""], np.zeros(1, bool))]
        ends_a, ends_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        limits = np.cumsum([len(data)] if len(chunks) == 1 else [len(chunk.encode()) for chunk in chunks])
        # Between two neighbouring ends of either side, one token of each overlaps.
        ends = np.union1d(ends_a, ends_b)
        links = b[np.searchsorted(ends_b, ends)] * self.size_a + a[np.searchsorted(ends_a, ends)]
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        counts = np.diff([np.searchsorted(x, limits, "right") for x in (ends_a, ends_b, common)], prepend=0).T
        # Groups are written as their tokens of A, then those of B.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        written = np.concatenate([
            self._text_a[a, np.diff(group_a, append=len(common))], self._text_b[b, np.diff(group_b, append=len(common))]
        ])
        written = written[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        at = [0, *np.cumsum(counts[:, 0] + counts[:, 1]).tolist()]
        groups = ["".join(written[x:y]) for x, y in zip(at[:-1], at[1:])]
        return [Chunks(counts, links, np.searchsorted(ends, limits, "right"), groups, np.ones(len(chunks), bool))]
