"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly if BPE leaves
each two neighbours apart. A transducer over bytes can therefore guess where
tokens end: a guess is a walk down the trie of token bytes, and it survives
only next to a token that it may follow. At every byte exactly one guess can
end there, so the machine notes one token a byte and few guesses live at a
time; the tokens that lead to all of them are certain and are emitted, after a
lookahead bounded by the longest tokens. Sets of guesses become states of a
deterministic machine when text first reaches them.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.pretokens import BoundedCache, split, split_at_blanks
from salescope.llm.word_hashes import small_batches

NEVER = 1 << 62
LOW = (1 << 32) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Transducer:
    """Encodes byte strings by the ranks of a vocabulary that holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 1 << 16):
        self.ranks, self.most_states = ranks, most_states
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int]] = {}
        self._trie: dict[int, int] = {}  # node << 8 | byte -> node
        self._ends: dict[int, int] = {}  # node -> token
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._trie.setdefault(node << 8 | byte, len(self._trie) + 1)
            self._ends[node] = rank
        self._inner = {key >> 8 for key in self._trie}  # nodes that go on
        self._depth = [0] * (len(self._trie) + 1)
        for key, node in self._trie.items():
            self._depth[node] = self._depth[key >> 8] + 1
        self._follows: dict[int, bool] = {}
        # First three bytes -> lengths of the tokens that begin so, the longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[:3], {1, 2}).add(len(token))
        self._lengths = {first: tuple(sorted(known, reverse=True)) for first, known in lengths.items()}
        self._reset()

    def _reset(self) -> None:
        # A guess is its trie node and, above that, 1 + the token before it; a step
        # is the next state and, below it, the token that ends. Plain integers
        # keep the tables small and out of the garbage collector's way.
        start = (0,)
        self._states = [start]
        self._numbers = {start: 0}
        self._steps: dict[int, int] = {}

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens that the last merge of ``token`` joins."""
        if token not in self._halves:
            text = self.bytes_of[token]
            parts = [text[k : k + 1] for k in range(len(text))]
            while len(parts) > 2:
                merged = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                k = merged.index(min(merged))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self._halves[token] = self.ranks[parts[0]], self.ranks[parts[-1]]
        return self._halves[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE keeps ``left`` and ``right`` apart when they are neighbours.

        Merges are undone from the latest back, which shows every two parts that
        ever touched across the border. They would have merged if their rank came
        before the merges that took either of them away; at equal ranks the
        leftmost merge goes first.
        """
        key = left << 32 | right
        known = self._follows.get(key)
        if known is not None:
            return known
        size, ranks = self.bytes_of, self.ranks
        left_gone = right_gone = NEVER
        while True:
            merged = ranks.get(size[left] + size[right], NEVER)
            if merged < left_gone and merged <= right_gone:
                apart = False
                break
            long_left, long_right = len(size[left]) > 1, len(size[right]) > 1
            if not (long_left or long_right):
                apart = True
                break
            if long_right and (right >= left or not long_left):
                right_gone, right = right, self.halves(right)[0]
            else:
                left_gone, left = left, self.halves(left)[1]
        if len(self._follows) > 4 * self.most_states:
            self._follows.clear()
        self._follows[key] = apart
        return apart

    def _step(self, state: int, byte: int) -> int:
        """Read one byte: the next state and the token that ends with this byte."""
        guesses, ended = [], -1
        trie, ends, inner = self._trie, self._ends, self._inner
        for guess in self._states[state]:
            child = trie.get((guess & LOW) << 8 | byte)
            if child is None:
                continue
            last = guess >> 32
            if ended < 0 and (token := ends.get(child, -1)) >= 0 and (not last or self.may_follow(last - 1, token)):
                ended = token
            if child in inner:
                guesses.append(last << 32 | child)
        target = (*guesses, ended + 1 << 32)
        number = self._numbers.get(target)
        if number is None:
            number = self._numbers[target] = len(self._states)
            self._states.append(target)
        step = self._steps[state << 8 | byte] = number << 32 | ended
        return step

    def _certain(self, ended: list[int], state: int) -> int:
        """How many bytes are covered by tokens that every live guess agrees on."""
        starts = {len(ended) - self._depth[guess & LOW] for guess in self._states[state]}
        while len(starts) > 1:
            latest = max(starts)
            starts.remove(latest)
            starts.add(latest - len(self.bytes_of[ended[latest - 1]]))
        return starts.pop()

    def _emit(self, ended: list[int], upto: int) -> list[int]:
        out = []
        while upto:
            out.append(ended[upto - 1])
            upto -= len(self.bytes_of[out[-1]])
        return out[::-1]

    def encode(self, text: bytes, window: int = 1 << 16) -> list[int]:
        """The tokens of ``text``; those that are certain leave memory every ``window`` bytes."""
        if len(self._states) > self.most_states:
            self._reset()
        out: list[int] = []
        ended: list[int] = []
        state, steps = 0, self._steps
        for byte in text:
            step = steps.get(state << 8 | byte) or self._step(state, byte)
            state = step >> 32
            ended.append(step & LOW)
            if len(ended) >= window and (upto := self._certain(ended, state)):
                out += self._emit(ended, upto)
                del ended[:upto]
        return out + self._emit(ended, len(ended))

    def encode_word(self, text: bytes) -> list[int]:
        """The tokens of a short ``text``, the same as ``encode`` gives.

        Takes the longest token that may follow the last one, and goes back where
        none may. This suits the many different words of a few tokens, for which
        states of the machine would be made once and never met again.
        """
        ranks, follows, lengths = self.ranks, self._follows, self._lengths
        tokens, begins, dead = [], [], set()
        at, last, size = 0, -1, len(text)
        most = size  # the next token ends here at the latest
        while at < size:
            for length in lengths.get(text[at : at + 3], (2, 1)):
                end = at + length
                if end > most or end in dead:
                    continue
                token = ranks.get(text[at:end])
                if token is None:
                    continue
                if last >= 0:
                    apart = follows.get(last << 32 | token)
                    if not (self.may_follow(last, token) if apart is None else apart):
                        continue
                tokens.append(token)
                begins.append(at)
                at, last, most = end, token, size
                break
            else:
                dead.add(at)  # no way leads on from here
                most, at = at - 1, begins.pop()
                tokens.pop()
                last = tokens[-1] if tokens else -1
        return tokens


class Vocabulary:
    """The bytes of all tokens in one array, from which whole runs of tokens are copied at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._bytes = np.frombuffer(b"".join(ranks), np.uint8)
        lengths = np.fromiter(map(len, ranks), np.int64, len(ranks))
        ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        self._lengths, self._begins = np.zeros((2, ids.max() + 1), np.int64)
        self._lengths[ids], self._begins[ids] = lengths, np.cumsum(lengths) - lengths

    def join(self, tokens: np.ndarray) -> bytes:
        """The bytes of ``tokens``, one after another."""
        lengths = self._lengths[tokens]
        shift = self._begins[tokens] - (np.cumsum(lengths) - lengths)
        return self._bytes[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))].tobytes()


def decode_stream(chunks: Iterable[np.ndarray], vocabulary: Vocabulary, errors: str = "replace") -> Iterator[str]:
    """Text as chunks of tokens arrive; a character cut between tokens waits for its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")(errors)
    for tokens in chunks:
        yield machine.decode(vocabulary.join(tokens))
    yield machine.decode(b"", True)


class TextEncoder(BoundedCache):
    """The ids of chunks of text, as little-endian 32-bit integers; each pre-token is encoded by itself."""

    def __init__(self, ranks: dict[bytes, int]):
        self._machine = Transducer(ranks)
        super().__init__(self._make_ids, 1 << 18)

    def _make_ids(self, chunk: str) -> bytes:
        pieces = split(chunk)
        if len(pieces) > 1:
            return b"".join([self[piece] for piece in pieces])
        text = chunk.encode()
        tokens = self._machine.encode_word(text) if len(text) <= 64 else self._machine.encode(text)
        return pack(f"<{len(tokens)}I", *tokens)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, split_at_blanks(text)))


@lru_cache(maxsize=1)
def worker_encoder(shared) -> TextEncoder:
    """The encoder of this worker for a broadcast vocabulary."""
    return TextEncoder(shared.value)


def _decode(ids: pa.Scalar, vocabulary: Vocabulary) -> str | None:
    if not ids.is_valid:
        return None
    tokens = np.frombuffer(ids.as_buffer(), "<u4")
    return "".join(decode_stream((tokens[k : k + 65536] for k in range(0, len(tokens), 65536)), vocabulary))


def encode_texts(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Encode whole texts by a rank file, each pre-token by itself.

    Returns the id and ``token_ids``, a binary of little-endian unsigned 32-bit
    ids (4 bytes a token); with ``decoded`` also the ``decoded`` text of these
    ids, to check the round trip. A null text is an empty one and has no ids. The
    vocabulary is read where the job starts and broadcast; its size is that of
    the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(shared).encode
        vocabulary = Vocabulary(shared.value) if decoded else None
        for batch in small_batches(batches, 1):
            ids = pa.array([encode(text.as_py()) for text in batch.column(1)], pa.binary())
            columns = {"id": batch.column(0), "token_ids": ids}
            if decoded:
                columns["decoded"] = pa.array([_decode(i, vocabulary) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, token_ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The id and ``text`` of rows that ``encode_texts`` made; null ids give a null text.

    Bytes that are no UTF-8, as at the end of a cut sequence, become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in small_batches(batches, 0):
            texts = [_decode(ids, vocabulary) for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select("token_ids", F.col(id_col).alias("id"))
    kind = encoded.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)
