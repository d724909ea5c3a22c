"""Chat formatting: token ids, loss mask and text of whole conversations.

Each turn's role and text are encoded on their own, in the task that reads
them, and the ids reserved for control marks are spliced between; no merge can
reach across a mark, and no text can produce one. The loss mask is the prefix
sum of +1 where an assistant text begins and -1 where it ends. In the readable
form, control strings that occur inside a text are escaped by a backslash after
their first character, which can be undone exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.byte_bpe import read_ranks, worker_encoder

OPEN, BODY, CLOSE = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn's role and text, and strings that texts may not contain bare.

    All of them begin with a character that none holds further on.
    """

    marks: tuple[str, str, str] = ("<|turn|>", "<|text|>", "<|end|>")
    guarded: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def _pattern(self, before: str) -> regex.Pattern:
        strings = sorted({*self.marks, *self.guarded}, key=len, reverse=True)
        return regex.compile("|".join(rf"(?<={regex.escape(s[0])}){before}(?=\\*{regex.escape(s[1:])})" for s in strings))

    def escape(self, text: str) -> str:
        """``text`` with one more backslash after the first character of each control string."""
        return self._pattern("").sub(lambda _: "\\", text)

    def unescape(self, text: str) -> str:
        """What ``escape`` was given."""
        return self._pattern(r"\\").sub("", text)


def _encode_turns(shared, template: ChatTemplate, reserved: int, kind: str):
    """Turn (conversation, turn, role, text) into its opening, ids, packed as ``kind``, and the edges of its loss mask."""
    marks = np.arange(reserved, reserved + 3, dtype="<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(shared).encode
        for batch in batches:
            ids, begins, ends = [], [], []
            said = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True))
            for role, text in said:
                head = marks[OPEN].tobytes() + encode(template.escape(role)) + marks[BODY].tobytes()
                body = encode(template.escape(text))
                whole = np.frombuffer(head + body + marks[CLOSE].tobytes(), "<u4")
                ids.append(whole.astype(kind).tobytes())
                trained = role in template.trained_roles
                begins.append(len(head) // 4 if trained else 0)
                ends.append((len(head) + len(body)) // 4 if trained else 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([f"{r}\n{t[:12]}" for r, t in said]), pa.array(ids, pa.binary()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                ["conversation", "turn", "opening", "ids", "begin", "end"],
            )

    return run


def _assemble(vocabulary, kind: str, part_tokens: int):
    """Join sorted encoded turns into parts of conversations."""

    def part(conversation, number: int, turns: list) -> dict:
        ids = np.concatenate([np.frombuffer(turn["ids"], kind) for turn in turns])
        at = np.cumsum([0, *(len(turn["ids"]) // np.dtype(kind).itemsize for turn in turns)])
        edges = np.zeros(len(ids) + 1, np.int64)
        for start, turn in zip(at, turns):
            edges[start + turn["begin"]] += 1
            edges[start + turn["end"]] -= 1
        return {
            "conversation": conversation, "part": number, "n_turns": len(turns),
            "token_ids": ids.astype("<u4").tobytes(), "loss_mask": np.cumsum(edges[:-1]).astype("u1").tobytes(),
            "text": b"".join(map(vocabulary.value.__getitem__, ids.tolist())).decode(),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, number, turns, size = None, 0, [], 0
        for batch in batches:
            out = []
            for turn in batch.to_pylist():
                new = turn["conversation"] != last
                if turns and (new or size > part_tokens):
                    out.append(part(last, number, turns))
                    number, turns, size = number + 1, [], 0
                if new:
                    last, number = turn["conversation"], 0
                turns.append(turn)
                size += len(turn["ids"]) // np.dtype(kind).itemsize
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_parts(batch))
        if turns:
            yield pa.RecordBatch.from_pylist([part(last, number, turns)], schema=_parts(batch))

    return run


def _parts(batch: pa.RecordBatch) -> pa.Schema:
    kinds = {"part": pa.int32(), "n_turns": pa.int64(), "token_ids": pa.binary(), "loss_mask": pa.binary(), "text": pa.string()}
    return pa.schema([("conversation", batch.schema.field("conversation").type), *kinds.items()])


def format_chats(
    turns: DataFrame, ranks_path: str, template: ChatTemplate = ChatTemplate(), part_tokens: int = 1 << 20,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Format whole conversations, their rows ordered by turn (then role and the beginning of the text).

    Returns the id, ``part``, ``n_turns``, ``token_ids`` (binary of little-endian
    unsigned 32-bit ids), ``loss_mask`` (one byte a token, 1 in the texts of
    trained roles) and ``text``. A conversation is one row unless it is longer
    than ``part_tokens``; then further parts follow, cut between turns, so no
    conversation needs to fit in memory. The ids after the vocabulary's last
    stand for the template's three marks. A null role or text is an empty one,
    rows with a null conversation form one conversation, and repeated rows all
    count. Parts of a conversation come in order and in one partition.
    """
    ranks = read_ranks(ranks_path)
    reserved = max(ranks.values()) + 1
    context = turns.sparkSession.sparkContext
    shared = context.broadcast(ranks)
    names = {rank: token for token, rank in ranks.items()} | {reserved + k: m.encode() for k, m in enumerate(template.marks)}
    kind = "<u2" if reserved + 3 <= 1 << 16 else "<u4"  # ids are shuffled in as few bytes as they need
    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select(
        F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text")
    )
    key, order = (rows.schema[c].dataType.simpleString() for c in ("conversation", "turn"))
    encoded = rows.mapInArrow(
        _encode_turns(shared, template, reserved, kind), f"conversation {key}, turn {order}, opening string, ids binary, begin long, end long"
    )
    whole = encoded.repartition("conversation").sortWithinPartitions("conversation", "turn", "opening", "ids")
    schema = f"conversation {key}, part int, n_turns long, token_ids binary, loss_mask binary, text string"
    return whole.mapInArrow(_assemble(context.broadcast(names), kind, part_tokens), schema).withColumnRenamed("conversation", id_col)


def chat_digests(
    formatted: DataFrame, ranks_path: str, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id"
) -> DataFrame:
    """Read formatted conversations back from their ids and masks, as one row of digests each.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask, and
    ``formatted_chars`` is the length of the readable form. Takes the result of
    ``format_chats`` as it is: parts must still be in order.
    """
    ranks = read_ranks(ranks_path)
    reserved = max(ranks.values()) + 1
    vocabulary = formatted.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda ids: template.unescape(b"".join(map(vocabulary.value.__getitem__, ids.tolist())).decode())
        state = None

        def result(rows: list, schema: pa.Schema) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [x | {"turns_sha256": x["turns_sha256"].hexdigest(), "loss_sha256": x["loss_sha256"].hexdigest()} for x in rows], schema=schema
            )

        for batch in batches:
            done = []
            schema = pa.schema([
                ("conversation", batch.schema.field(0).type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
            ])
            for row in batch.to_pylist():
                if row["part"] == 0:
                    if state:
                        done.append(state)
                    state = {"conversation": row["conversation"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    state |= {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
                ids, mask = np.frombuffer(row["token_ids"], "<u4"), np.frombuffer(row["loss_mask"], np.int8)
                marks = (np.flatnonzero(ids == reserved + k) for k in (OPEN, BODY, CLOSE))
                for opened, body, closed in zip(*marks, strict=True):
                    role, text = read(ids[opened + 1 : body]), read(ids[body + 1 : closed])
                    state["turns_sha256"].update(f"{role}\n{text}\n".encode())
                    state["n_turns"] += 1
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
                for begin, end in zip(edges[::2], edges[1::2]):
                    text = read(ids[begin:end])
                    state["loss_sha256"].update(text.encode())
                    state["loss_chars"] += len(text)
                state["formatted_chars"] += len(row["text"])
            if done:
                yield result(done, schema)
        if state:
            yield result([state], schema)

    rows = formatted.select(F.col(id_col).alias("conversation"), "part", "token_ids", "loss_mask", "text")
    kind = formatted.schema[id_col].dataType.simpleString()
    schema = f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInArrow(run, schema).withColumnRenamed("conversation", id_col)
