"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

Most of a corpus is made of few pre-tokens. Spark's approximate top-k sketch
finds them over all texts, without shuffling them; their token counts are a
broadcast table of bounded size. What it lacks is encoded once in each worker
and remembered there, so no pre-token ever leaves the task that reads it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm.pretokens import BoundedCache, split
from salescope.llm.shared import frequent_values
from salescope.llm.word_hashes import small_batches


def _counter(definition: str):
    """A function that counts the tokens of one pre-token."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda piece: len(tokenizer.encode(piece, add_special_tokens=False).ids)


def frequent_lengths(texts: DataFrame, definition: str, most: int) -> dict[str, int]:
    """Token counts of up to ``most`` frequent pre-tokens of all texts, by the pre-token.

    ``texts`` has one column. Words led by a blank are what is counted; only
    those that are a single pre-token are kept.
    """
    words = texts.select(F.explode(F.split(texts.columns[0], " ")).alias("word")).filter("length(word) < 40")
    count = _counter(definition)
    pieces = [f" {row['value']}" for row in frequent_values(words, "word", most).collect()]
    return {piece: count(piece) for piece in pieces if split(piece) == [piece]}


@lru_cache(maxsize=2)
def _worker_tables(shared):
    definition, lengths = shared.value
    cache = BoundedCache(_counter(definition))

    class Lengths(dict):
        def __missing__(self, piece: str) -> int:
            return cache[piece]

    return Lengths(lengths)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, frequent: int = 1 << 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of each whole text as the ``tokenizers`` library would.

    ``tokenizer_path`` is a ``.json`` file with a byte-level vocabulary; others
    raise a ``ValueError``. Strings of the vocabulary's added tokens count as
    one token wherever they occur. No tokens are added around a text, and a
    null text is an empty one. Returns the id, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    parsed = json.loads(definition)
    step = parsed.get("pre_tokenizer") or {}
    if step.get("type") != "ByteLevel" or step.get("add_prefix_space") or parsed.get("normalizer"):
        raise ValueError(f"{tokenizer_path} has no plain byte-level vocabulary")
    added = sorted((token["content"] for token in parsed.get("added_tokens", [])), key=len, reverse=True)
    special = regex.compile("|".join(map(regex.escape, added))) if added else None
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    lengths = frequent_lengths(rows.select("text"), definition, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((definition, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = _worker_tables(shared).__getitem__
        for batch in small_batches(batches, 1):
            counts = []
            for text in batch.column(1):
                parts = special.split(text.as_py()) if special else [text.as_py()]
                counts.append(len(parts) - 1 + sum(sum(map(length, split(part))) for part in parts))
            sizes = [text.as_buffer().size for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col).withColumn("over_limit", F.col("n_tokens") > limit)
