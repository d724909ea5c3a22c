"""Runnable text jobs: each takes a Spark session and a folder of Parquet tables.

They apply this package's operators, with the settings meant for production, to
every row and whole text of a table, and return one result row per document,
page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.alignment_counts import align_corpus
from salescope.llm.byte_bpe import encode_texts
from salescope.llm.chat_format import chat_digests, format_chats
from salescope.llm.contamination import find_contamination
from salescope.llm.exact_duplicates import exact_duplicates
from salescope.llm.html_text import extract_text
from salescope.llm.near_duplicates import near_duplicates
from salescope.llm.packing import pack_documents
from salescope.llm.passages import remove_repeated_passages
from salescope.llm.quality import classify_quality
from salescope.llm.shared import table
from salescope.llm.site_lines import remove_site_boilerplate
from salescope.llm.token_counts import token_counts


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and return digests read back from the result."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return chat_digests(format_chats(turns, ranks), ranks)


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of near duplicates stays."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of both directions."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_texts(table(spark, tables_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(table(spark, tables_dir, "pages"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document and whether it is kept."""
    return classify_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_site_boilerplate(table(spark, tables_dir, "documents"))


def check_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a passage of a benchmark item."""
    return find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048 tokens."""
    packed = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document, and how common these pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = align_corpus(table(spark, tables_dir, "documents"), *files, digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
