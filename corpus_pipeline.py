"""From raw documents to token ids: the steps that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept. Between stages the documents are written as Parquet below
the shared folder that ``spark.checkpoint.dir`` names and read again, so a
stage that loses executors starts from files. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.llm.byte_bpe import encode_texts
from salescope.llm.contamination import find_contamination
from salescope.llm.jobs import tokenizer_file
from salescope.llm.near_duplicates import near_duplicates
from salescope.llm.quality import classify_quality
from salescope.llm.shared import keep_only, store, table
from salescope.llm.site_lines import remove_site_boilerplate


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_only(docs, classify_quality(docs, table(spark, tables_dir, "labels")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    return remove_site_boilerplate(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_only(docs, near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return keep_only(docs, find_contamination(docs, table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", drop_low_quality),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` of a folder of tables through all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
