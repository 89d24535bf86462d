"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns the documents it keeps; the last returns the
pieces of packed sequences. ``run`` stores what a stage returns as a Parquet
table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import decontamination, line_dedup, packing, quality_rules, queries, simhash
from batchlens.session import materialize, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the latest quality policy keeps."""
    return quality_rules.drop_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one holds."""
    shorter = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.char_length("text").cast("long"))
    return shorter.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, as pieces of documents."""
    return packing.pack_sequences(docs, queries.tokenizer_file("byte_bpe_50k.json"), 1024)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
