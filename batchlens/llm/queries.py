"""The corpus queries: each runs one operator over a whole table.

Each takes a session and a folder of Parquet tables, of which ``documents``
(doc_id, text), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality)
and ``pages`` (page_id, url) are read. Tokenizer files are looked for in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import (
    classifier,
    decontamination,
    line_dedup,
    packing,
    quality_rules,
    sharding,
    simhash,
    substring_dedup,
    token_files,
    url_filters,
)
from batchlens.session import read_table, run_folder


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near
    copies: shingles of four words, at most four differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), 4, 4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 16 shards of nearly equal bytes. Shards are cut
    anew when their number changes, so ``grown_shard`` stays null."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses because an earlier one
    holds them, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measurements and failed rules, and whether the latest
    policy keeps it."""
    ledger = quality_rules.quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails("base").alias("base_failed"),
        (~quality_rules.fails(quality_rules.LATEST)).alias("kept"), "failures")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, small edits included."""
    return decontamination.find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score. A quarter of the ids, by checksum, is
    held out: their labels are never learned from."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    scores = classifier.score_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
        learn_from=fold != 2, calibrate=fold == 3)
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces that documents are cut into to fill sequences of 1024 tokens."""
    pieces = packing.pack_sequences(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


#: Sites that are allowed or blocked whatever their names and pages say.
SITES = [
    url_filters.site_rule("block", "net"),
    url_filters.site_rule("allow", "example.net", "/en/"),
    url_filters.site_rule("block", "example.com", "/de/"),
    url_filters.site_rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the site rule that says so."""
    rules = SITES + [url_filters.word_rule(w) for w in url_filters.UNWANTED]
    judged = url_filters.judge_urls(read_table(spark, tables_dir, "pages"), rules)
    site = F.when(F.col("rule").isin([r.name for r in SITES]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("matched"))


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document has and loses because 20 or more of them
    stand in the same order earlier, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, tables_dir, "documents"), 20)
    return kept.select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))
