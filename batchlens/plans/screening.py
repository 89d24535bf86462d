"""Keyword screening jobs over ``text_lines`` and ``watch_keys``: train and
persist a Bloom filter, screen lines with it, match keys exactly and
measure the filter's false-positive rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.bloom import (
    HASH_FAMILY,
    BloomSpec,
    bits_set,
    bloom_probe,
    bloom_size,
    build_bloom,
    count_members,
    load_bloom,
    save_bloom,
    union_bloom,
)
from batchlens.operators.keywords import keyword_lines
from batchlens.operators.phrases import phrase_mentions
from batchlens.plans import sql
from batchlens.session import read_table, run_folder
from batchlens.sources.lines import read_key_list, read_lines
from batchlens.sources.sinks import write_kv_text

TEXT_TABLE = "text_lines"
KEY_TABLE = "watch_keys"

# Expected members and false-positive rate the watch-list filter is sized for.
EXPECTED_KEYS = 3000
FALSE_POSITIVE_RATE = 0.01


def filter_summary(spec: BloomSpec, keys: DataFrame, words: DataFrame, key: str = "key") -> DataFrame:
    """One row (m, k, members, bits_set) describing a filter."""
    members = count_members(keys, key).select("members", F.lit(0).cast("bigint").alias("bits_set"))
    ones = bits_set(words).select(F.lit(0).cast("bigint").alias("members"), "bits_set")
    return members.unionByName(ones).agg(
        F.lit(spec.m).cast("bigint").alias("m"),
        F.lit(spec.k).cast("int").alias("k"),
        F.sum("members").cast("bigint").alias("members"),
        F.sum("bits_set").cast("bigint").alias("bits_set"),
    )


def train_filter(spark: SparkSession, keys: DataFrame, path: str, key: str = "key",
                 n: int = EXPECTED_KEYS, p: float = FALSE_POSITIVE_RATE,
                 hash_family: str = HASH_FAMILY) -> BloomSpec:
    """Train a filter over the key column and persist it at ``path``."""
    spec = bloom_size(n, p, hash_family)
    save_bloom(spark, spec, build_bloom(keys, key, spec), path, {"n": n, "p": p})
    return spec


def screen_lines(spark: SparkSession, lines: DataFrame, filter_path: str) -> DataFrame:
    """(line_id, line) of non-null lines where any token may be a key of
    the persisted filter; the filter is loaded once and broadcast."""
    spec, words = load_bloom(spark, filter_path)
    probed = bloom_probe(lines.where(F.col("line").isNotNull()), "line", spec, words)
    return probed.select("line_id", "line")


def combine_filters(spark: SparkSession, path_a: str, path_b: str, out_path: str) -> BloomSpec:
    """Persist the union of two persisted filters; refuses filters of
    different size, k or hash family."""
    spec, words = union_bloom(load_bloom(spark, path_a), load_bloom(spark, path_b))
    save_bloom(spark, spec, words, out_path)
    return spec


def run_bloom_train(spark: SparkSession, key_path: str, filter_path: str,
                    n: int = EXPECTED_KEYS, p: float = FALSE_POSITIVE_RATE) -> BloomSpec:
    """Train a filter from key-list files (one whole key per line, gzip or
    plain) and persist it at ``filter_path``."""
    return train_filter(spark, read_key_list(spark, key_path), filter_path, "key", n, p)


def run_bloom_screen(spark: SparkSession, input_path: str, filter_path: str, output_path: str,
                     mode: str = "errorifexists") -> None:
    """Write the lines of the text files below ``input_path`` where any token
    may be a key of the persisted filter, sorted by line, each passing line
    once per occurrence. Pass ``mode="overwrite"`` to replace an existing
    output folder."""
    spec, words = load_bloom(spark, filter_path)
    lines = read_lines(spark, input_path).where(F.col("line").isNotNull())
    write_kv_text(bloom_probe(lines, "line", spec, words), output_path, ["line"], order_by=["line"], mode=mode)


def bloom_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and persist the watch-list filter; one row describing it."""
    keys = read_table(spark, tables_dir, KEY_TABLE)
    path = run_folder(spark, "bloom-filter")
    spec = train_filter(spark, keys, path)
    _, words = load_bloom(spark, path)
    return filter_summary(spec, keys, words)


def bloom_probe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines where any token may be a watched key, screened with the
    persisted filter."""
    path = run_folder(spark, "bloom-filter")
    train_filter(spark, read_table(spark, tables_dir, KEY_TABLE), path)
    return screen_lines(spark, read_table(spark, tables_dir, TEXT_TABLE).select("line_id", "line"), path)


def keyword_lines_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a token exactly equal to a watched key."""
    lines = read_table(spark, tables_dir, TEXT_TABLE).select("line_id", "line")
    keys = read_table(spark, tables_dir, KEY_TABLE)
    return keyword_lines(lines.where(F.col("line").isNotNull()), "line", keys, "key", "line_id")


def key_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each watched key, phrases included, stands in the corpus,
    and in how many lines and files."""
    lines = read_table(spark, tables_dir, TEXT_TABLE).select("line_id", "source_file", "line")
    keys = read_table(spark, tables_dir, KEY_TABLE).select("key_id", "key")
    return phrase_mentions(lines, "line", "line_id", "source_file", keys, "key").withColumnRenamed("groups", "files")


def false_positive_summary(lines: DataFrame, exact: DataFrame, passed: DataFrame) -> DataFrame:
    """One row: probed, matched, passed, false_positives and rate."""
    probed = lines.where(F.col("line").isNotNull()).select(F.lit(1).alias("p"), F.lit(0).alias("m"), F.lit(0).alias("b"))
    matched = exact.select(F.lit(0).alias("p"), F.lit(1).alias("m"), F.lit(0).alias("b"))
    screened = passed.select(F.lit(0).alias("p"), F.lit(0).alias("m"), F.lit(1).alias("b"))
    totals = probed.unionByName(matched).unionByName(screened).agg(
        F.sum("p").cast("bigint").alias("probed"),
        F.sum("m").cast("bigint").alias("matched"),
        F.sum("b").cast("bigint").alias("passed"),
    )
    wrong = F.col("passed") - F.col("matched")
    return totals.select("probed", "matched", "passed", wrong.alias("false_positives"),
                         F.try_divide(wrong.cast("double"), (F.col("probed") - F.col("matched")).cast("double"))
                         .alias("rate"))


def bloom_false_positive_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines the filter passes wrongly, against the exact match."""
    lines = read_table(spark, tables_dir, TEXT_TABLE).select("line_id", "line")
    path = run_folder(spark, "bloom-filter")
    train_filter(spark, read_table(spark, tables_dir, KEY_TABLE), path)
    return false_positive_summary(lines, keyword_lines_exact(spark, tables_dir), screen_lines(spark, lines, path))


# Expected result of the exact keyword match, restated as DuckDB SQL.
KEYWORD_LINES_EXACT_SQL = (
    f"SELECT line_id, line FROM text_lines WHERE line IS NOT NULL AND list_has_any({sql.tokens('line')}, "
    f"(SELECT list(key) FROM watch_keys WHERE key IS NOT NULL AND key <> ''))"
)


# Each place of a line where a key's first token stands is compared with the whole key.
KEY_MENTIONS_SQL = (
    f"WITH keys AS (SELECT key_id, key, {sql.tokens('key')} AS k FROM watch_keys), "
    f"toks AS (SELECT line_id, source_file, t, unnest(t) AS tok, generate_subscripts(t, 1) AS p "
    f"FROM (SELECT line_id, source_file, {sql.tokens('line')} AS t FROM text_lines WHERE line IS NOT NULL)), "
    f"hits AS (SELECT key_id, line_id, source_file FROM toks JOIN keys ON tok = k[1] AND list_slice(t, p, p + len(k) - 1) = k) "
    f"SELECT key_id, any_value(key) AS key, CAST(count(line_id) AS BIGINT) AS mentions, "
    f"CAST(count(DISTINCT line_id) AS BIGINT) AS lines, CAST(count(DISTINCT source_file) AS BIGINT) AS files "
    f"FROM keys LEFT JOIN hits USING (key_id) WHERE len(k) > 0 GROUP BY key_id"
)


def md5_screen_sql(m: int, k: int) -> str:
    """Lines of ``text_lines`` that the watch-list filter of the md5 family
    (m bits, k positions) passes, restated as DuckDB SQL over the raw
    tables."""
    def position(value: str) -> str:
        return f"(('0x' || substr(md5(CAST(i AS VARCHAR) || ':' || {value}), 1, 15))::BIGINT % {m})"
    return (
        f"WITH members AS (SELECT DISTINCT key FROM watch_keys WHERE key IS NOT NULL AND key <> ''), "
        f"bits AS (SELECT DISTINCT {position('key')} AS pos FROM members, range({k}) t(i)), "
        f"toks AS (SELECT DISTINCT line_id, tok FROM (SELECT line_id, unnest({sql.tokens('line')}) AS tok "
        f"FROM text_lines WHERE line IS NOT NULL)), "
        f"hits AS (SELECT line_id, tok FROM toks, range({k}) t(i) "
        f"WHERE {position('tok')} IN (SELECT pos FROM bits) GROUP BY line_id, tok HAVING count(*) = {k}) "
        f"SELECT line_id, line FROM text_lines WHERE line_id IN (SELECT line_id FROM hits)"
    )


def md5_bits_set_sql(m: int, k: int) -> str:
    """Number of one bits of the md5-family watch-list filter, as DuckDB SQL."""
    return (
        f"SELECT CAST(count(DISTINCT ('0x' || substr(md5(CAST(i AS VARCHAR) || ':' || key), 1, 15))::BIGINT % {m})"
        f" AS BIGINT) AS bits_set FROM (SELECT DISTINCT key FROM watch_keys WHERE key IS NOT NULL AND key <> ''),"
        f" range({k}) t(i)"
    )
