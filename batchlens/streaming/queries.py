"""Stream queries over the line tables: each reads its table as a stream,
runs until every landed row is processed, and returns the published
result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.bloom import load_bloom
from batchlens.plans.screening import train_filter
from batchlens.session import read_table, run_folder
from batchlens.sources.lines import read_table_stream
from batchlens.streaming import jobs
from batchlens.streaming.publish import run_to_end

# Landed files that one micro-batch takes in, so that the first run over a
# large folder isn't a single huge batch.
FILES_PER_BATCH = 1000


def _run(spark: SparkSession, tables_dir: str, table: str, name: str, job) -> DataFrame:
    started = job(read_table_stream(spark, tables_dir, table, FILES_PER_BATCH), run_folder(spark, name))
    run_to_end(*started.queries)
    return started.result()


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "text_lines", "word-count-stream", jobs.word_count_stream)


def request_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "access_lines", "request-counts-stream", jobs.request_counts_stream)


def access_log_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "access_lines", "access-log-stream", jobs.access_log_ingest_stream)


def server_traffic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "access_lines", "server-traffic-stream", jobs.server_traffic_stream)


def dedup_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "text_lines", "dedup-lines-stream", jobs.dedup_lines_stream)


def distinct_users_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "user_lines", "distinct-users-stream", jobs.distinct_users_stream)


def users_by_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "user_lines", "users-by-state-stream", jobs.users_by_state_stream)


def hourly_histogram_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "comment_lines", "hourly-histogram-stream", jobs.hourly_histogram_stream)


def max_temperature_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "weather_lines", "max-temperature-stream", jobs.max_temperature_stream)


def top_payments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir, "payment_lines", "top-payments-stream", jobs.top_payments_stream)


def bloom_probe_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    filter_path = run_folder(spark, "bloom-filter")
    train_filter(spark, read_table(spark, tables_dir, "watch_keys"), filter_path)
    spec, words = load_bloom(spark, filter_path)
    return _run(spark, tables_dir, "text_lines", "bloom-probe-stream",
                lambda lines, folder: jobs.bloom_probe_stream(lines, folder, spec, words))
