"""Incremental jobs: fold newly landed files into stored result tables.

Each job reads the stored table (see ``batchlens.sources.stored``), skips
input files the table has already taken in, computes the batch's partial
result with the same operator as the full job, combines the two and
commits a new version. Counts and histograms add, maxima take the larger
value, top-k keeps the k largest of both, and distinct sets append only
unseen values. Rerunning a batch therefore changes nothing, and the stored
result always equals the full job over every file taken in so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.aggregates import merge_histograms
from batchlens.operators.distinct import append_new_keys
from batchlens.operators.ordering import top_k_distinct
from batchlens.plans.access_log import request_counts_of
from batchlens.plans.comments import hour_histogram_of
from batchlens.plans.payments import top_payments_of
from batchlens.plans.users import user_ids_of
from batchlens.plans.weather import max_temperature_of
from batchlens.plans.words import distinct_lines_of, word_counts_of
from batchlens.sources.stored import StoredTable


def _new_files(store: StoredTable, batch: DataFrame, file_col: str) -> DataFrame:
    """Rows of ``batch`` from files the store has not taken in yet."""
    taken = store.taken_files().withColumnRenamed("file", file_col)
    return batch.join(taken, file_col, "left_anti")


def _fold(store: StoredTable, batch: DataFrame, file_col: str,
          partial: Callable[[DataFrame], DataFrame],
          combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    fresh = _new_files(store, batch, file_col)
    part = partial(fresh)
    rows = combine(store.read(), part) if store.exists() else part
    store.commit(rows, fresh.select(file_col))
    return store.read()


def _add_counts(key: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    def combine(stored: DataFrame, part: DataFrame) -> DataFrame:
        return stored.unionByName(part).groupBy(key).agg(F.sum("count").cast("bigint").alias("count"))
    return combine


def merge_word_counts(spark: SparkSession, store: StoredTable, batch: DataFrame,
                      file_col: str = "source_file") -> DataFrame:
    """Add the word counts of new text files into the stored (word, count)."""
    return _fold(store, batch, file_col, word_counts_of, _add_counts("word"))


def merge_request_counts(spark: SparkSession, store: StoredTable, batch: DataFrame,
                         file_col: str = "log_file") -> DataFrame:
    """Add the request counts of new log files into the stored counts."""
    return _fold(store, batch, file_col, request_counts_of, _add_counts("request"))


def merge_max_temperatures(spark: SparkSession, store: StoredTable, batch: DataFrame,
                           file_col: str = "source_file") -> DataFrame:
    """Fold new weather files into the stored (year, max_temperature)."""
    def combine(stored: DataFrame, part: DataFrame) -> DataFrame:
        return stored.unionByName(part).groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))
    return _fold(store, batch, file_col, max_temperature_of, combine)


def merge_hour_histograms(spark: SparkSession, store: StoredTable, batch: DataFrame,
                          file_col: str = "source_file") -> DataFrame:
    """Add the (hour, value, count) histogram of new comment dumps."""
    def combine(stored: DataFrame, part: DataFrame) -> DataFrame:
        return merge_histograms(stored, part, keys="hour")
    return _fold(store, batch, file_col, hour_histogram_of, combine)


def merge_top_payments(spark: SparkSession, store: StoredTable, batch: DataFrame,
                       file_col: str = "source_file", k: int = 5) -> DataFrame:
    """Carry the stored top-k distinct payments forward with new files; the
    new top-k replaces the stored one as a whole."""
    def combine(stored: DataFrame, part: DataFrame) -> DataFrame:
        return top_k_distinct(stored.unionByName(part).select("payment"), "payment", k)
    return _fold(store, batch, file_col, lambda lines: top_payments_of(lines, k), combine)


def _append_distinct(store: StoredTable, batch: DataFrame, file_col: str, key: str,
                     distinct_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    fresh = _new_files(store, batch, file_col)
    values = distinct_of(fresh)
    rows = append_new_keys(store.read(), values, key) if store.exists() else values
    store.commit(rows, fresh.select(file_col))
    return store.read()


def append_distinct_lines(spark: SparkSession, store: StoredTable, batch: DataFrame,
                          file_col: str = "source_file") -> DataFrame:
    """Append to an append-only set of lines the lines of new files that it
    does not hold yet; stored rows are never rewritten."""
    return _append_distinct(store, batch, file_col, "line", distinct_lines_of)


def append_distinct_users(spark: SparkSession, store: StoredTable, batch: DataFrame,
                          file_col: str = "source_file") -> DataFrame:
    """Append the user ids first seen in new export files."""
    return _append_distinct(store, batch, file_col, "user_id", user_ids_of)
