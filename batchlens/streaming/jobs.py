"""Streaming versions of the batch jobs.

Every job takes a streaming DataFrame of landed rows and a folder on the
shared file system, starts its Structured Streaming queries there
(``<folder>/table``, ``<folder>/quarantine`` and one checkpoint per query)
and returns a ``StreamJob`` whose ``result()`` reads the published table.
A job restarted on the same folder resumes from its checkpoints: the file
source remembers which files it has read, and each sink is idempotent per
micro-batch. Large running results (word and request counts, state tallies)
and the sets of values already seen live in Spark's state store; small
results (yearly maxima, the hour histogram, a top-k list) are folded into a
table per micro-batch, which lets one scan of each batch feed both the
result and the quarantine.

The transformations are the batch operators themselves, so a stream's final
result equals the batch job over the same rows. For very large state (every
line or id ever seen), configure Spark's RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.functions.text import first_field
from batchlens.operators.aggregates import (
    count_by,
    count_by_category,
    histogram_median_stddev,
    max_by_key,
    merge_histograms,
    value_histogram,
    word_count,
)
from batchlens.operators.bloom import BloomSpec, bloom_probe
from batchlens.operators.ingest import (
    ingest_access_log,
    ingest_payments,
    ingest_timed_values,
    ingest_weather,
    project_user_fields,
    usable,
    with_requests,
)
from batchlens.operators.ordering import top_k_distinct
from batchlens.sources.sinks import with_status
from batchlens.sources.stored import batch_attempt_path, committed_batches
from batchlens.streaming.publish import current_rows, start_append_query, start_update_query


@dataclass
class StreamJob:
    """Started queries of one streaming job and a reader of its result."""

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]
    folders: dict[str, str] = field(default_factory=dict)


def _running(agg: DataFrame, folder: str, keys: list[str], values: list[str], schema: str,
             available_now: bool) -> tuple[StreamingQuery, Callable[[], DataFrame]]:
    spark = agg.sparkSession
    q = start_update_query(agg, f"{folder}/table", f"{folder}/checkpoint", keys, available_now)
    return q, lambda: current_rows(spark, f"{folder}/table", keys, values, schema)


def word_count_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Running (word, count) over arriving text lines."""
    counts = word_count(lines.where(F.col("line").isNotNull()).select("line"), "line", "word")
    q, result = _running(counts, folder, ["word"], ["count"], "word string, count bigint", available_now)
    return StreamJob([q], result)


def request_counts_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Running (request, count) over arriving access-log rows; late rows
    count like any other, because the key has no time in it."""
    counts = count_by(with_requests(lines.select("line"), "line"), "request")
    q, result = _running(counts, folder, ["request"], ["count"], "request string, count bigint", available_now)
    return StreamJob([q], result)


def users_by_state_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Running state tallies over arriving user records."""
    tallies = count_by_category(project_user_fields(lines.select("line")), "state")
    q, result = _running(tallies, folder, ["category"], ["count"], "category string, count bigint", available_now)
    return StreamJob([q], result)


def _folding_writer(folder: str, partial: Callable[[DataFrame], DataFrame],
                    combine: Callable[[DataFrame, DataFrame], DataFrame],
                    raw_cols: list[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for streams whose result is a small table.

    Each micro-batch is parsed once and kept for its two uses: its unusable
    rows go to ``quarantine/batch_id=N``, and its partial result is folded
    into the result of the newest batch before it, written below
    ``table/batch_id=N``. A replayed batch reads the same earlier result and
    writes a new attempt of its own folders, so nothing is lost, counted
    twice or replaced.
    """
    table, quarantine = f"{folder}/table", f"{folder}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            bad = batch.where(F.col("problem").isNotNull()).select(*raw_cols, F.col("problem").alias("reason"))
            bad.write.mode("errorifexists").parquet(batch_attempt_path(quarantine, batch_id))
            part = partial(usable(batch))
            prior = list(committed_batches(spark, table, before=batch_id).values())
            if prior:
                part = combine(spark.read.parquet(prior[-1]), part)
            part.write.mode("errorifexists").parquet(batch_attempt_path(table, batch_id, whole=True))
        finally:
            batch.unpersist()
    return write


def _folding_stream(parsed: DataFrame, folder: str, partial, combine, raw_cols: list[str],
                    schema: str, available_now: bool) -> tuple[StreamingQuery, Callable[[], DataFrame]]:
    spark = parsed.sparkSession
    writer = parsed.writeStream.foreachBatch(_folding_writer(folder, partial, combine, raw_cols)).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()

    def result() -> DataFrame:
        done = list(committed_batches(spark, f"{folder}/table").values())
        if not done:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(done[-1])

    return q, result


def max_temperature_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Per-year maximum of valid readings, kept current as files land; a
    year's maximum only rises. Unparsable lines go to the quarantine."""
    raw = ["record_id", "source_file", "line"]
    parsed = ingest_weather(lines.select(*raw))

    def partial(good: DataFrame) -> DataFrame:
        return max_by_key(good.where(F.col("valid")), "year", "temperature", "max_temperature")

    def combine(kept: DataFrame, part: DataFrame) -> DataFrame:
        return kept.unionByName(part).groupBy("year").agg(F.max("max_temperature").alias("max_temperature"))

    q, result = _folding_stream(parsed, folder, partial, combine, raw, "year string, max_temperature int",
                                available_now)
    return StreamJob([q], result)


def hourly_histogram_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Per-hour comment-length histogram (hour, value, count) kept as the
    stream's state; ``result()`` is its per-hour median and sample
    deviation. Invalid lines go to the quarantine."""
    raw = ["line_id", "source_file", "line"]
    parsed = ingest_timed_values(lines.select(*raw))

    def partial(good: DataFrame) -> DataFrame:
        return value_histogram(good, "hour", "value")

    def combine(kept: DataFrame, part: DataFrame) -> DataFrame:
        return merge_histograms(kept, part, keys="hour")

    q, current = _folding_stream(parsed, folder, partial, combine, raw, "hour int, value int, count bigint",
                                 available_now)
    return StreamJob([q], lambda: histogram_median_stddev(current(), "hour"), {"histogram": f"{folder}/table"})


def top_payments_stream(lines: DataFrame, folder: str, k: int = 5, available_now: bool = True) -> StreamJob:
    """Current top-k distinct payments. The state is the k-row top list
    itself, folded with each micro-batch's own top k. Unusable lines go to
    the quarantine."""
    raw = ["line_id", "source_file", "line"]
    parsed = ingest_payments(lines.select(*raw))

    def partial(good: DataFrame) -> DataFrame:
        return top_k_distinct(good, "payment", k)

    def combine(kept: DataFrame, part: DataFrame) -> DataFrame:
        return top_k_distinct(kept.unionByName(part).select("payment"), "payment", k)

    q, result = _folding_stream(parsed, folder, partial, combine, raw, "rank bigint, payment int", available_now)
    return StreamJob([q], result)


def _first_seen_writer(folder: str, key: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending the keys first seen in a batch.

    Each row of the aggregated micro-batch is a key that occurs in it, with
    the earliest and latest batch time at which the key has occurred. The
    latest is this batch's time, so the key is new exactly when both agree.
    Should two batches ever carry the same time, keys already appended by
    the batch before are removed again, so no key is appended twice.
    """
    table, marks = f"{folder}/table", f"{folder}/marks"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            times = batch.agg(F.max("_last").alias("t")).first()
            if times is None or times["t"] is None:
                return
            now = times["t"]
            fresh = batch.where(F.col("_first") == F.col("_last")).select(key)
            earlier = list(committed_batches(spark, marks, before=batch_id).items())
            if earlier and spark.read.parquet(earlier[-1][1]).first()["t"] == now:
                before = committed_batches(spark, table).get(earlier[-1][0])
                if before:
                    fresh = fresh.join(spark.read.parquet(before).select(key), key, "left_anti")
            fresh.write.mode("errorifexists").parquet(batch_attempt_path(table, batch_id))
            spark.createDataFrame([(now,)], "t timestamp").write.mode("errorifexists").parquet(
                batch_attempt_path(marks, batch_id, whole=True)
            )
        finally:
            batch.unpersist()
    return write


def _first_seen(values: DataFrame, key: str, folder: str, available_now: bool) -> StreamJob:
    """Append each value of ``key`` once, in the micro-batch where it first
    occurs. The seen set is a streaming aggregate keyed by the value, so
    repeats are collapsed map-side before the shuffle: a value carried by a
    tenth of all rows sends one row per task, not a tenth of the batch."""
    spark = values.sparkSession
    # In a stream, current_timestamp() is the time of the micro-batch.
    stamped = values.select(key, F.current_timestamp().alias("_t"))
    seen = stamped.groupBy(key).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    writer = (
        seen.writeStream.outputMode("update")
        .foreachBatch(_first_seen_writer(folder, key))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()

    def result() -> DataFrame:
        done = committed_batches(spark, f"{folder}/table")
        if not done:
            return spark.createDataFrame([], values.select(key).schema)
        return spark.read.parquet(*done.values())

    return StreamJob([q], result)


def dedup_lines_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Each distinct non-null line, appended the first time it arrives."""
    return _first_seen(lines.where(F.col("line").isNotNull()).select("line"), "line", folder, available_now)


def distinct_users_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Each user id, appended the first time any record carries it."""
    ids = lines.select(first_field(F.col("line"), "\t").alias("user_id"))
    return _first_seen(ids, "user_id", folder, available_now)


ACCESS_TYPED = ["line_id", "client", "event_time", "method", "url", "protocol", "status", "bytes", "seconds"]


def access_log_ingest_stream(lines: DataFrame, folder: str, available_now: bool = True) -> StreamJob:
    """Typed access-log rows, each line_id written once across batches and
    restarts, with malformed lines quarantined beside them (``outcome``
    partitions of one exactly-once sink)."""
    spark = lines.sparkSession
    unique = lines.select("line_id", "log_file", "line").dropDuplicates(["line_id"])
    rows = with_status(ingest_access_log(unique).drop("hour"), ACCESS_TYPED, ["line_id", "log_file", "line"])
    q = start_append_query(rows, f"{folder}/table", f"{folder}/checkpoint", partition_by=["outcome"],
                           available_now=available_now)

    def result() -> DataFrame:
        return spark.read.parquet(f"{folder}/table").where(F.col("outcome") == "ok").select(*ACCESS_TYPED)

    return StreamJob([q], result)


def server_traffic_stream(lines: DataFrame, folder: str, window: str = "5 minutes",
                          available_now: bool = True) -> StreamJob:
    """Running (server, window_start, hits, errors, bytes) of valid
    access-log lines by event time. The server is the first part of the log
    file's path.

    Logs may arrive days late, so no window is ever closed, and a line_id
    counts once however often and whenever it arrives. Spark therefore keeps
    every id and window in its state store.
    """
    unique = lines.select("line_id", "log_file", "line").dropDuplicates(["line_id"])
    good = usable(ingest_access_log(unique))
    traffic = good.groupBy(
        F.substring_index("log_file", "/", 1).alias("server"), F.window("event_time", window).alias("window")).agg(
        F.count("*").alias("hits"), F.count_if(F.col("status") >= 400).alias("errors"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
    rows = traffic.select("server", F.col("window.start").alias("window_start"), "hits", "errors", "bytes")
    q, result = _running(rows, folder, ["server", "window_start"], ["hits", "errors", "bytes"],
                         "server string, window_start timestamp, hits bigint, errors bigint, bytes bigint",
                         available_now)
    return StreamJob([q], result)


def bloom_probe_stream(lines: DataFrame, folder: str, spec: BloomSpec, words: DataFrame,
                       available_now: bool = True) -> StreamJob:
    """Arriving lines where any token may be a key of the filter, appended
    once each. Each micro-batch broadcasts the filter to its tasks."""
    spark = lines.sparkSession
    passing = bloom_probe(lines, "line", spec, words).select("line_id", "line")
    q = start_append_query(passing, f"{folder}/table", f"{folder}/checkpoint", available_now=available_now)
    return StreamJob([q], lambda: spark.read.parquet(f"{folder}/table"))
