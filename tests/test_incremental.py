"""Merge jobs and streams: the result equals the full job whatever the
split, reruns change nothing, and restarted streams lose and repeat no row."""

import os

import pytest
from pyspark.sql import functions as F

from batchlens.plans import access_log, comments, merges, payments, users, weather, words
from batchlens.session import read_table
from batchlens.sources.stored import StoredTable
from batchlens.streaming import jobs
from batchlens.streaming.publish import run_to_end
from conftest import data_root

TABLES = os.path.join(data_root(), "sf0.001")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


MERGES = [
    ("text_lines", "source_file", words.word_counts_of, merges.merge_word_counts, False, words.word_count),
    ("access_lines", "log_file", access_log.request_counts_of, merges.merge_request_counts, False,
     access_log.request_counts),
    ("weather_lines", "source_file", weather.max_temperature_of, merges.merge_max_temperatures, False,
     weather.max_temperature_by_year),
    ("comment_lines", "source_file", comments.hour_histogram_of, merges.merge_hour_histograms, False,
     comments.value_histogram_by_hour),
    ("payment_lines", "source_file", payments.top_payments_of, merges.merge_top_payments, False,
     payments.top_payments),
    ("text_lines", "source_file", words.distinct_lines_of, merges.append_distinct_lines, True, words.dedup_lines),
    ("user_lines", "source_file", users.user_ids_of, merges.append_distinct_users, True, users.distinct_users),
]


@pytest.mark.parametrize("table,file_col,initial,merge,append_only,full", MERGES,
                         ids=[m[3].__name__ for m in MERGES])
def test_merge_equals_full_job_and_reruns_are_no_ops(spark, scratch, table, file_col, initial, merge,
                                                     append_only, full):
    lines = read_table(spark, TABLES, table)
    files = sorted(r[0] for r in lines.select(file_col).distinct().collect())
    want = rows(full(spark, TABLES))
    for i, cut in enumerate(sorted({files[0], files[len(files) // 2], files[-1]})):
        store = StoredTable(spark, os.path.join(scratch, f"store-{i}"), append_only=append_only)
        old = lines.where(F.col(file_col) < cut)
        store.commit(initial(old), old.select(file_col))
        batch = lines.where(F.col(file_col) >= cut)
        got = rows(merge(spark, store, batch, file_col))
        assert len(got) == len(want), (cut, "first run")
        assert got == want
        assert rows(merge(spark, store, batch, file_col)) == want, (cut, "rerun")


STREAMS = [
    ("text_lines", jobs.word_count_stream, words.word_count),
    ("access_lines", jobs.request_counts_stream, access_log.request_counts),
    ("user_lines", jobs.users_by_state_stream, users.users_by_state),
    ("weather_lines", jobs.max_temperature_stream, weather.max_temperature_by_year),
    ("comment_lines", jobs.hourly_histogram_stream, comments.hourly_histogram_stats),
    ("payment_lines", jobs.top_payments_stream, payments.top_payments),
    ("text_lines", jobs.dedup_lines_stream, words.dedup_lines),
    ("user_lines", jobs.distinct_users_stream, users.distinct_users),
    ("access_lines", jobs.access_log_ingest_stream, access_log.access_log_parse),
]


def land(spark, df, folder, name, part):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"_tmp_{part}"))
    src = os.path.join(folder, f"_tmp_{part}")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.replace(os.path.join(src, f), os.path.join(folder, f"{name}-{part}-{f}"))


def approx_rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("table,job,full", STREAMS, ids=[s[1].__name__ for s in STREAMS])
def test_stream_resumes_without_loss_or_repeats(spark, scratch, table, job, full):
    source = read_table(spark, TABLES, table)
    schema = source.schema
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    key = "record_id" if table == "weather_lines" else "line_id"
    # Two landings, each of several files; the second repeats some rows of
    # the first when the table carries re-shipped copies.
    land(spark, source.where(F.col(key) % 2 == 0).repartition(3), landing, table, "a")
    folder = os.path.join(scratch, "job")

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)

    first = job(stream(), folder)
    run_to_end(*first.queries)
    land(spark, source.where(F.col(key) % 2 == 1).repartition(2), landing, table, "b")
    second = job(stream(), folder)
    run_to_end(*second.queries)
    third = job(stream(), folder)
    run_to_end(*third.queries)
    assert approx_rows(third.result()) == approx_rows(full(spark, TABLES))


def test_replayed_micro_batches_are_not_counted_twice(spark, scratch):
    from batchlens.streaming.jobs import _folding_writer
    from batchlens.streaming.publish import changed_rows_writer, current_rows
    from batchlens.operators.aggregates import merge_histograms, value_histogram
    from batchlens.operators.ingest import ingest_timed_values

    # Made-up comment lines for the test; the last one is deliberately invalid.
    batch = spark.createDataFrame([(1, "f", "2020-03-5T09:00:00.000\t1"), (2, "f", "2020-03-5T09:00:00.000\t1"),
                                   (3, "f", "bad")], "line_id bigint, source_file string, line string")
    parsed = ingest_timed_values(batch)
    write = _folding_writer(scratch, lambda good: value_histogram(good, "hour", "value"),
                            lambda kept, part: merge_histograms(kept, part, keys="hour"),
                            ["line_id", "source_file", "line"])
    for _ in range(2):  # the second call is a replay of the same micro-batch
        write(parsed, 0)
    write(parsed.where("line_id = 1"), 1)
    from batchlens.sources.stored import committed_batches

    latest = list(committed_batches(spark, os.path.join(scratch, "table")).values())[-1]
    assert [tuple(r) for r in spark.read.parquet(latest).collect()] == [(9, 1, 3)]

    counts = os.path.join(scratch, "counts")
    updates = spark.createDataFrame([("a", 2)], "word string, count bigint")
    changed_rows_writer(counts, ["word"])(updates, 0)
    changed_rows_writer(counts, ["word"])(updates, 0)
    assert [tuple(r) for r in current_rows(spark, counts, ["word"], ["count"], "word string, count bigint")
            .collect()] == [("a", 2)]


def test_many_small_batches_leave_few_to_read(spark, scratch):
    from batchlens.sources.stored import committed_batches
    from batchlens.streaming.publish import changed_rows_writer, current_rows

    write = changed_rows_writer(scratch, ["word"], batches_per_fold=4)
    schema, want = "word string, count bigint", {}
    for n in range(11):
        changed = {"every": n, f"third-{n % 3}": 10 * n, None: -n}
        want |= changed
        for _ in range(2 if n in (4, 7) else 1):  # some batches are replayed
            write(spark.createDataFrame(list(changed.items()), schema), n)
        assert dict(map(tuple, current_rows(spark, scratch, ["word"], ["count"], schema).collect())) == want
        assert len(committed_batches(spark, scratch)) <= 4


def test_first_seen_keys_append_once_even_if_batches_share_a_time(spark, scratch):
    import datetime as dt

    from batchlens.sources.stored import committed_batches
    from batchlens.streaming.jobs import _first_seen_writer

    t0, t1 = dt.datetime(2026, 1, 1, 0, 0, 0), dt.datetime(2026, 1, 1, 0, 0, 1)
    schema = "user_id string, _first timestamp, _last timestamp"
    write = _first_seen_writer(scratch, "user_id")
    write(spark.createDataFrame([("a", t0, t0), ("b", t0, t0)], schema), 0)
    write(spark.createDataFrame([("a", t0, t0), ("c", t0, t0)], schema), 1)  # same batch time as batch 0
    write(spark.createDataFrame([("a", t0, t1), ("d", t1, t1)], schema), 2)
    write(spark.createDataFrame([("d", t1, t1)], schema), 2)  # a replay of batch 2
    done = committed_batches(spark, os.path.join(scratch, "table"))
    got = sorted(r[0] for r in spark.read.parquet(*done.values()).collect())
    assert got == ["a", "b", "c", "d"]
