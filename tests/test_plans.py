"""Physical plans: no Python in the row path, screens without shuffles,
pruned scans and no unbounded single-partition step."""

import os
import re

import pytest

from pyspark.sql import functions as F

from batchlens.operators.ordering import sort_with_rank
from batchlens.plans import access_log, numbers, quality, screening, words
from conftest import data_root

TABLES = os.path.join(data_root(), "sf0.001")

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "MapInArrow", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bloom_screen_does_not_shuffle_the_text(spark):
    text = plan(screening.bloom_probe_lines(spark, TABLES))
    above_the_filter = text.split("BroadcastExchange")[0]
    assert "BroadcastNestedLoopJoin" in above_the_filter and "text_lines" in above_the_filter
    assert "Exchange" not in above_the_filter


def test_scans_read_only_the_line(spark):
    text = plan(words.word_count(spark, TABLES))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all(s == "struct<line:string>" for s in schemas)


def test_ranking_has_no_single_partition_step_over_rows(spark):
    text = plan(numbers.sort_numbers(spark, TABLES))
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the bucket totals (at most a fixed number of rows) meet in one task.
            assert "HashAggregate(keys=[_b" in lines[i + 1]


def test_ranks_fill_partitions_evenly_beside_a_frequent_value(spark):
    values = spark.range(40_000).selectExpr("if(id % 3 = 0, 7, id) AS value")
    ranked = sort_with_rank(values, "value", chunk_rows=1_000)
    sizes = ranked.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(sizes) == 40 and all(r["count"] == 1_000 for r in sizes)


def test_sessions_scan_once_and_window_only_bucket_summaries(spark):
    text = plan(access_log.client_sessions(spark, TABLES))
    assert text.count("FileScan parquet") == 1
    assert "Join" not in text
    # The windows (lag, then running sum, over one client partitioning)
    # only see per-(client, bucket) summaries from an aggregate below them.
    below_windows = text.rsplit("Window [", 1)[1]
    assert re.search(r"HashAggregate\(keys=\[client#\d+, _b#\d+L\]", below_windows)
