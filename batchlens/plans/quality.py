"""Data-quality report over every line table: how many lines each parser
rejects, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.ingest import (
    ingest_access_log,
    ingest_grades,
    ingest_integers,
    ingest_payments,
    ingest_timed_values,
    ingest_weather,
    keep_where,
)
from batchlens.session import read_table

# Each line table with the parser that ingests it.
PARSERS = {
    "access_lines": lambda df: ingest_access_log(df.select("line_id", "line")),
    "weather_lines": lambda df: ingest_weather(df.select("line")),
    "comment_lines": lambda df: ingest_timed_values(df.select("line")),
    "grade_lines": lambda df: ingest_grades(df.select("subject_file", "line")),
    "payment_lines": lambda df: ingest_payments(df.select("line")),
    "number_lines": lambda df: ingest_integers(df.select("line")),
}


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table, reason, lines): rejected lines per line table and reason.

    Each table is scanned once by its own parser and only rejected rows leave
    the scan stage. Access lines are counted once per landed line, as their
    typed table holds them, so only the rejected ones are deduplicated. The
    counts are aggregated map-side before the single small shuffle.
    """
    parts = []
    for table, parse in PARSERS.items():
        parsed = parse(read_table(spark, tables_dir, table))
        counted = ["line_id", "problem"] if table == "access_lines" else ["problem"]
        problems = keep_where(parsed.select(*counted), F.col("problem").isNotNull())
        if table == "access_lines":
            problems = problems.distinct()
        parts.append(problems.select(F.lit(table).alias("table"), F.col("problem").alias("reason")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table", "reason").agg(F.count(F.lit(1)).alias("lines"))
