"""Comment-dump jobs over ``comment_lines``: timed values, per-hour
statistics, value histograms and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.aggregates import (
    extremes,
    histogram_median_stddev,
    median_stddev,
    value_histogram,
)
from batchlens.operators.ingest import ingest_timed_values, usable
from batchlens.operators.ordering import top_k_distinct
from batchlens.plans import sql
from batchlens.session import read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import (
    refuse_existing,
    usable_after_quarantine,
    write_kv_text,
    write_table,
    write_with_quarantine,
)

TABLE = "comment_lines"


def timed_values_of(lines: DataFrame) -> DataFrame:
    """Valid lines with event_time (no zone), hour and value."""
    return usable(ingest_timed_values(lines))


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timed_values_of(read_table(spark, tables_dir, TABLE).select("line")).select("hour", "value")


def hour_histogram_of(lines: DataFrame) -> DataFrame:
    """(hour, value, count) over the valid lines."""
    return value_histogram(timed_values_of(lines.select("line")), "hour", "value")


def timed_values_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, event_time, hour, value) of every valid line."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "line")
    return timed_values_of(lines).select("line_id", "event_time", "hour", "value")


def hourly_median_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and population deviation of values per hour of day."""
    return median_stddev(_values(spark, tables_dir), "hour", "value")


def value_histogram_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each value per hour of day."""
    return hour_histogram_of(read_table(spark, tables_dir, TABLE))


def hourly_histogram_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and sample deviation per hour, computed from the histogram."""
    return histogram_median_stddev(value_histogram_by_hour(spark, tables_dir), "hour")


def comment_length_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ``max`` and ``min`` of the valid values."""
    return extremes(_values(spark, tables_dir), "value")


def comment_length_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest distinct values, ranked from the largest."""
    return top_k_distinct(_values(spark, tables_dir), "value", 5)


def _median_line(df: DataFrame) -> DataFrame:
    """``hour<TAB>median X stdDev Y`` result lines."""
    text = F.concat(
        F.lit("median "), F.col("median").cast("string"),
        F.lit(" stdDev "), F.coalesce(F.col("stddev").cast("string"), F.lit("NULL")),
    )
    return df.select("hour", text.alias("stats"))


def run_hourly_median_stddev(spark: SparkSession, input_path: str, output_path: str,
                             quarantine_path: str | None, mode: str = "errorifexists") -> None:
    """Quarantine invalid lines and write one ``hour<TAB>median X stdDev Y``
    line per hour, sorted by hour. If ``quarantine_path`` is None, an invalid
    line stops the job.
    Pass ``mode="overwrite"`` to replace an existing output folder."""
    refuse_existing(spark, mode, output_path, quarantine_path)
    parsed = ingest_timed_values(read_lines(spark, input_path, file_col="source_file"))
    values = usable_after_quarantine(parsed, quarantine_path, ["hour", "value"], ["source_file", "line"],
                                     reason_col="problem", mode=mode)
    stats = median_stddev(values, "hour", "value")
    write_kv_text(_median_line(stats), output_path, ["hour", "stats"], order_by=["hour"], mode=mode)


def run_hourly_histogram_stats(spark: SparkSession, input_path: str, output_path: str,
                               histogram_path: str, mode: str = "errorifexists") -> None:
    """Keep the (hour, value, count) histogram as a side table, then write
    its per-hour median and sample deviation text.
    Pass ``mode="overwrite"`` to replace an existing output folder."""
    hist = hour_histogram_of(read_lines(spark, input_path))
    write_table(hist, histogram_path, mode=mode)
    stats = histogram_median_stddev(spark.read.parquet(histogram_path), "hour")
    write_kv_text(_median_line(stats), output_path, ["hour", "stats"], order_by=["hour"], mode=mode)



def run_timed_value_ingest(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """Write valid lines as (line_id, event_time, hour, value)
    (``outcome=ok``) and invalid ones with line_id, line and reason
    (``outcome=quarantine``), in one pass."""
    parsed = ingest_timed_values(lines.select("line_id", "line"))
    write_with_quarantine(parsed, output_path, typed=["line_id", "event_time", "hour", "value"],
                          raw=["line_id", "line"], mode=mode)

# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_PARTS = (
    f"SELECT line_id, source_file, f, string_split_regex(f[1], '[-T:.]') AS p "
    f"FROM (SELECT line_id, source_file, {sql.fields('line', chr(9))} AS f FROM comment_lines) "
    f"WHERE len(f) >= 2 AND regexp_full_match(f[1], "
    f"'[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}\\.[0-9]{{3}}')"
)
_NUMBERS = (
    f"SELECT line_id, source_file, CAST(p[1] AS INTEGER) AS y, CAST(p[2] AS INTEGER) AS mo, "
    f"CAST(p[3] AS INTEGER) AS d, CAST(p[4] AS INTEGER) AS h, CAST(p[5] AS INTEGER) AS mi, "
    f"CAST(p[6] AS INTEGER) AS s, CAST(p[7] AS INTEGER) AS ms, {sql.int32('f[2]')} AS value FROM ({_PARTS})"
)
_TIMED = (
    f"SELECT line_id, source_file, make_timestamp(y, mo, d, h, mi, s + ms / 1000.0) AS event_time, "
    f"h AS hour, value FROM ({_NUMBERS}) WHERE value IS NOT NULL AND mo BETWEEN 1 AND 12 AND d >= 1 "
    f"AND d <= day(last_day(make_date(y, greatest(1, least(mo, 12)), 1))) AND h <= 23 AND mi <= 59 AND s <= 59"
)
TIMED_VALUES_PARSE_SQL = f"SELECT line_id, event_time, hour, value FROM ({_TIMED})"
HOURLY_MEDIAN_STDDEV_SQL = (
    f"SELECT hour, median(value) AS median, stddev_pop(value) AS stddev FROM ({_TIMED}) GROUP BY hour"
)
VALUE_HISTOGRAM_BY_HOUR_SQL = (
    f"SELECT hour, value, CAST(count(*) AS BIGINT) AS count FROM ({_TIMED}) GROUP BY hour, value"
)
HOURLY_HISTOGRAM_STATS_SQL = (
    f"SELECT hour, median(value) AS median, stddev_samp(value) AS stddev FROM ({_TIMED}) GROUP BY hour"
)
COMMENT_LENGTH_EXTREMES_SQL = sql.extremes(_TIMED, "value")
COMMENT_LENGTH_TOP5_SQL = sql.top_k(_TIMED, "value")
