"""Weather jobs over ``weather_lines``: fixed-width parsing, yearly maxima
and yearly median and deviation of valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.operators.aggregates import max_by_key, median_stddev
from batchlens.operators.ingest import ingest_weather, keep_where, slice_fixed_width, usable, valid_reading

from batchlens.session import read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import refuse_existing, usable_after_quarantine, write_kv_text, write_with_quarantine

TABLE = "weather_lines"
READING_COLUMNS = ["record_id", "station", "year", "temperature", "quality", "valid"]


def readings_of(lines: DataFrame) -> DataFrame:
    """Parsable records with their fields and validity flag."""
    return usable(ingest_weather(lines))


def valid_readings_of(lines: DataFrame) -> DataFrame:
    """(year, temperature) of valid readings; every valid line counts."""
    return readings_of(lines.select("line")).where(F.col("valid")).select("year", "temperature")


def max_temperature_of(lines: DataFrame) -> DataFrame:
    """(year, max_temperature) over valid readings."""
    return max_by_key(valid_readings_of(lines), "year", "temperature", "max_temperature")


def weather_readings_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parsable record with station, year, temperature,
    quality and the validity flag."""
    lines = read_table(spark, tables_dir, TABLE).select("record_id", "line")
    return readings_of(lines).select(*READING_COLUMNS)


def max_temperature_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature per year."""
    return max_temperature_of(read_table(spark, tables_dir, TABLE))


def temperature_median_stddev_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and population deviation of valid readings per year."""
    return median_stddev(valid_readings_of(read_table(spark, tables_dir, TABLE)), "year", "temperature")


DATED_LAYOUT = {"station": (4, 10), "date": (15, 23), "temperature": (45, 50), "quality": (50, 51)}


def _dated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station, date as eight characters, temperature) of valid readings."""
    lines = read_table(spark, tables_dir, TABLE).select("line")
    readings = usable(slice_fixed_width(lines, "line", DATED_LAYOUT, integers=("temperature",)))
    return readings.where(valid_reading(F.col("temperature"), F.col("quality"))).select("station", "date", "temperature")


def daily_station_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest valid temperature of each station and day. Readings
    without a real calendar date are left out."""
    written = F.when(F.col("date").rlike("^[0-9]{8}$") & (F.col("date") >= "00010101"), F.col("date"))
    readings = _dated_readings(spark, tables_dir).select(
        "station", F.try_to_date(written, "yyyyMMdd").alias("day"), "temperature")
    return keep_where(readings, F.col("day").isNotNull()).groupBy("station", "day").agg(
        F.min("temperature").alias("lowest"), F.max("temperature").alias("highest"))


def monthly_temperature_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusually warm and cold months: each station's mean per month, its mean
    of that calendar month over all years, and the difference. The window
    sees one row per station, year and month."""
    readings = _dated_readings(spark, tables_dir).where(F.col("date").rlike("^[0-9]{4}(0[1-9]|1[0-2])"))
    months = readings.groupBy("station", F.substring("date", 1, 4).alias("year"),
                              F.substring("date", 5, 2).cast("int").alias("month")).agg(
        F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("n"))
    alike = Window.partitionBy("station", "month")
    return months.select(
        "station", "year", "month", (F.col("total") / F.col("n")).alias("mean"),
        (F.sum("total").over(alike) / F.sum("n").over(alike)).alias("normal"),
    ).withColumn("departure", F.col("mean") - F.col("normal"))


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station, months, first_year, last_year, trend): is it getting warmer?
    The trend is the slope of the straight line through the monthly departures,
    which leave the seasons out, in tenths of a degree a year. It is null for a
    station with one year only, and 0 if nearer to 0 than a millionth."""
    months = monthly_temperature_departures(spark, tables_dir).withColumn("year", F.col("year").cast("int"))
    stations = months.groupBy("station").agg(
        F.count("*").alias("months"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.regr_slope("departure", "year").alias("slope"))
    slope = F.when(F.abs("slope") < 1e-6, 0.0).otherwise(F.col("slope"))
    return stations.withColumn("trend", F.when(F.col("first_year") < F.col("last_year"), slope)).drop("slope")


def run_max_temperature(spark: SparkSession, input_path: str, output_path: str,
                        quarantine_path: str | None) -> None:
    """Yearly maxima of the weather files below ``input_path`` as
    ``year<TAB>max`` text sorted by year (an existing output is an error),
    with unparsable lines and their reason written to ``quarantine_path``. If
    that is None, an unparsable line stops the job."""
    refuse_existing(spark, "errorifexists", output_path, quarantine_path)
    parsed = ingest_weather(read_lines(spark, input_path, file_col="source_file"))
    readings = usable_after_quarantine(parsed, quarantine_path, ["year", "temperature", "valid"], ["source_file", "line"])
    result = max_by_key(readings.where(F.col("valid")), "year", "temperature", "max_temperature")
    write_kv_text(result, output_path, ["year", "max_temperature"], order_by=["year"], mode="errorifexists")


def run_weather_ingest(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """Write parsable records as a typed table (``outcome=ok``) and the rest
    with record_id, line and reason (``outcome=quarantine``), in one pass
    over the landed lines."""
    parsed = ingest_weather(lines.select("record_id", "line"))
    write_with_quarantine(parsed, output_path, typed=READING_COLUMNS, raw=["record_id", "line"], mode=mode)

# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_READINGS = (
    "SELECT record_id, substring(line, 5, 6) AS station, substring(line, 16, 4) AS year, "
    "CAST(substring(line, 46, 5) AS INTEGER) AS temperature, substring(line, 51, 1) AS quality "
    "FROM weather_lines WHERE length(line) >= 51 AND regexp_full_match(substring(line, 46, 5), '[+-]?[0-9]+')"
)
_VALID = "(temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9'))"
WEATHER_READINGS_PARSE_SQL = (
    f"SELECT record_id, station, year, temperature, quality, {_VALID} AS valid FROM ({_READINGS})"
)
MAX_TEMPERATURE_BY_YEAR_SQL = (
    f"SELECT year, max(temperature) AS max_temperature FROM ({_READINGS}) WHERE {_VALID} GROUP BY year"
)
TEMPERATURE_MEDIAN_STDDEV_BY_YEAR_SQL = (
    f"SELECT year, median(temperature) AS median, stddev_pop(temperature) AS stddev "
    f"FROM ({_READINGS}) WHERE {_VALID} GROUP BY year"
)
_DATED = (
    "SELECT substring(line, 5, 6) AS station, substring(line, 16, 8) AS date, "
    "TRY_CAST(substring(line, 46, 5) AS INTEGER) AS temperature FROM weather_lines WHERE length(line) >= 51 "
    "AND regexp_full_match(substring(line, 46, 5), '[+-]?[0-9]+') AND substring(line, 46, 5) <> '+9999' "
    "AND substring(line, 51, 1) IN ('0', '1', '4', '5', '9')"
)
DAILY_STATION_EXTREMES_SQL = (
    f"SELECT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS day, min(temperature) AS lowest, "
    f"max(temperature) AS highest FROM ({_DATED}) WHERE regexp_full_match(date, '[0-9]{{8}}') "
    f"AND date >= '00010101' AND try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY 1, 2"
)
MONTHLY_TEMPERATURE_DEPARTURES_SQL = (
    f"WITH readings AS (SELECT station, date[1:4] AS year, CAST(date[5:6] AS INTEGER) AS month, temperature "
    f"FROM ({_DATED}) WHERE regexp_matches(date, '^[0-9]{{4}}(0[1-9]|1[0-2])')), "
    f"normals AS (SELECT station, month, avg(temperature) AS normal FROM readings GROUP BY 1, 2) "
    f"SELECT station, year, month, avg(temperature) AS mean, any_value(normal) AS normal, "
    f"avg(temperature) - any_value(normal) AS departure FROM readings JOIN normals USING (station, month) GROUP BY 1, 2, 3"
)
STATION_TEMPERATURE_TREND_SQL = (
    f"WITH months AS (SELECT station, CAST(year AS INTEGER) AS year, departure FROM ({MONTHLY_TEMPERATURE_DEPARTURES_SQL})), "
    f"centred AS (SELECT *, year - avg(year) OVER (PARTITION BY station) AS x FROM months), "
    f"lines AS (SELECT station, count(*) AS months, min(year) AS first_year, max(year) AS last_year, "
    f"CASE WHEN min(year) < max(year) THEN sum(x * departure) / sum(x * x) END AS slope FROM centred GROUP BY station) "
    f"SELECT station, months, first_year, last_year, CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS trend FROM lines"
)
