"""How visitors use the site, from ``access_lines``: where visits begin and
end, pages that suddenly draw more traffic, and clients that send bursts.

A line counts once however often it was shipped, and only if it parses. A
page is a URL without its query string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.operators.sessions import busiest_stretch, sessions_by_value
from batchlens.plans.access_log import ACCESS_LOG_PARSE_SQL, page_of, utc_day, valid_fields
from batchlens.session import materialize


def landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, visits, entries, exits, bounces, bounce_rate): the visits that
    touch a page, begin there, end there, or consist of that one request. A
    visit ends when a client is silent for more than 30 minutes."""
    lines = valid_fields(spark, tables_dir, "client", "event_time", "url").withColumn("page", page_of())
    pages = sessions_by_value(lines, "client", "event_time", "line_id", "page", gap_seconds=30 * 60)
    return pages.select("page", F.col("sessions").alias("visits"), "entries", "exits", "bounces",
                        F.try_divide("bounces", "entries").alias("bounce_rate"))


def trending_pages(spark: SparkSession, tables_dir: str, days_before: int = 7) -> DataFrame:
    """(page, day, hits, usual, growth): a page's hits on each UTC day, its
    mean per day over the week before, and the ratio of the two.

    ``usual`` is null while the week before isn't covered by the log, and
    ``growth`` also after a week without a hit. The window sees one row per
    page and day."""
    lines = valid_fields(spark, tables_dir, "event_time", "url")
    hits = materialize(lines.groupBy(page_of().alias("page"), utc_day(F.col("event_time")).alias("day")).agg(
        F.count("*").alias("hits")), "page-days")
    covered_from = F.date_add(F.lit(hits.agg(F.min("day")).first()[0]).cast("date"), days_before)
    before = Window.partitionBy("page").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    usual = F.coalesce(F.sum("hits").over(before), F.lit(0)) / F.lit(days_before)
    return hits.withColumn("usual", F.when(F.col("day") >= covered_from, usual)).withColumn(
        "growth", F.try_divide("hits", "usual"))


def client_peak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client, hits, peak, peak_start): the most requests that each client
    sent within 60 seconds, and when these began."""
    lines = valid_fields(spark, tables_dir, "client", "event_time")
    return busiest_stretch(lines, "client", "event_time", seconds=60)


# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_LINES = f"SELECT *, string_split(url, '?')[1] AS page FROM ({ACCESS_LOG_PARSE_SQL})"
LANDING_PAGES_SQL = (
    f"WITH marked AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens "
    f"FROM ({_LINES}) WINDOW w AS (PARTITION BY client ORDER BY event_time, line_id)), "
    f"numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY client ORDER BY event_time, line_id "
    f"ROWS UNBOUNDED PRECEDING) AS visit FROM marked), "
    f"placed AS (SELECT client, visit, page, row_number() OVER (PARTITION BY client, visit ORDER BY event_time, line_id) AS n, "
    f"count(*) OVER (PARTITION BY client, visit) AS size FROM numbered) "
    f"SELECT page, count(DISTINCT (client, visit)) AS visits, count(*) FILTER (n = 1) AS entries, "
    f"count(*) FILTER (n = size) AS exits, count(*) FILTER (size = 1) AS bounces, "
    f"CASE WHEN count(*) FILTER (n = 1) > 0 THEN count(*) FILTER (size = 1) / count(*) FILTER (n = 1) END AS bounce_rate "
    f"FROM placed GROUP BY page"
)
TRENDING_PAGES_SQL = (
    f"WITH days AS (SELECT page, CAST(event_time AS DATE) AS day, count(*) AS hits FROM ({_LINES}) GROUP BY 1, 2), "
    f"weeks AS (SELECT a.page, a.day, any_value(a.hits) AS hits, coalesce(sum(b.hits), 0) / 7 AS mean FROM days a "
    f"LEFT JOIN days b ON a.page = b.page AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY 1, 2), "
    f"known AS (SELECT *, CASE WHEN day >= (SELECT min(day) FROM days) + 7 THEN mean END AS usual FROM weeks) "
    f"SELECT page, day, hits, usual, CASE WHEN usual > 0 THEN hits / usual END AS growth FROM known"
)
CLIENT_PEAK_RATE_SQL = (
    f"WITH lines AS ({ACCESS_LOG_PARSE_SQL}), rates AS (SELECT client, event_time, count(*) OVER (PARTITION BY client "
    f"ORDER BY event_time RANGE BETWEEN CURRENT ROW AND INTERVAL 59999999 MICROSECOND FOLLOWING) AS n FROM lines) "
    f"SELECT client, count(*) AS hits, max(n) AS peak, arg_min(event_time, (-n, event_time)) AS peak_start "
    f"FROM rates GROUP BY client"
)
