"""Access-log jobs over ``access_lines``: request extraction and counts,
typed parsing with quarantine, and per-hour statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.records import ACCESS_LINE_PATTERN, BRACKET_TIME_PATTERN
from batchlens.operators.aggregates import count_by, median_stddev, percentiles
from batchlens.operators.distinct import distinct_keys
from batchlens.operators.ingest import (
    ingest_access_log,
    keep_where,
    one_row_per_id,
    usable,
    with_request_hour,
    with_requests,
)
from batchlens.operators.ordering import top_k_counts, top_k_distinct
from batchlens.operators.sessions import next_events, sessions
from batchlens.plans import sql
from batchlens.session import materialize, read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import write_kv_text, write_with_quarantine

TABLE = "access_lines"
# The written date of a line's bracketed time stamp, and the day in a landed
# file's name (e.g. node004/access-20261007.log).
LINE_DAY_PATTERN = r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):"
FILE_DAY_PATTERN = r"([0-9]{8})"
PARSED_COLUMNS = ["line_id", "client", "event_time", "method", "url", "protocol", "status", "bytes", "seconds"]


def requests_of(lines: DataFrame, protocol: str = "HTTP/1.0") -> DataFrame:
    """Rows that yield a ``'METHOD url'`` request, with column ``request``.
    Every row counts, whole-row repeats included."""
    return with_requests(lines, "line", protocol)


def request_counts_of(lines: DataFrame, protocol: str = "HTTP/1.0") -> DataFrame:
    """(request, count) over the rows that yield a request."""
    return count_by(requests_of(lines.select("line"), protocol), "request")


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per request, HTTP/1.0 lines only."""
    return request_counts_of(read_table(spark, tables_dir, TABLE))


def request_counts_any_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per request for every HTTP version."""
    return request_counts_of(read_table(spark, tables_dir, TABLE), "HTTP/")


def request_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, request) of every row that yields a request."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "line")
    return requests_of(lines).select("line_id", "request")


def top_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose hit count is among the five largest distinct counts."""
    return top_k_counts(request_counts(spark, tables_dir), "request", "count", 5)


def hourly_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of day as written in the line, all dates merged."""
    lines = read_table(spark, tables_dir, TABLE).select("line")
    with_hour = with_request_hour(requests_of(lines), "line", "hour")
    return count_by(keep_where(with_hour, F.col("hour").isNotNull()), "hour", "requests")


def parsed_lines_of(lines: DataFrame, *fields: str) -> DataFrame:
    """(line_id, *fields) of the well-formed lines, possibly repeated per
    line_id. Only the named fields of ``ingest_access_log`` are built."""
    parsed = ingest_access_log(lines.select("line_id", "line")).select("line_id", *fields, "problem")
    return usable(parsed).drop("problem")


def access_log_parse_of(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed distinct line_id."""
    return one_row_per_id(parsed_lines_of(lines, *PARSED_COLUMNS[1:]), "line_id")


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed access-log rows, one per valid distinct landed line."""
    return access_log_parse_of(read_table(spark, tables_dir, TABLE))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86_400)).cast("int"))


def valid_fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """(line_id, *fields), one row per valid distinct landed line.

    Catalyst cannot prune columns through a ``distinct``, so a report that
    needs two fields projects them before the per-id deduplication: only
    those columns are shuffled, not the whole parsed line.
    """
    return one_row_per_id(parsed_lines_of(read_table(spark, tables_dir, TABLE), *fields), "line_id")


def response_bytes_median_stddev_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and population deviation of response bytes per hour of
    day (as written), over valid distinct lines with a byte count."""
    parsed = parsed_lines_of(read_table(spark, tables_dir, TABLE), "hour", "bytes")
    sized = one_row_per_id(parsed.where(F.col("bytes").isNotNull()), "line_id")
    return median_stddev(sized, "hour", "bytes")


def distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct client address of well-formed lines.

    Repeated copies of a line carry the same client, so no per-id
    deduplication (and its shuffle) is needed before the distinct.
    """
    return distinct_keys(parsed_lines_of(read_table(spark, tables_dir, TABLE), "client"), "client")


def top_response_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest distinct response sizes; copies of a line cannot
    change a set of distinct values, so they are not removed first."""
    parsed = parsed_lines_of(read_table(spark, tables_dir, TABLE), "bytes")
    return top_k_distinct(parsed, "bytes", 5)


def request_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per request and event day, the daily form of ``request_counts``:
    the same rows count, and the day is the date written in the line's
    bracketed time stamp (rows without a readable date are left out)."""
    lines = read_table(spark, tables_dir, TABLE).select("line")
    dated = requests_of(lines).select(
        "request", F.try_to_date(F.regexp_extract("line", LINE_DAY_PATTERN, 1), "dd/MMM/yyyy").alias("day")
    )
    kept = keep_where(dated, F.col("day").isNotNull())
    return kept.groupBy("request", "day").agg(F.count(F.lit(1)).alias("count"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per client over valid distinct lines: a new visit starts after
    more than 30 minutes without a hit. One row per visit: client, session
    (1-based per client), start, end and hits."""
    visits = valid_fields(spark, tables_dir, "client", "event_time")
    return sessions(visits, "client", "event_time", gap_seconds=30 * 60)


def visit_length_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and population deviation of visit length in seconds
    (last hit minus first hit) per UTC day on which the visit starts, over
    the visits of ``client_sessions``. A one-hit visit has length 0.

    Visits are already one row each; the lengths then go through the
    (day, length, count) histogram, so a busy day is spread by length
    before its final step.
    """
    visits = client_sessions(spark, tables_dir)
    length = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000)
    day = utc_day(F.col("start"))
    return median_stddev(visits.select(day.alias("day"), length.alias("seconds")), "day", "seconds")


def error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day (as written), over valid distinct lines: ``hits``,
    ``errors`` (status 400 or above) and ``error_share``, errors over hits.

    Only (line_id, hour, status) reach the per-id deduplication, and the
    per-hour counts are partial aggregates, so a busy hour costs one row per
    task before the final step.
    """
    lines = valid_fields(spark, tables_dir, "hour", "status")
    counts = lines.groupBy("hour").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status") >= 400).alias("errors")
    )
    return counts.withColumn("error_share", F.col("errors") / F.col("hits"))


def daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct clients per UTC day of event time, over valid lines.

    An exact distinct count in two aggregates: (day, client) pairs first,
    which collapses a hot client's lines map-side, then a count per day.
    Copies of a line carry the same pair, so no per-id deduplication is
    needed.
    """
    return client_days(spark, tables_dir).groupBy("day").agg(F.count(F.lit(1)).alias("clients"))


def client_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, client): the UTC days on which each client has a valid line."""
    parsed = parsed_lines_of(read_table(spark, tables_dir, TABLE), "client", "event_time")
    return parsed.select(utc_day(F.col("event_time")).alias("day"), "client").distinct()


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients come back. Per first day of clients and number of days
    since: the clients active on that day, and their share of all clients
    with that first day. The windows see a row per client and day, and per
    first day and distance."""
    first = F.min("day").over(Window.partitionBy("client"))
    visits = client_days(spark, tables_dir).select(first.alias("first_day"), "day")
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_since")).agg(
        F.count(F.lit(1)).alias("clients"))
    all_clients = F.max(F.when(F.col("days_since") == 0, F.col("clients"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("clients") / all_clients)


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose hit count over valid distinct lines is among the five
    largest distinct counts; equal counts share a rank."""
    hits = valid_fields(spark, tables_dir, "client")
    return top_k_counts(count_by(hits, "client", "count"), "client", "count", 5)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per HTTP status over valid distinct lines."""
    return count_by(valid_fields(spark, tables_dir, "status"), "status", "count")


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed log file: its valid distinct lines and how many of them
    carry an event date (as written) before the file's own day."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "log_file", "line")
    parsed = usable(ingest_access_log(lines))
    written_day = F.try_to_date(F.regexp_extract("line", LINE_DAY_PATTERN, 1), "dd/MMM/yyyy")
    file_day = F.try_to_date(F.regexp_extract("log_file", FILE_DAY_PATTERN, 1), "yyyyMMdd")
    days = parsed.select("line_id", "log_file", written_day.alias("day"), file_day.alias("file_day")).distinct()
    return days.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("day") < F.col("file_day")).alias("late_lines"),
    )


def run_request_counts(spark: SparkSession, input_path: str, output_path: str,
                       protocol: str = "HTTP/1.0", mode: str = "errorifexists") -> None:
    """Count requests in the log folder and write ``request<TAB>count``
    text sorted by request. Pass ``mode="overwrite"`` to replace an existing output folder."""
    counts = request_counts_of(read_lines(spark, input_path), protocol)
    write_kv_text(counts, output_path, ["request", "count"], order_by=["request"], mode=mode)


def run_access_log_ingest(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """Parse landed lines into a typed table, one row per distinct line_id,
    and quarantine the rest with line_id, log_file and line, in one pass.

    Writes ``outcome=ok`` (the typed table) and ``outcome=quarantine``
    partitions below ``output_path``.
    """
    unique = one_row_per_id(lines.select("line_id", "log_file", "line"), "line_id")
    parsed = ingest_access_log(unique).drop("hour")
    write_with_quarantine(parsed, output_path, typed=PARSED_COLUMNS, raw=["line_id", "log_file", "line"], mode=mode)


def page_of(url: str = "url") -> Column:
    """The page of a URL: what stands before the first ``?``."""
    return F.substring_index(url, "?", 1)


def response_time_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, hits, median, p95, p99): exact response times in seconds."""
    lines = valid_fields(spark, tables_dir, "url", "seconds").withColumn("page", page_of())
    return percentiles(lines, "page", "seconds", p95=95, p99=99)


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(from_page, to_page, moves, clients, share): which page a client asks
    for next within 30 minutes, and its share of all moves from the page."""
    lines = valid_fields(spark, tables_dir, "client", "event_time", "url").withColumn("page", page_of())
    moves = next_events(lines, "client", "event_time", "line_id", "page")
    by_client = moves.groupBy("page", "next_page", "client").agg(F.count("*").alias("n"))
    pairs = materialize(by_client.groupBy("page", "next_page").agg(
        F.sum("n").alias("moves"), F.count("*").alias("clients")), "page-pairs")
    leaving = pairs.groupBy("page").agg(F.sum("moves").alias("total"))
    return pairs.join(leaving, "page").select(
        F.col("page").alias("from_page"), F.col("next_page").alias("to_page"), "moves", "clients",
        (F.col("moves") / F.col("total")).alias("share"))


# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
def _requests_sql(marker: str = "HTTP/1.0") -> str:
    return (
        f"SELECT line_id, line, {sql.request('s', marker)} AS request "
        f"FROM (SELECT line_id, line, {sql.strip('line')} AS s FROM access_lines WHERE line IS NOT NULL)"
    )


def _counts_sql(marker: str = "HTTP/1.0") -> str:
    return (
        f"SELECT request, CAST(count(*) AS BIGINT) AS count FROM ({_requests_sql(marker)}) "
        f"WHERE request IS NOT NULL GROUP BY request"
    )


_PATTERN = ACCESS_LINE_PATTERN
_PARSED = (
    f"SELECT line_id, regexp_extract(s, '{_PATTERN}', 1) AS client, "
    f"timezone('UTC', try_strptime(regexp_extract(s, '{_PATTERN}', 2), '%d/%b/%Y:%H:%M:%S %z')) AS event_time, "
    f"CAST(regexp_extract(s, '{_PATTERN}', 3) AS INTEGER) AS hour, "
    f"regexp_extract(s, '{_PATTERN}', 4) AS method, regexp_extract(s, '{_PATTERN}', 5) AS url, "
    f"nullif(regexp_extract(s, '{_PATTERN}', 6), '') AS protocol, "
    f"CAST(regexp_extract(s, '{_PATTERN}', 7) AS INTEGER) AS status, "
    f"TRY_CAST(nullif(regexp_extract(s, '{_PATTERN}', 8), '-') AS BIGINT) AS bytes, "
    f"regexp_extract(s, '{_PATTERN}', 8) AS bytes_text, "
    f"CAST(regexp_extract(s, '{_PATTERN}', 9) AS DOUBLE) AS seconds "
    f"FROM (SELECT line_id, {sql.strip('line')} AS s FROM access_lines) "
    f"WHERE regexp_matches(s, '{_PATTERN}')"
)
_VALID = (
    f"SELECT DISTINCT line_id, client, event_time, hour, method, url, protocol, status, bytes, seconds "
    f"FROM ({_PARSED}) WHERE event_time IS NOT NULL AND (bytes_text = '-' OR bytes IS NOT NULL)"
)
REQUEST_COUNTS_SQL = _counts_sql()
REQUEST_COUNTS_ANY_PROTOCOL_SQL = _counts_sql("HTTP/")
REQUEST_EXTRACT_SQL = f"SELECT line_id, request FROM ({_requests_sql()}) WHERE request IS NOT NULL"
TOP_REQUESTS_SQL = sql.top_k_counts(REQUEST_COUNTS_SQL, "request")
HOURLY_REQUEST_VOLUME_SQL = (
    f"SELECT hour, CAST(count(*) AS BIGINT) AS requests FROM ("
    f"SELECT CAST(nullif(regexp_extract(line, '{BRACKET_TIME_PATTERN}', 1), '') AS INTEGER) AS hour "
    f"FROM ({_requests_sql()}) WHERE request IS NOT NULL) WHERE hour <= 23 GROUP BY hour"
)
ACCESS_LOG_PARSE_SQL = (
    f"SELECT line_id, client, event_time, method, url, protocol, status, bytes, seconds FROM ({_VALID})"
)
RESPONSE_BYTES_MEDIAN_STDDEV_BY_HOUR_SQL = (
    f"SELECT hour, median(bytes) AS median, stddev_pop(bytes) AS stddev FROM ({_VALID}) "
    f"WHERE bytes IS NOT NULL GROUP BY hour"
)
DISTINCT_CLIENTS_SQL = f"SELECT DISTINCT client FROM ({_VALID})"
TOP_RESPONSE_SIZES_SQL = sql.top_k(_VALID, "bytes")
TOP_CLIENTS_SQL = sql.top_k_counts(
    f"SELECT client, CAST(count(*) AS BIGINT) AS count FROM ({_VALID}) GROUP BY client", "client"
)
STATUS_COUNTS_SQL = f"SELECT status, CAST(count(*) AS BIGINT) AS count FROM ({_VALID}) GROUP BY status"
LATE_LINES_BY_FILE_SQL = (
    f"SELECT log_file, CAST(count(*) AS BIGINT) AS lines, "
    f"CAST(count(*) FILTER (WHERE day < file_day) AS BIGINT) AS late_lines FROM ("
    f"SELECT DISTINCT a.line_id, a.log_file, "
    f"CAST(try_strptime(regexp_extract(a.line, '{LINE_DAY_PATTERN}', 1), '%d/%b/%Y') AS DATE) AS day, "
    f"CAST(try_strptime(regexp_extract(a.log_file, '{FILE_DAY_PATTERN}', 1), '%Y%m%d') AS DATE) AS file_day "
    f"FROM access_lines a JOIN ({_VALID}) v USING (line_id)) GROUP BY log_file"
)
REQUEST_COUNTS_BY_DAY_SQL = (
    f"SELECT request, day, CAST(count(*) AS BIGINT) AS count FROM ("
    f"SELECT request, CAST(try_strptime(regexp_extract(line, '{LINE_DAY_PATTERN}', 1), '%d/%b/%Y') AS DATE) AS day "
    f"FROM ({_requests_sql()}) WHERE request IS NOT NULL) WHERE day IS NOT NULL GROUP BY request, day"
)
CLIENT_SESSIONS_SQL = (
    f"SELECT client, CAST(session AS BIGINT) AS session, min(event_time) AS start, max(event_time) AS \"end\", "
    f"CAST(count(*) AS BIGINT) AS hits FROM (SELECT client, event_time, sum(opens) OVER (PARTITION BY client "
    f"ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM ("
    f"SELECT client, event_time, CASE WHEN lag(event_time) OVER w IS NULL "
    f"OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens "
    f"FROM ({_VALID}) WINDOW w AS (PARTITION BY client ORDER BY event_time))) GROUP BY client, session"
)
ERROR_RATE_BY_HOUR_SQL = (
    f"SELECT hour, CAST(count(*) AS BIGINT) AS hits, CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) "
    f"AS errors, (count(*) FILTER (WHERE status >= 400)) / count(*) AS error_share FROM ("
    f"SELECT DISTINCT line_id, hour, status FROM ({_VALID})) GROUP BY hour"
)
DAILY_DISTINCT_CLIENTS_SQL = (
    f"SELECT CAST(event_time AS DATE) AS day, CAST(count(DISTINCT client) AS BIGINT) AS clients "
    f"FROM ({_VALID}) GROUP BY day"
)
CLIENT_RETENTION_SQL = (
    f"WITH visits AS (SELECT DISTINCT client, CAST(event_time AS DATE) AS day FROM ({_VALID})), "
    f"firsts AS (SELECT client, min(day) AS first_day FROM visits GROUP BY client), "
    f"sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day) "
    f"SELECT first_day, CAST(day - first_day AS INTEGER) AS days_since, CAST(count(*) AS BIGINT) AS clients, "
    f"count(*) / any_value(n) AS share FROM visits JOIN firsts USING (client) JOIN sizes USING (first_day) "
    f"GROUP BY first_day, days_since"
)
VISIT_LENGTH_BY_DAY_SQL = (
    f"SELECT day, median(seconds) AS median, stddev_pop(seconds) AS stddev FROM ("
    f"SELECT CAST(start AS DATE) AS day, (epoch_us(\"end\") - epoch_us(start)) / 1000000 AS seconds "
    f"FROM ({CLIENT_SESSIONS_SQL})) GROUP BY day"
)
RESPONSE_TIME_BY_PAGE_SQL = (
    f"SELECT page, CAST(count(*) AS BIGINT) AS hits, median(seconds) AS median, "
    f"list_sort(list(seconds))[(95 * count(*) + 99) // 100] AS p95, "
    f"list_sort(list(seconds))[(99 * count(*) + 99) // 100] AS p99 "
    f"FROM (SELECT string_split(url, '?')[1] AS page, seconds FROM ({_VALID})) GROUP BY page"
)
PAGE_TRANSITIONS_SQL = (
    f"WITH moves AS (SELECT client, page AS from_page, lead(page) OVER w AS to_page, "
    f"lead(event_time) OVER w - event_time AS wait FROM (SELECT *, string_split(url, '?')[1] AS page FROM ({_VALID})) "
    f"WINDOW w AS (PARTITION BY client ORDER BY event_time, line_id)) "
    f"SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS moves, CAST(count(DISTINCT client) AS BIGINT) AS clients, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share "
    f"FROM moves WHERE wait <= INTERVAL 30 MINUTE GROUP BY from_page, to_page"
)
SERVER_TRAFFIC_SQL = (
    f"SELECT server, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, CAST(count(*) AS BIGINT) AS hits, "
    f"CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes "
    f"FROM ({_VALID}) JOIN (SELECT DISTINCT line_id, string_split(log_file, '/')[1] AS server FROM access_lines) "
    f"USING (line_id) GROUP BY server, window_start"
)
