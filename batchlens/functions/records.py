"""Readers of structured records in text lines: access-log lines and timed
values, plus the constants of fixed-width weather records.

All of them are built-in expressions (regular expressions, substrings,
``try_`` casts), so parsing stays in the JVM and inside whole-stage codegen.
The multi-step readers are staged projections over a DataFrame, so that an
intermediate used several times (the stripped line, its split parts) is
computed once per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import INTEGER_PATTERN, parse_int32, split_fields, strip_control

# English month abbreviations as they appear in access-log time stamps.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# A whole access-log line after stripping: client, identity and user dashes,
# [dd/Mon/yyyy:HH:mm:ss zone], "METHOD url[ PROTOCOL]", status, bytes, seconds.
ACCESS_LINE_PATTERN = (
    r"^([^ ]+) - - \[([0-9]{2}/(?:" + MONTHS + r")/[0-9]{4}:([0-9]{2}):[0-9]{2}:[0-9]{2}"
    r" [+-][0-9]{4})\] \"([A-Za-z]+) ([^ ]+)(?: ([^ ]+))?\" ([0-9]{3}) ([0-9]+|-)"
    r" ([0-9]+(?:\.[0-9]+)?)\z"
)

# The same pattern without capture groups, for validation only; matching
# without recording groups is cheaper.
ACCESS_LINE_SHAPE = re.sub(r"\((?!\?)", "(?:", ACCESS_LINE_PATTERN)

# The first '[' of a line followed by a time stamp and a zone; group 1 is
# HH, which must be an hour of day (00-23).
BRACKET_TIME_PATTERN = (
    r"^[^\[]*\[[0-9]{2}/(?:" + MONTHS + r")/[0-9]{4}:([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
)

# yyyy-M-dTH:m:s.SSS with one- or two-digit month, day, hour, minute, second.
TIMED_VALUE_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"\.([0-9]{3})\z"
)

# Quality codes that mark a weather reading as trustworthy, and the sentinel
# temperature that means "no reading".
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")
MISSING_TEMPERATURE = 9999


def add_request(df: DataFrame, line: str, protocol: str = "HTTP/1.0", out: str = "request") -> DataFrame:
    """Add ``'METHOD url'`` of each access-log line, or null when none is found.

    The line is stripped of control characters and spaces and must keep more
    than 20 characters. The request starts at the first ``GET`` when that
    sits after position 0, otherwise at the first ``POST`` when that does,
    and ends before the first ``protocol`` marker, which must come after the
    start. The result is stripped again. Matching is case-sensitive and works
    on raw positions, so ``POST /WIDGET/7`` yields ``GET/7`` and a trailing
    agent token holding ``GET`` after the marker drops a POST line; both are
    the long-standing behaviour that the request counts are defined by.

    The steps are separate projections so that the stripped line and the
    positions are computed once per row, not once per use.
    """
    cols = [F.col(c) for c in df.columns]
    s = df.select(*cols, strip_control(F.col(line)).alias("_s"))
    pos = s.select(
        *cols, "_s",
        (F.instr("_s", "GET") - 1).alias("_g"),
        (F.instr("_s", "POST") - 1).alias("_p"),
        (F.instr("_s", protocol) - 1).alias("_e"),
    )
    start = pos.select(
        *cols, "_s", "_e",
        F.when(F.col("_g") > 0, F.col("_g")).when(F.col("_p") > 0, F.col("_p")).alias("_b"),
    )
    keep = (F.length("_s") > 20) & F.col("_b").isNotNull() & (F.col("_e") >= F.col("_b"))
    piece = F.substring(F.col("_s"), F.col("_b") + 1, F.col("_e") - F.col("_b"))
    return start.select(*cols, F.when(keep, strip_control(piece)).alias(out))


def add_bracket_hour(df: DataFrame, line: str, out: str = "hour") -> DataFrame:
    """Add the hour of day (0-23) written in the first bracketed time stamp."""
    # No match extracts '', which try_cast turns into null.
    return df.withColumn(out, F.regexp_extract(F.col(line), BRACKET_TIME_PATTERN, 1).try_cast("int"))


ACCESS_FIELDS = ["client", "event_time", "hour", "method", "url", "protocol", "status", "bytes", "seconds"]


def add_access_log_fields(df: DataFrame, line: str) -> DataFrame:
    """Add the typed fields of well-formed access-log lines and ``_ok``.

    ``_ok`` is false when the stripped line does not match the format or its
    time stamp is not a real calendar time; the fields are then null.
    ``event_time`` is the instant with the written zone applied; ``hour`` is
    the hour as written, before any zone conversion; ``bytes`` is null for
    ``-``.

    One regular-expression test validates the whole line; the fields are then
    cut by position from a split on single spaces, which is far cheaper than
    one regular-expression extraction per field. Each intermediate is its
    own projection, so it is computed once per row.
    """
    cols = [F.col(c) for c in df.columns]
    s = df.select(*cols, strip_control(F.col(line)).alias("_s"))
    parts = s.select(*cols, F.col("_s").rlike(ACCESS_LINE_SHAPE).alias("_m"),
                     F.split("_s", " ", -1).alias("_a"))
    sized = parts.select(*cols, "_m", "_a", F.size("_a").alias("_n"))
    p = F.col("_a")
    stamp = F.concat(F.substring(F.get(p, 3), 2, 20), F.lit(" "), F.substring(F.get(p, 4), 1, 5))
    pieces = sized.select(
        *cols, "_m", "_a", "_n",
        F.when(F.col("_m"), F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))).alias("_t"),
        F.get(p, F.col("_n") - 2).alias("_bt"),
    )
    typed = pieces.select(
        *cols, "_m", "_a", "_n", "_t", "_bt",
        F.when(F.col("_bt") != "-", F.col("_bt").try_cast("bigint")).alias("_bytes"),
    )
    ok = F.coalesce(
        F.col("_m") & F.col("_t").isNotNull() & ((F.col("_bt") == "-") | F.col("_bytes").isNotNull()),
        F.lit(False),
    )
    flagged = typed.select(*cols, "_a", "_n", "_t", "_bytes", ok.alias("_ok"))
    with_protocol = F.col("_n") == 11
    unquote = F.lit('"\\z')

    def keep(c):
        return F.when(F.col("_ok"), c)

    return flagged.select(
        *cols,
        keep(F.get(p, 0)).alias("client"),
        keep(F.col("_t")).alias("event_time"),
        keep(F.substring(F.get(p, 3), 14, 2).try_cast("int")).alias("hour"),
        keep(F.substr(F.get(p, 5), F.lit(2))).alias("method"),
        keep(F.when(with_protocol, F.get(p, 6)).otherwise(F.regexp_replace(F.get(p, 6), unquote, F.lit(""))))
        .alias("url"),
        keep(F.when(with_protocol, F.regexp_replace(F.get(p, 7), unquote, F.lit("")))).alias("protocol"),
        keep(F.get(p, F.col("_n") - 3).try_cast("int")).alias("status"),
        keep(F.col("_bytes")).alias("bytes"),
        keep(F.get(p, F.col("_n") - 1).try_cast("double")).alias("seconds"),
        "_ok",
    )


def add_timed_value_fields(df: DataFrame, line: str) -> DataFrame:
    """Add event_time, hour and value of ``time<TAB>integer`` lines and ``_ok``.

    The line is split on tabs with trailing empty fields dropped; at least
    two fields are needed and further fields are ignored. Field one must be
    ``yyyy-M-dTH:m:s.SSS`` naming a real calendar time with hour 0-23 and
    minute and second 0-59; it is read with no time zone. Field two must be
    an unpadded 32-bit integer. Other lines get ``_ok`` false and null
    fields.
    """
    cols = [F.col(c) for c in df.columns]
    f = df.select(*cols, split_fields(F.col(line), "\t").alias("_f"))
    w = f.select(*cols, F.get("_f", 0).alias("_w"), F.get("_f", 1).alias("_v"), F.size("_f").alias("_n"))
    m = w.select(*cols, "_v", "_n", F.when(F.col("_w").rlike(TIMED_VALUE_TIME_PATTERN),
                                             F.split("_w", "[-T:.]", -1)).alias("_p"))

    def part(i: int) -> Column:
        return F.get("_p", i - 1)

    nums = m.select(
        *cols, "_n",
        parse_int32(F.col("_v")).alias("value"),
        part(1).try_cast("int").alias("_y"), part(2).try_cast("int").alias("_mo"),
        part(3).try_cast("int").alias("_d"), part(4).try_cast("int").alias("_hh"),
        part(5).try_cast("int").alias("_mi"), part(6).try_cast("int").alias("_ss"),
        F.concat(part(6), F.lit("."), part(7)).try_cast("decimal(8,6)").alias("_sec"),
    )
    stamped = nums.select(
        *cols, "_n", "value", "_hh", "_mi", "_ss",
        F.try_make_timestamp_ntz("_y", "_mo", "_d", "_hh", "_mi", "_sec").alias("_t"),
    )
    ok = F.coalesce(
        (F.col("_n") >= 2) & F.col("_t").isNotNull() & F.col("value").isNotNull()
        & (F.col("_hh") <= 23) & (F.col("_mi") <= 59) & (F.col("_ss") <= 59),
        F.lit(False),
    )
    flagged = stamped.select(*cols, "_t", "_hh", "value", ok.alias("_ok"))
    return flagged.select(
        *cols,
        F.when(F.col("_ok"), F.col("_t")).alias("event_time"),
        F.when(F.col("_ok"), F.col("_hh")).alias("hour"),
        F.when(F.col("_ok"), F.col("value")).alias("value"),
        "_ok",
    )
