"""Ingestion operators: turn raw line tables into typed rows.

Each operator keeps the input columns, adds the typed fields and a
``problem`` column that is null for usable rows and names the reason for
the others. Jobs split on ``problem`` to route rows to a quarantine, so one
scan of the raw text feeds both the typed table and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.records import (
    ACCEPTED_QUALITY,
    ACCESS_FIELDS,
    MISSING_TEMPERATURE,
    add_access_log_fields,
    add_bracket_hour,
    add_request,
    add_timed_value_fields,
)
from batchlens.functions.text import (
    INTEGER_PATTERN,
    field,
    first_field,
    parse_int32,
    split_fields,
    strip_control,
    tokens,
)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, for conditions on computed
    columns such as a parse result.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, and the optimizer then copies the whole computation
    into the filter, so every row pays for the parse twice or more. Emitting
    each kept row through a generator stops that: the filter and everything
    after it read the values computed once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    # A null array generates no row.
    return df.select(F.inline(F.when(condition, F.array(row))))


def usable(parsed: DataFrame, problem: str = "problem") -> DataFrame:
    """The rows of an ingestion result that have no problem."""
    return keep_where(parsed, F.col(problem).isNull())


def explode_tokens(df: DataFrame, text: str = "line", word: str = "word",
                   position: str | None = None) -> DataFrame:
    """One row per whitespace-delimited token; null and blank lines give none.

    With ``position`` set, adds the 1-based index of the token in its line.
    """
    rest = [F.col(c) for c in df.columns if c != text]
    if position is None:
        return df.select(*rest, F.explode(tokens(F.col(text))).alias(word))
    return df.select(*rest, F.posexplode(tokens(F.col(text))).alias("_pos", word)).select(
        *[c for c in df.columns if c != text], (F.col("_pos") + 1).alias(position), word
    )


def with_requests(df: DataFrame, line: str = "line", protocol: str = "HTTP/1.0",
                  request: str = "request") -> DataFrame:
    """Add the ``'METHOD url'`` request of each access-log line and keep only
    the rows that yield one."""
    out = add_request(df, line, protocol, request)
    return keep_where(out, F.col(request).isNotNull())


def with_request_hour(df: DataFrame, line: str = "line", hour: str = "hour") -> DataFrame:
    """Add the hour written in the line's first bracketed time stamp."""
    return add_bracket_hour(df, line, hour)


def ingest_access_log(df: DataFrame, line: str = "line") -> DataFrame:
    """Typed access-log fields plus ``problem`` (null for well-formed lines).

    Adds client, event_time (instant, zone applied), hour (as written),
    method, url, protocol (null if absent), status, bytes (null for '-')
    and seconds.
    """
    parsed = add_access_log_fields(df, line)
    problem = F.when(F.col(line).isNull(), F.lit("null line")).when(
        ~F.col("_ok"), F.lit("not a well-formed access-log line")
    )
    return parsed.select(*df.columns, *ACCESS_FIELDS, problem.alias("problem"))


def one_row_per_id(df: DataFrame, key: str) -> DataFrame:
    """Keep one row of each group of rows that share ``key``, for tables whose
    rows sharing a key are copies, equal in every column.

    Under that promise a whole-row ``distinct`` gives the same rows. It plans
    as a hash aggregate with a map-side partial step, where keeping the first
    row per key would sort both sides of the shuffle. ``key`` documents the
    identity the copies share.
    """
    return df.distinct()


def slice_fixed_width(df: DataFrame, line: str, layout: dict[str, tuple[int, int]],
                      integers: tuple[str, ...] = ()) -> DataFrame:
    """Cut fixed-width records into columns plus ``problem``.

    ``layout`` maps column names to zero-based, end-exclusive character
    ranges. A line shorter than the largest end is unusable, as is one whose
    ``integers`` slices are not an optional sign and ASCII digits; those
    slices come out as INT. Characters past the layout are ignored.
    """
    width = max(end for _, end in layout.values())
    text = F.col(line)
    cols = {name: F.substring(text, start + 1, end - start) for name, (start, end) in layout.items()}
    problem = F.when(text.isNull(), F.lit("null line")).when(
        F.length(text) < width, F.lit(f"shorter than {width} characters"))
    for name in integers:
        problem = problem.when(~cols[name].rlike(INTEGER_PATTERN), F.lit(f"{name} is not an integer"))
    checked = df.select(*df.columns, *[c.alias(f"_{n}") for n, c in cols.items()], problem.alias("problem"))
    ok = F.col("problem").isNull()
    return checked.select(
        *df.columns,
        *[F.when(ok, F.col(f"_{n}").try_cast("int") if n in integers else F.col(f"_{n}")).alias(n)
          for n in layout],
        "problem",
    )


def valid_reading(value: Column, quality: Column, missing: int = MISSING_TEMPERATURE,
                  codes: tuple[str, ...] = ACCEPTED_QUALITY) -> Column:
    """True for a reading that is not the ``missing`` sentinel and carries an
    accepted quality code (the negative sentinel stays valid)."""
    return (value != missing) & quality.isin(*codes)


# Zero-based, end-exclusive slices of a weather record.
WEATHER_LAYOUT = {"station": (4, 10), "year": (15, 19), "temperature": (45, 50), "quality": (50, 51)}


def ingest_weather(df: DataFrame, line: str = "line") -> DataFrame:
    """Fixed-width weather fields plus ``problem`` (null when parsable):
    station, year, temperature (tenths of a degree, not rescaled), quality
    and valid."""
    sliced = slice_fixed_width(df, line, WEATHER_LAYOUT, integers=("temperature",))
    return sliced.select(
        *df.columns,
        *WEATHER_LAYOUT,
        F.when(F.col("problem").isNull(), valid_reading(F.col("temperature"), F.col("quality"))).alias("valid"),
        "problem",
    )


def ingest_timed_values(df: DataFrame, line: str = "line") -> DataFrame:
    """``time<TAB>integer`` lines into event_time (no zone), hour and value,
    plus ``problem`` (null for valid lines)."""
    parsed = add_timed_value_fields(df, line)
    problem = F.when(F.col(line).isNull(), F.lit("null line")).when(
        ~F.col("_ok"), F.lit("not a time<TAB>integer line")
    )
    return parsed.select(*df.columns, "event_time", "hour", "value", problem.alias("problem"))


def is_blank(c: Column) -> Column:
    """True for lines that are empty after stripping control characters."""
    return strip_control(c) == ""


def ingest_delimited(df: DataFrame, line: str, sep: str, n_fields: int, names: dict[int, str],
                     integers: tuple[int, ...] = (), strip: bool = False) -> DataFrame:
    """Delimited lines into named fields, plus ``problem``.

    The line (stripped of control characters and spaces when ``strip``) is
    split on ``sep`` with trailing empty fields dropped, and must keep exactly
    ``n_fields`` fields. ``names`` maps zero-based positions to output column
    names; positions listed in ``integers`` must be unpadded 32-bit integers
    and come out as INT. There is no quoting. ``problem`` is ``field count``
    or ``bad integer in field i`` for unusable lines, null otherwise.
    """
    text = strip_control(F.col(line)) if strip else F.col(line)
    split = df.select(*df.columns, split_fields(text, sep).alias("_fields"))
    typed = {i: parse_int32(field(F.col("_fields"), i)) if i in integers else field(F.col("_fields"), i)
             for i in names}
    problem = F.when(F.col(line).isNull(), F.lit("null line")).when(
        F.size("_fields") != n_fields, F.lit("field count"))
    for i in integers:
        problem = problem.when(typed[i].isNull(), F.lit(f"bad integer in field {i}"))
    checked = split.select(*df.columns, "_fields", problem.alias("problem"))
    return checked.select(
        *df.columns,
        *[F.when(F.col("problem").isNull(), typed[i]).alias(name) for i, name in names.items()],
        "problem",
    )


def project_field(df: DataFrame, line: str, index: int, out: str, sep: str = "\t") -> DataFrame:
    """Add the zero-based ``index`` field of ragged delimited lines, as
    written; null when the line has fewer fields once trailing empty fields
    are dropped. No line is dropped."""
    return df.withColumn(out, field(split_fields(F.col(line), sep), index))


def fail_on_problems(parsed: DataFrame, problem: str = "problem", reasons: tuple[str, ...] = ()) -> DataFrame:
    """Stop the job at the first unusable row instead of quarantining it:
    the fail-fast behaviour of classic line jobs. If ``reasons`` are given,
    only rows with such a problem stop the job.

    The check decides which rows are emitted, so it runs even when later steps
    prune the ``problem`` column away.
    """
    fine = F.col(problem).isNull()
    if reasons:
        fine = fine | ~F.col(problem).isin(*reasons)
    check = F.assert_true(fine, F.lit("input line rejected by the parser"))
    return keep_where(parsed, check.isNull())


def ingest_grades(df: DataFrame, line: str = "line", subject_file: str = "subject_file") -> DataFrame:
    """``student<TAB>score`` lines into subject, student and score.

    Lines blank after stripping are dropped silently. The subject is the last
    '/'-separated segment of the file name. A usable line has exactly two tab
    fields once trailing empty fields are dropped, and an unpadded 32-bit
    score. ``problem`` says ``field count`` or ``bad score`` for the rest.
    """
    fields = split_fields(F.col(line), "\t")
    score = parse_int32(field(fields, 1))
    problem = F.when(F.size(fields) != 2, F.lit("field count")).when(
        score.isNull(), F.lit("bad score")
    )
    return df.where(~is_blank(F.col(line))).select(
        *df.columns,
        F.substring_index(F.col(subject_file), "/", -1).alias("subject"),
        field(fields, 0).alias("student"),
        F.when(problem.isNull(), score).alias("score"),
        problem.alias("problem"),
    )


def ingest_payments(df: DataFrame, line: str = "line") -> DataFrame:
    """``seq,account,payment,code`` lines into their payment amount.

    The line is stripped of control characters and spaces, split on commas
    with trailing empty fields dropped, and must keep exactly four fields
    whose third, untrimmed, is an unpadded 32-bit integer. ``problem`` says
    ``field count`` or ``bad payment`` for the rest.
    """
    fields = split_fields(strip_control(F.col(line)), ",")
    payment = parse_int32(field(fields, 2))
    problem = F.when(F.col(line).isNull(), F.lit("null line")).when(
        F.size(fields) != 4, F.lit("field count")
    ).when(payment.isNull(), F.lit("bad payment"))
    return df.select(*df.columns, F.when(problem.isNull(), payment).alias("payment"), problem.alias("problem"))


def ingest_integers(df: DataFrame, line: str = "line", value: str = "value") -> DataFrame:
    """One-integer-per-line text into ``value``.

    Lines blank after stripping are dropped silently; the rest must be an
    optional sign and ASCII digits within 32 bits (leading zeros allowed).
    ``problem`` is ``not a 32-bit integer`` for invalid lines.
    """
    s = strip_control(F.col(line))
    parsed = parse_int32(s)
    return df.where(F.col(line).isNotNull() & (s != "")).select(
        *df.columns,
        parsed.alias(value),
        F.when(parsed.isNull(), F.lit("not a 32-bit integer")).alias("problem"),
    )


def project_user_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``user_id`` (text before the first tab, never null) and ``state``
    (the second tab field as written; null when the line has fewer than two
    fields once trailing empty fields are dropped). No line is dropped."""
    return df.select(
        *df.columns,
        first_field(F.col(line), "\t").alias("user_id"),
        field(split_fields(F.col(line), "\t"), 1).alias("state"),
    )


# Category names of the state tally.
NULL_OR_EMPTY = "Null or Empty"
UNKNOWN = "Unknown"


def state_category(state: Column, known: tuple[str, ...] = ("AL", "AK")) -> Column:
    """Tally category of a state field: a known code matched exactly, else
    ``Unknown``, or ``Null or Empty`` when the field is missing or empty."""
    return (
        F.when(state.isNull() | (state == ""), F.lit(NULL_OR_EMPTY))
        .when(state.isin(*known), state)
        .otherwise(F.lit(UNKNOWN))
    )
