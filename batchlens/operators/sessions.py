"""Sessions: runs of events per key separated by gaps longer than a limit.

A window over all events of a key would put a key that holds a third of the
rows into one task. Instead, time is cut into buckets exactly one gap wide.
Two events of one bucket are less than a gap apart, so a bucket never splits
a session and can be reduced to its first time, last time and event count
by a partial aggregate, which collapses a hot key map-side. Sessions are then
stitched by a window over those summary rows: a bucket opens a session when
the key's previous non-empty bucket ended more than the gap before it. The
per-key window sees one row per active bucket, bounded by the key's time
span divided by the gap, however many events the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import materialize


def _numbered(buckets: DataFrame, key: str, gap: int) -> DataFrame:
    """Add each bucket's ``session``, 1-based per key. ``buckets`` has the
    key, the bucket ``_b`` and its ``_first`` and ``_last`` time."""
    over_key = Window.partitionBy(key).orderBy("_b")
    opens = F.coalesce((F.col("_first") - F.lag("_last").over(over_key) > gap).cast("int"), F.lit(1))
    return buckets.withColumn("_open", opens).withColumn(
        "session",
        F.sum("_open").over(over_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )


def sessions(df: DataFrame, key: str, time: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: ``key``, ``session`` (1-based per key, in time
    order), ``start``, ``end`` and ``hits``.

    A new session starts at an event more than ``gap_seconds`` after the
    key's previous event; equal times never split. Rows with a null key or
    time belong to no session. ``time`` is an instant (TIMESTAMP); a
    zone-less time is read in the session time zone.
    """
    if gap_seconds < 0:
        raise ValueError("gap_seconds must not be negative")
    gap = gap_seconds * 1_000_000
    width = max(gap, 1)
    micros = F.unix_micros(F.col(time).cast("timestamp"))
    events = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, micros.alias("_t"))

    # Exact floor division in longs, also for times before 1970.
    bucket = F.expr(f"(_t - pmod(_t, {width}L)) div {width}L")
    buckets = events.withColumn("_b", bucket).groupBy(key, "_b").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_hits")
    )
    numbered = _numbered(buckets, key, gap)
    return numbered.groupBy(key, "session").agg(
        F.timestamp_micros(F.min("_first")).alias("start"),
        F.timestamp_micros(F.max("_last")).alias("end"),
        F.sum("_hits").cast("bigint").alias("hits"),
    )


def next_events(df: DataFrame, key: str, time: str, order: str, value: str, gap_seconds: int = 1800) -> DataFrame:
    """(key, value, next_value) for each event that another of the same key
    follows within ``gap_seconds``, that limit included.

    Events stand in order of ``time``, equal times in order of ``order``.
    Rows with a null key or time are left out. As above, time is cut into
    buckets one gap wide. The event that follows lies in the same bucket or
    is the first of the next one, so each bucket also gets the first event of
    the bucket after it, and a key with very many events is dealt to as many
    tasks as it has buckets.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    gap = gap_seconds * 1_000_000
    events = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(F.col(time).cast("timestamp")).alias("_t"),
        F.col(order).alias("_order"), F.col(value).alias("_value"))
    events = materialize(events.withColumn("_b", F.expr(f"(_t - pmod(_t, {gap}L)) div {gap}L")), "events")
    first = F.min(F.struct("_t", "_order", "_value")).alias("_first")
    guests = events.groupBy("_key", "_b").agg(first).select(
        "_key", (F.col("_b") - 1).alias("_b"), "_first.*", F.lit(True).alias("_guest"))
    met = events.withColumn("_guest", F.lit(False)).unionByName(guests)
    row = Window.partitionBy("_key", "_b").orderBy("_t", "_order")
    follower = F.lead(F.struct("_t", "_value")).over(row).alias("_next")
    return met.select("*", follower).where(~F.col("_guest") & (F.col("_next._t") - F.col("_t") <= gap)).select(
        F.col("_key").alias(key), F.col("_value").alias(value), F.col("_next._value").alias(f"next_{value}"))


def sessions_by_value(df: DataFrame, key: str, time: str, order: str, value: str,
                      gap_seconds: int = 1800) -> DataFrame:
    """(value, sessions, entries, exits, bounces): for each value, the
    sessions with an event of it, those whose first or last event has it, and
    those that consist of one event, with this value.

    Sessions are those of ``sessions``; equal times stand in order of
    ``order``. Rows with a null key or time are left out. A session begins
    and ends where a bucket opens or closes it, so one row per key and bucket
    tells both, and no task sees all events of a key. The events themselves
    only learn which session their bucket belongs to.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    gap = gap_seconds * 1_000_000
    event = F.struct("_t", "_order", "_value")
    events = materialize(df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(F.col(time).cast("timestamp")).alias("_t"),
        F.col(order).alias("_order"), F.col(value).alias("_value"),
    ).withColumn("_b", F.expr(f"(_t - pmod(_t, {gap}L)) div {gap}L")), "events")
    buckets = events.groupBy("_key", "_b").agg(
        F.min(event).alias("_enter"), F.max(event).alias("_leave"), F.count("*").alias("_hits")).select(
        "_key", "_b", F.col("_enter._t").alias("_first"), F.col("_leave._t").alias("_last"),
        F.col("_enter._value").alias("_entry"), F.col("_leave._value").alias("_exit"),
        (F.col("_hits") == 1).cast("int").alias("_single"))
    closes = F.lead("_open", 1, 1).over(Window.partitionBy("_key").orderBy("_b"))
    numbered = materialize(_numbered(buckets, "_key", gap).withColumn("_close", closes), "numbered-buckets")

    one, none = F.lit(1), F.lit(0)
    ends = numbered.select(F.inline(F.array(
        F.struct(F.col("_entry").alias("_value"), none.alias("sessions"), F.col("_open").alias("entries"),
                 none.alias("exits"), (F.col("_open") * F.col("_close") * F.col("_single")).alias("bounces")),
        F.struct(F.col("_exit").alias("_value"), none.alias("sessions"), none.alias("entries"),
                 F.col("_close").alias("exits"), none.alias("bounces")))))
    touched = events.join(numbered.select("_key", "_b", "session"), ["_key", "_b"]).select(
        "_key", "session", "_value").distinct().select(
        "_value", one.alias("sessions"), none.alias("entries"), none.alias("exits"), none.alias("bounces"))
    return touched.unionByName(ends).groupBy(F.col("_value").alias(value)).agg(
        *[F.sum(c).alias(c) for c in ("sessions", "entries", "exits", "bounces")])


def busiest_stretch(df: DataFrame, key: str, time: str, seconds: int = 60) -> DataFrame:
    """(key, hits, peak, peak_start): the number of events of each key, the
    most that lie within ``seconds`` from one of them (the end excluded), and
    the earliest time at which so many begin.

    Rows with a null key or time are left out. Time is cut into buckets of
    ten stretches. A stretch ends in the bucket in which it begins or soon
    after, so the first events of a bucket also go to the one before it.
    Events are dealt out and sorted once, by key and bucket, so a task sees
    what a key sends within a bucket. Events of equal time are counted first
    and go on as one row.
    """
    if seconds <= 0:
        raise ValueError("seconds must be positive")
    width = seconds * 1_000_000
    span = 10 * width
    own = F.expr(f"(_t - pmod(_t, {span}L)) div {span}L")
    places = F.when(F.expr(f"pmod(_t, {span}L) < {width}L"), F.array(own, own - 1)).otherwise(F.array(own))
    events = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(F.col(time).cast("timestamp")).alias("_t"))
    dealt = events.select("*", F.explode(places).alias("_b")).repartition("_key", "_b")
    equal = Window.partitionBy("_key", "_b", "_t").orderBy("_t")
    times = dealt.select("*", F.count("*").over(equal).alias("_n"), F.row_number().over(equal).alias("_row")).where(
        "_row = 1")
    stretch = Window.partitionBy("_key", "_b").orderBy("_t").rangeBetween(0, width - 1)
    counted = times.withColumn("_peak", F.sum("_n").over(stretch)).where(F.col("_b") == own)
    best = F.min(F.struct((-F.col("_peak")).alias("less"), F.col("_t").alias("at")))
    return counted.groupBy("_key").agg(F.sum("_n").alias("hits"), best.alias("_best")).select(
        F.col("_key").alias(key), "hits", (-F.col("_best.less")).alias("peak"),
        F.timestamp_micros("_best.at").alias("peak_start"))
