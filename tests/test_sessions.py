"""Sessions split by gaps, checked against a direct computation over every
event, including null keys and times, equal times and gaps of zero."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batchlens.operators.sessions import busiest_stretch, sessions, sessions_by_value

BASE = dt.datetime(2026, 10, 1)


def direct(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        runs = [[times[0]]]
        for t in times[1:]:
            if t - runs[-1][-1] > gap:
                runs.append([t])
            else:
                runs[-1].append(t)
        out += [(key, i + 1, r[0], r[-1], len(r)) for i, r in enumerate(runs)]
    return sorted(out)


EVENTS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", "b"]), st.integers(0, 400)), min_size=1, max_size=80)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=EVENTS, gap=st.integers(0, 40))
def test_sessions_match_direct_computation(spark, raw, gap):
    events = [(k, BASE + dt.timedelta(seconds=s)) for k, s in raw]
    odd = [(None, BASE), ("a", None)]
    df = spark.createDataFrame(events + odd, "client string, t timestamp")
    got = sorted(tuple(r) for r in sessions(df, "client", "t", gap_seconds=gap).collect())
    assert got == direct(events, dt.timedelta(seconds=gap))


def test_gap_boundary_is_exclusive(spark):
    times = [0, 30, 60, 91, 91, 200]
    df = spark.createDataFrame([("c", BASE + dt.timedelta(seconds=s)) for s in times], "client string, t timestamp")
    got = sorted((r["session"], r["hits"]) for r in sessions(df, "client", "t", gap_seconds=30).collect())
    assert got == [(1, 3), (2, 2), (3, 1)]


def test_sessions_across_the_epoch(spark):
    start = dt.datetime(1969, 12, 31, 23, 59, 0)
    events = [("c", start + dt.timedelta(seconds=s)) for s in (0, 50, 70, 95, 300)]
    df = spark.createDataFrame(events, "client string, t timestamp")
    got = sorted(tuple(r) for r in sessions(df, "client", "t", gap_seconds=40).collect())
    assert got == direct(events, dt.timedelta(seconds=40))


def test_utc_day_ignores_the_session_time_zone(spark):
    from pyspark.sql import functions as F

    from batchlens.plans.access_log import utc_day

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP'2026-10-01 02:00:00 UTC' AS t, TIMESTAMP'2026-09-30 23:59:59 UTC' AS u")
        row = df.select(utc_day(F.col("t")).alias("a"), utc_day(F.col("u")).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["a"], row["b"]) == (dt.date(2026, 10, 1), dt.date(2026, 9, 30))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=EVENTS, gap=st.integers(1, 40))
def test_values_and_bursts_match_direct_computation(spark, raw, gap):
    events = [(k, BASE + dt.timedelta(seconds=s), n, "xyz"[s % 3]) for n, (k, s) in enumerate(raw)]
    df = spark.createDataFrame(events + [(None, BASE, 0, "x"), ("a", None, 0, "x")],
                               "client string, t timestamp, n long, page string")
    visits = []
    for key, t, _, page in sorted(events):
        if visits and visits[-1][0] == key and t - visits[-1][1] <= dt.timedelta(seconds=gap):
            visits[-1][1] = t
            visits[-1][2].append(page)
        else:
            visits.append([key, t, [page]])
    pages = [v[2] for v in visits]
    want = [(p, sum(p in v for v in pages), sum(v[0] == p for v in pages),
             sum(v[-1] == p for v in pages), sum(v == [p] for v in pages)) for p in sorted({e[3] for e in events})]
    assert sorted(map(tuple, sessions_by_value(df, "client", "t", "n", "page", gap).collect())) == want

    bursts = []
    for key in sorted({e[0] for e in events}):
        times = sorted(t for k, t, *_ in events if k == key)
        inside = [sum(t <= u < t + dt.timedelta(seconds=gap) for u in times) for t in times]
        bursts.append((key, len(times), max(inside), times[inside.index(max(inside))]))
    assert sorted(map(tuple, busiest_stretch(df, "client", "t", gap).collect())) == bursts


def test_sessions_by_value_of_odd_rows(spark):
    at = [BASE + dt.timedelta(seconds=s) for s in (0, 25, 50, 90, 500)]
    rows = [
        ("a", at[0], 1, "x"), ("a", at[1], 2, None), ("a", at[2], 3, "x"),  # spans buckets, a value comes back
        ("a", at[3], 5, "y"), ("a", at[3], 5, "x"),                         # equal time and order: by value
        ("a", at[4], 6, "z"), ("a", at[4], 6, "z"),                         # a repeated row is a second event
        ("b", at[0], None, None),
        (None, at[0], 7, "x"), ("b", None, 8, "x"),
    ]
    df = spark.createDataFrame(rows, "client string, t timestamp, n long, page string")
    got = {r["page"]: tuple(r)[1:] for r in sessions_by_value(df, "client", "t", "n", "page", 30).collect()}
    assert got == {"x": (2, 2, 1, 0), None: (2, 1, 1, 1), "y": (1, 0, 1, 0), "z": (1, 1, 1, 0)}
    assert sessions_by_value(df.limit(0), "client", "t", "n", "page", 30).collect() == []


def test_session_ends_need_no_shuffle_of_their_own(spark):
    df = spark.createDataFrame([("a", BASE, 1, "x")], "client string, t timestamp, n long, page string")
    plan = sessions_by_value(df, "client", "t", "n", "page", 30)._jdf.queryExecution().executedPlan().toString()
    by_session = re.findall(r"Exchange hashpartitioning\(_key#\d+, session#\d+L?, .*", plan)
    assert len(by_session) == 1  # only to count each value once per session


def test_busiest_stretch_of_odd_rows(spark):
    # buckets of 300 seconds begin at 0 and 300; the busiest 30 seconds of "a" lie in both
    seconds = [0, 29, 30, 271, 299, 299, 300, 300, 301, 599, 600]
    rows = [("a", BASE + dt.timedelta(seconds=s)) for s in seconds]
    start = dt.datetime(1969, 12, 31, 23, 59, 50)
    rows += [("b", start + dt.timedelta(seconds=s)) for s in (0, 0, 29, 30)] + [(None, BASE), ("c", None)]
    df = spark.createDataFrame(rows, "client string, t timestamp")
    got = sorted(map(tuple, busiest_stretch(df, "client", "t", 30).collect()))
    assert got == [("a", 11, 5, BASE + dt.timedelta(seconds=271)), ("b", 4, 3, start)]
    assert busiest_stretch(df.limit(0), "client", "t", 30).collect() == []


def test_busiest_stretch_deals_events_out_once(spark):
    df = spark.createDataFrame([("a", BASE)], "client string, t timestamp")
    plan = busiest_stretch(df, "client", "t")._jdf.queryExecution().executedPlan().toString()
    by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert [re.sub(r"#\d+L?", "", columns) for columns in by] == ["_key", "_key, _b"]
