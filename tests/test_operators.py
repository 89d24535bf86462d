"""Operators on small hand-made lines covering the edge cases of each rule."""

# Every line, address, name and key below is made up for the test; some lines
# are deliberately malformed to exercise the quarantine rules.

import math

import pytest
from pyspark.sql import functions as F

from batchlens.operators import aggregates as A
from batchlens.operators.distinct import distinct_keys, union_distinct
from batchlens.operators.ingest import (
    explode_tokens,
    ingest_access_log,
    ingest_grades,
    ingest_integers,
    ingest_payments,
    ingest_timed_values,
    ingest_weather,
    project_user_fields,
    usable,
    with_requests,
)
from batchlens.operators.ordering import sort_with_rank, top_k_counts, top_k_distinct


def lines(spark, *values, extra=None):
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_tokens_keep_case_and_punctuation(spark):
    df = lines(spark, " Oak oak\toak, ", "", "oak", None, "a\x0bb c\fd")
    got = {r["word"]: r["count"] for r in A.word_count(df, "line").collect()}
    assert got == {"Oak": 1, "oak": 2, "oak,": 1, "a\x0bb": 1, "c": 1, "d": 1}


def test_token_positions_are_one_based(spark):
    df = lines(spark, "  x y ", "z")
    got = sorted(tuple(r) for r in explode_tokens(df, "line", "word", position="position").collect())
    assert got == [(1, 1, "x"), (1, 2, "y"), (2, 1, "z")]


def test_integers_strip_and_rank(spark):
    df = lines(spark, "10", " 9 ", "", "\t-3", "+10", "007", "x", "1.5", "2147483648", "١")
    parsed = ingest_integers(df)
    assert parsed.count() == 9  # the blank line is skipped, not quarantined
    good = usable(parsed)
    assert sorted(r["value"] for r in good.collect()) == [-3, 7, 9, 10, 10]
    ranked = [tuple(r) for r in sort_with_rank(good.select("value"), "value").orderBy("rank").collect()]
    assert ranked == [(1, -3), (2, 7), (3, 9), (4, 10), (5, 10)]
    ext = {r["stat"]: r["value"] for r in A.extremes(good, "value").collect()}
    assert ext == {"max": 10, "min": -3}


def test_extremes_of_nothing_is_no_rows(spark):
    df = usable(ingest_integers(lines(spark, "", "  ", "\t")))
    assert A.extremes(df, "value").count() == 0


def test_rank_numbering_with_a_hot_value_and_small_chunks(spark):
    values = [100] * 250 + list(range(-50, 50)) + [7] * 30
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(5)
    ranked = sort_with_rank(df, "value", chunk_rows=16, max_buckets=7).collect()
    got = sorted((r["rank"], r["value"]) for r in ranked)
    assert [r for r, _ in got] == list(range(1, len(values) + 1))
    assert [v for _, v in got] == sorted(values)


def test_grades_trailing_fields_and_means(spark):
    rows = ["ann\t70", "ann\t75\t", "bo\t1", "bo\t2", "bo\t2", "cy\t", "cy\t1\t2", "\t40", "", "dd\t 5"]
    df = spark.createDataFrame([(i, "grades/t/math", v) for i, v in enumerate(rows)],
                               "line_id bigint, subject_file string, line string")
    parsed = ingest_grades(df)
    problems = {r["line"]: r["problem"] for r in parsed.collect()}
    assert problems["cy\t"] == "field count" and problems["dd\t 5"] == "bad score"
    means = {r["student"]: r["mean"] for r in A.mean_by_key(usable(parsed), "student", "score").collect()}
    assert means == {"ann": 72.5, "bo": pytest.approx(1.6666666666666667), "": 40.0}


def test_payments_fields_and_top_five(spark):
    rows = ["1,a,50,x", "2,a,50,x", "3,a,40,x,,", " 4,a,30,x ", "5,a,99,", "6,a,98,x,y",
            "7,,20,x", "8,a,10,x", "9,a,-5,x", "10,a, 60,x", "11,a,1e3,x"]
    good = usable(ingest_payments(lines(spark, *rows)))
    top = [tuple(r) for r in top_k_distinct(good, "payment", 5).orderBy("rank").collect()]
    assert top == [(1, 50), (2, 40), (3, 30), (4, 20), (5, 10)]


def test_user_fields_and_state_tallies(spark):
    df = lines(spark, "a\tAL", "b\tAL\tx", "c\tal", "d\tAL ", "e\t", "f", "", "g\t\tpro", "\t\t")
    proj = {r["line_id"]: (r["user_id"], r["state"]) for r in project_user_fields(df).collect()}
    assert proj[2] == ("b", "AL") and proj[5] == ("e", None) and proj[6] == ("f", None)
    assert proj[8] == ("g", "") and proj[9] == ("", None) and proj[7] == ("", None)
    tallies = {r["category"]: r["count"] for r in A.count_by_category(project_user_fields(df), "state").collect()}
    assert tallies == {"AL": 2, "Unknown": 2, "Null or Empty": 5}
    users = {r["user_id"] for r in distinct_keys(project_user_fields(df), "user_id").collect()}
    assert users == {"a", "b", "c", "d", "e", "f", "", "g"}


def test_observed_tallies_come_from_the_same_scan(spark):
    df = project_user_fields(lines(spark, "a\tAL", "b\tAK", "c\tNY", "d"))
    observed, obs = A.observe_categories(df, "state")
    assert distinct_keys(observed, "user_id").count() == 4
    assert obs.get == {"AL": 1, "AK": 1, "Unknown": 1, "Null or Empty": 1}


def test_union_distinct_compares_exactly(spark):
    a = spark.createDataFrame([("x",), ("x ",), ("",)], "line string")
    b = spark.createDataFrame([("x",), ("X",), ("",)], "line string")
    assert sorted(r[0] for r in union_distinct(a, b).collect()) == ["", "X", "x", "x "]


ACCESS = [
    ('10.0.0.1 - "GET /a HTTP/1.0" 200', "GET /a"),
    ('10.0.0.2 - "GET /a HTTP/1.0" 404', "GET /a"),
    ('10.0.0.1 - "POST /a?x=1 HTTP/1.0" 200', "POST /a?x=1"),
    ('10.0.0.1 - "POST /WIDGET/7 HTTP/1.0" 200', "GET/7"),
    ('10.0.0.1 - "GET /a HTTP/1.1" 200', None),
    ('10.0.0.1 - "PUT /a HTTP/1.0" 200', None),
    ('10.0.0.1 - "POST /a HTTP/1.0" 200 WGET', None),
    ("GET /starts/the/line HTTP/1.0", None),
    ("x GET /a HTTP/1.0", None),
]


def test_request_extraction_rules(spark):
    df = lines(spark, *[line for line, _ in ACCESS])
    got = {r["line_id"]: r["request"] for r in with_requests(df).collect()}
    want = {i + 1: req for i, (_, req) in enumerate(ACCESS) if req is not None}
    assert got == want
    counts = {r["request"]: r["count"] for r in A.count_by(with_requests(df), "request").collect()}
    assert counts == {"GET /a": 2, "POST /a?x=1": 1, "GET/7": 1}


def test_access_log_parse_fields(spark):
    good = '  1.2.3.4 - - [01/Oct/2026:08:00:02 +0800] "GET /x?q=1 HTTP/1.0" 200 - 0.5\r'
    noproto = '1.2.3.4 - - [01/Oct/2026:23:59:59 -0130] "get /y" 404 17 3'
    bad = [
        '1.2.3.4 - - [31/Sep/2026:08:00:02 +0800] "GET /x HTTP/1.0" 200 5 0.5',
        '1.2.3.4 - - [01/oct/2026:08:00:02 +0800] "GET /x HTTP/1.0" 200 5 0.5',
        '1.2.3.4 - - [01/Oct/2026:08:00:02 +0800] "GET /x HTTP/1.0" 200 5 0.5 "agent"',
        '1.2.3.4 - - [01/Oct/2026:08:00:02 +0800] "GET /x HTTP/1.0" 20 5 0.5',
        "", None,
    ]
    parsed = ingest_access_log(lines(spark, good, noproto, *bad))
    ok = {r["line_id"]: r for r in usable(parsed).collect()}
    assert set(ok) == {1, 2}
    a, b = ok[1], ok[2]
    assert (a["client"], a["method"], a["url"], a["protocol"], a["status"], a["bytes"], a["seconds"], a["hour"]) == (
        "1.2.3.4", "GET", "/x?q=1", "HTTP/1.0", 200, None, 0.5, 8)
    assert (b["method"], b["url"], b["protocol"], b["bytes"], b["hour"]) == ("get", "/y", None, 17, 23)
    epochs = dict(usable(parsed).select("line_id", F.unix_seconds("event_time")).collect())
    assert epochs == {1: 1790812802, 2: 1790904599}  # 2026-10-01T00:00:02Z and 2026-10-02T01:29:59Z


WEATHER_PREFIX = "0" * 15


def weather_line(year, temp, quality):
    return WEATHER_PREFIX + year + "0" * 26 + temp + quality + "FM-12"


def test_weather_validity_and_yearly_maximum(spark):
    readings = [("2001", "+0123", "1"), ("2001", "+0400", "2"), ("2001", "+9999", "1"),
                ("2002", "-0050", "5"), ("2002", "-0007", "9"), ("2003", "-9999", "0"), ("2004", "+9999", "4")]
    rows = [weather_line(*r) for r in readings] + ["short", WEATHER_PREFIX + "2005" + "0" * 26 + "+01a3" + "1"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "record_id bigint, line string")
    parsed = ingest_weather(df)
    assert parsed.where(F.col("problem").isNotNull()).count() == 2
    valid = usable(parsed).where("valid")
    got = {r["year"]: r["max"] for r in A.max_by_key(valid, "year", "temperature").collect()}
    assert got == {"2001": 123, "2002": -7, "2003": -9999}


TIMED = [
    "2020-03-5T09:00:00.000\t1",
    "2020-03-06T09:30:00.000\t1",
    "2020-04-01T09:59:59.999\t4",
    "2021-01-01T09:10:00.000\t10",
    "2020-03-05T23:00:00.000\t6",
    "2025-02-30T10:00:00.000\t5",
    "2025-06-01 10:00:00\t7",
    "2025-06-01T25:00:00.000\t7",
    "2025-06-01T10:00:60.000\t7",
    "2025-06-01T10:00:00.000\t 7",
    "2025-06-01T10:00:00.000",
]


def test_timed_values_and_hourly_statistics(spark):
    parsed = ingest_timed_values(lines(spark, *TIMED))
    good = usable(parsed)
    assert good.count() == 5
    raw = {r["hour"]: r for r in A.median_stddev(good, "hour", "value").collect()}
    assert raw[9]["median"] == 2.5 and math.isclose(raw[9]["stddev"], 3.674234614, rel_tol=1e-9)
    assert raw[23]["median"] == 6.0 and raw[23]["stddev"] == 0.0
    hist = A.value_histogram(good, "hour", "value")
    assert {(r["hour"], r["value"]): r["count"] for r in hist.collect()} == {
        (9, 1): 2, (9, 4): 1, (9, 10): 1, (23, 6): 1}
    stats = {r["hour"]: r for r in A.histogram_median_stddev(hist, "hour").collect()}
    assert stats[9]["median"] == 2.5 and math.isclose(stats[9]["stddev"], 4.242640687, rel_tol=1e-9)
    assert stats[23]["median"] == 6.0 and stats[23]["stddev"] is None


def test_histograms_merge_by_adding_counts(spark):
    good = usable(ingest_timed_values(lines(spark, *TIMED)))
    first, second = good.where("line_id <= 2"), good.where("line_id > 2")
    merged = A.merge_histograms(A.value_histogram(first, "hour", "value"),
                                A.value_histogram(second, "hour", "value"), keys="hour")
    whole = A.value_histogram(good, "hour", "value")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_top_counts_share_ranks(spark):
    counts = spark.createDataFrame(
        [("a", 9), ("b", 9), ("c", 7), ("d", 5), ("e", 4), ("f", 3), ("g", 2)], "word string, count bigint")
    got = sorted(tuple(r) for r in top_k_counts(counts, "word").collect())
    assert got == [(1, "a", 9), (1, "b", 9), (2, "c", 7), (3, "d", 5), (4, "e", 4), (5, "f", 3)]


def test_generic_delimited_reader_matches_the_payment_rules(spark):
    from batchlens.operators.ingest import ingest_delimited

    rows = ["1,a,50,x", "3,a,40,x,,", " 4,a,30,x ", "5,a,99,", "10,a, 60,x"]
    got = ingest_delimited(lines(spark, *rows), "line", ",", 4, {2: "payment"}, integers=(2,), strip=True)
    assert {r["line_id"]: (r["payment"], r["problem"]) for r in got.collect()} == {
        1: (50, None), 2: (40, None), 3: (30, None), 4: (None, "field count"),
        5: (None, "bad integer in field 2")}


def test_project_field_keeps_every_line(spark):
    from batchlens.operators.ingest import project_field

    got = project_field(lines(spark, "a\tb\tc", "a\t", "", "a\t\tc"), "line", 1, "second").collect()
    assert [r["second"] for r in sorted(got, key=lambda r: r["line_id"])] == ["b", None, None, ""]


def test_fail_on_problems_stops_the_job(spark):
    from batchlens.operators.ingest import fail_on_problems

    clean = fail_on_problems(ingest_integers(lines(spark, "1", " 2")))
    assert sorted(r["value"] for r in clean.collect()) == [1, 2]
    with pytest.raises(Exception) as info:
        fail_on_problems(ingest_integers(lines(spark, "1", "x"))).select("line_id").collect()
    assert "rejected" in str(info.value)


def test_median_and_deviation_over_several_value_ranges(spark):
    import statistics

    wide = 3 * A.RANGE_WIDTH
    groups = {"even": [-wide, -1, 5, wide], "odd": [wide, 2, 2, -7, wide * 9], "far apart": [1, wide], "one": [4],
              None: [1, 2, 2 * wide]}
    rows = [(key, value) for key, values in groups.items() for value in values] + [("one", None), ("none", None)]
    got = A.median_stddev(spark.createDataFrame(rows, "g string, value long"), "g", "value").collect()
    assert {r["g"]: r["median"] for r in got} == {g: float(statistics.median(v)) for g, v in groups.items()}
    for r in got:
        assert math.isclose(r["stddev"], statistics.pstdev(groups[r["g"]]), rel_tol=1e-12, abs_tol=1e-12)
