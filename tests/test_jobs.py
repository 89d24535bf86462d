"""End-to-end runs of the file-based jobs on small folders of text files."""

# Every line, address, name and key below is made up for the test; some lines
# are deliberately malformed to exercise the quarantine rules.

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from batchlens.plans import access_log, comments, numbers, payments, users, weather, words


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def output_lines(folder):
    out = []
    for f in sorted(os.listdir(folder)):
        if f.startswith("part-"):
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                out.extend(fh.read().split("\n")[:-1])
    return out


def test_word_count_job_sorted_and_refuses_existing_output(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_files(src, {"a.txt": ["b a", "a "], "b.txt": ["", "c\tb"]})
    words.run_word_count(spark, src, out)
    assert output_lines(out) == ["a\t2", "b\t2", "c\t1"]
    with pytest.raises(AnalysisException):
        words.run_word_count(spark, src, out)


def test_dedup_job_writes_two_sorted_shards_ending_in_tab(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_files(src, {"1": ["x", "x ", "", "y"], "2": ["x", "X", "", "z"]})
    words.run_dedup_lines(spark, src, out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 2
    got = output_lines(out)
    assert sorted(got) == sorted(["x\t", "x \t", "\t", "y\t", "X\t", "z\t"])
    words.run_dedup_lines(spark, src, out, mode="overwrite")  # replaces the folder on request
    with pytest.raises(AnalysisException):
        words.run_dedup_lines(spark, src, out)


def test_request_count_job(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_files(src, {"log": ['10.0.0.1 - "GET /a HTTP/1.0" 200', '10.0.0.2 - "GET /a HTTP/1.0" 404',
                              '10.0.0.1 - "POST /b HTTP/1.0" 200', '10.0.0.1 - "GET /c HTTP/1.1" 200']})
    access_log.run_request_counts(spark, src, out)
    assert output_lines(out) == ["GET /a\t2", "POST /b\t1"]


def test_access_log_ingest_job_splits_typed_rows_and_quarantine(spark, scratch):
    out = os.path.join(scratch, "out")
    good = '1.2.3.4 - - [01/Oct/2026:08:00:02 +0800] "GET /x HTTP/1.0" 200 5 0.5'
    lines = spark.createDataFrame(
        [(1, "f", good), (1, "f", good), (2, "f", "garbage"), (3, "f", None)],
        "line_id bigint, log_file string, line string")
    access_log.run_access_log_ingest(lines, out)
    table = spark.read.parquet(out)
    ok = table.where(F.col("outcome") == "ok")
    assert [r["line_id"] for r in ok.collect()] == [1]
    bad = table.where(F.col("outcome") == "quarantine")
    assert sorted(r["line_id"] for r in bad.collect()) == [2, 3]
    assert all(r["log_file"] == "f" for r in bad.collect())


def test_max_temperature_job_with_quarantine(spark, scratch):
    src, out, bad = (os.path.join(scratch, n) for n in ("in", "out", "bad"))
    rec = "0" * 15 + "{}" + "0" * 26 + "{}{}"
    write_files(src, {"1949": [rec.format("1949", "+0111", "1"), rec.format("1949", "+0078", "1"), "short"],
                      "1950": [rec.format("1950", "+0022", "1"), rec.format("1950", "+9999", "1")]})
    weather.run_max_temperature(spark, src, out, bad)
    assert output_lines(out) == ["1949\t111", "1950\t22"]
    reasons = [r["reason"] for r in spark.read.parquet(bad).collect()]
    assert reasons == ["shorter than 51 characters"]
    with pytest.raises(AnalysisException):
        weather.run_max_temperature(spark, src, out, os.path.join(scratch, "bad2"))


def test_number_jobs(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, {"1": ["10", " 9 ", "", "x"], "2": ["\t-3", "+10", "007"]})
    ext, ranks = os.path.join(scratch, "ext"), os.path.join(scratch, "ranks")
    numbers.run_value_extremes(spark, src, ext, os.path.join(scratch, "q1"))
    assert output_lines(ext) == ["max\t10", "min\t-3"]
    numbers.run_sort_numbers(spark, src, ranks, os.path.join(scratch, "q2"))
    assert output_lines(ranks) == ["1\t-3", "2\t7", "3\t9", "4\t10", "5\t10"]
    assert [r["line"] for r in spark.read.parquet(os.path.join(scratch, "q2")).collect()] == ["x"]


def test_hourly_jobs(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, {"f": ["2020-03-5T09:00:00.000\t1", "2020-03-06T09:30:00.000\t1",
                            "2020-04-01T09:59:59.999\t4", "2021-01-01T09:10:00.000\t10",
                            "2020-03-05T23:00:00.000\t6", "bad"]})
    out, hist, out2 = (os.path.join(scratch, n) for n in ("out", "hist", "out2"))
    comments.run_hourly_median_stddev(spark, src, out, os.path.join(scratch, "q"))
    assert output_lines(out) == ["9\tmedian 2.5 stdDev 3.6742346141747673", "23\tmedian 6.0 stdDev 0.0"]
    comments.run_hourly_histogram_stats(spark, src, out2, hist)
    assert output_lines(out2) == ["9\tmedian 2.5 stdDev 4.242640687119285", "23\tmedian 6.0 stdDev NULL"]
    assert spark.read.parquet(hist).count() == 4


def test_user_jobs_report_counters_and_leave_no_output(spark, scratch, capsys):
    src = os.path.join(scratch, "users")
    write_files(src, {"f": ["a\tAL", "b\tAL\tx", "c\tal", "d\tAK", "e\t", "f"]})
    tallies = users.run_users_by_state(spark, src)
    assert tallies == {"AL": 2, "AK": 1, "Unknown": 1, "Null or Empty": 2}
    assert "State\tAL=2" in capsys.readouterr().out
    assert sorted(os.listdir(scratch)) == ["users"]
    out = os.path.join(scratch, "ids")
    assert users.run_distinct_users(spark, src, out) == tallies
    assert output_lines(out) == ["a", "b", "c", "d", "e", "f"]


def test_top_payment_job(spark, scratch):
    src, out, bad = (os.path.join(scratch, n) for n in ("in", "out", "bad"))
    with gzip.open(os.path.join(scratch, "unused.gz"), "wt") as fh:
        fh.write("not read\n")
    write_files(src, {"1": ["1,a,50,x", "2,a,40,x,,", "3,a, 9,x", "4,a,99,"], "2": ["5,a,30,x", "6,a,50,x"]})
    payments.run_top_payments(spark, src, out, bad)
    assert output_lines(out) == ["1\t50", "2\t40", "3\t30"]
    assert [r["line"] for r in spark.read.parquet(bad).collect()] == ["3,a, 9,x"]


def test_bloom_train_from_key_files_then_screen_text_files(spark, scratch):
    from batchlens.operators.bloom import load_bloom
    from batchlens.plans import screening

    keys, src, flt, out = (os.path.join(scratch, n) for n in ("keys", "in", "filter", "out"))
    os.makedirs(keys)
    with gzip.open(os.path.join(keys, "list.gz"), "wt") as fh:
        fh.write("elm\nred fir\n\n")
    write_files(keys, {"more.txt": ["oak"]})
    spec = screening.run_bloom_train(spark, keys, flt, n=100, p=0.01)
    loaded, words = load_bloom(spark, flt)
    assert loaded == spec
    write_files(src, {"a": ["the elm tree", "no match here", "elm elm"], "b": ["Oak", "an oak", "", "the elm tree"]})
    screening.run_bloom_screen(spark, src, flt, out)
    got = output_lines(out)
    assert {"an oak", "elm elm", "the elm tree"} <= set(got)
    assert got == sorted(got) and got.count("the elm tree") == 2 and "" not in got
