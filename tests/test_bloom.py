"""Bloom filter sizing, training, persistence, union and screening."""

# Every line, address, name and key below is made up for the test; some lines
# are deliberately malformed to exercise the quarantine rules.

import os
import random
import string

import pytest
from pyspark.sql import functions as F

from batchlens.operators import bloom as B
from batchlens.operators.keywords import keyword_lines
from batchlens.plans import screening
from batchlens.session import read_table
from conftest import data_root


def test_sizing_formulas():
    spec = B.bloom_size(1000, 0.01)
    assert (spec.m, spec.k) == (9585, 7)
    assert (B.bloom_size(3000, 0.01).m, B.bloom_size(3000, 0.01).k) == (28755, 7)
    with pytest.raises(ValueError):
        B.bloom_size(0, 0.01)
    with pytest.raises(ValueError):
        B.bloom_size(10, 1.0)


def test_members_pass_and_blank_lines_never(spark):
    spec = B.bloom_size(1000, 0.01)
    keys = spark.createDataFrame([("elm",), ("red fir",), ("",), (None,)], "key string")
    words = B.build_bloom(keys, "key", spec)
    rows = spark.createDataFrame(
        [(1, "elm elm"), (2, "elm elm"), (3, "Elm"), (4, "red fir"), (5, ""), (6, None)],
        "line_id bigint, line string")
    passed = {r["line_id"] for r in B.bloom_probe(rows, "line", spec, words).collect()}
    assert {1, 2} <= passed and 5 not in passed and 6 not in passed


def test_false_positive_rate_near_p(spark):
    rnd = random.Random(7)
    members = [''.join(rnd.choices(string.ascii_lowercase, k=12)) for _ in range(3000)]
    others = [''.join(rnd.choices(string.ascii_uppercase, k=12)) for _ in range(20000)]
    spec = B.bloom_size(3000, 0.01)
    words = B.build_bloom(spark.createDataFrame([(k,) for k in members], "key string"), "key", spec)
    probe = spark.createDataFrame([(i, k) for i, k in enumerate(members + others)], "line_id bigint, line string")
    passed = B.bloom_probe(probe, "line", spec, words)
    ids = {r[0] for r in passed.select("line_id").collect()}
    assert set(range(len(members))) <= ids
    false_positives = len(ids) - len(members)
    assert false_positives <= 2 * 0.01 * len(others)


def test_probe_passes_exactly_the_lines_whose_token_bits_are_all_set(spark):
    spec = B.bloom_size(200, 0.05)
    keys = spark.createDataFrame([(f"k{i}",) for i in range(200)], "key string")
    words = B.build_bloom(keys, "key", spec)
    ones = {r["word"] * 64 + i for r in words.collect() for i in range(64) if r["bits"] >> i & 1}
    rows = spark.createDataFrame([(i, f"x k{i * 3} y{i}") for i in range(300)], "line_id bigint, line string")
    places = rows.select("line_id", F.explode(F.split("line", " ")).alias("t")).select(
        "line_id", B.key_positions(F.col("t"), spec).alias("places")).collect()
    want = {r["line_id"] for r in places if ones.issuperset(r["places"])}
    got = [r["line_id"] for r in B.bloom_probe(rows, "line", spec, words).collect()]
    assert sorted(got) == sorted(want)


def test_persist_union_and_refusal(spark, scratch):
    spec = B.bloom_size(100, 0.01)
    a = spark.createDataFrame([("a",), ("b",)], "key string")
    b = spark.createDataFrame([("c",)], "key string")
    pa, pb, pu = (os.path.join(scratch, n) for n in ("a", "b", "u"))
    B.save_bloom(spark, spec, B.build_bloom(a, "key", spec), pa)
    B.save_bloom(spark, spec, B.build_bloom(b, "key", spec), pb)
    screening.combine_filters(spark, pa, pb, pu)
    _, union_words = B.load_bloom(spark, pu)
    whole = B.build_bloom(a.unionByName(b), "key", spec)
    assert sorted(map(tuple, union_words.collect())) == sorted(map(tuple, whole.collect()))
    other = os.path.join(scratch, "other")
    B.save_bloom(spark, B.bloom_size(50, 0.01), B.build_bloom(b, "key", B.bloom_size(50, 0.01)), other)
    with pytest.raises(ValueError):
        screening.combine_filters(spark, pa, other, os.path.join(scratch, "bad"))


def test_screen_has_no_false_negatives_on_the_corpus(spark):
    tables = os.path.join(data_root(), "sf0.01")
    screened = screening.bloom_probe_lines(spark, tables)
    exact = screening.keyword_lines_exact(spark, tables)
    assert exact.join(screened, "line_id", "left_anti").count() == 0
    summary = screening.bloom_false_positive_rate(spark, tables).first()
    assert summary["false_positives"] >= 0 and summary["passed"] >= summary["matched"]


def test_keyword_lines_tell_rows_of_one_id_apart(spark):
    lines = [(1, "an elm"), (1, "no match"), (1, "an elm"), (None, "elm elm"), (None, "oak"), (2, None)]
    rows = spark.createDataFrame(lines, "line_id long, line string")
    keys = spark.createDataFrame([("elm",), ("elm",), (None,)], "key string")
    got = [tuple(r) for r in keyword_lines(rows, "line", keys, "key", "line_id").collect()]
    assert sorted(got, key=str) == sorted([(1, "an elm"), (1, "an elm"), (None, "elm elm")], key=str)


def test_md5_family_matches_an_independent_duckdb_statement(spark, scratch):
    from batchlens.operators.bloom import MD5_FAMILY, load_bloom
    from compare import assert_same_rows, duckdb_rows, spark_rows

    tables = os.path.join(data_root(), "sf0.01")
    keys = read_table(spark, tables, "watch_keys")
    path = os.path.join(scratch, "md5")
    spec = screening.train_filter(spark, keys, path, hash_family=MD5_FAMILY)
    loaded, words = load_bloom(spark, path)
    assert loaded == spec and spec.hash_family == MD5_FAMILY
    assert B.bits_set(words).first()[0] == duckdb_rows(tables, screening.md5_bits_set_sql(spec.m, spec.k))[1][0][0]
    lines = read_table(spark, tables, "text_lines").select("line_id", "line")
    screened = screening.screen_lines(spark, lines, path)
    assert_same_rows(spark_rows(screened), duckdb_rows(tables, screening.md5_screen_sql(spec.m, spec.k)))


def test_keyword_lines_with_odd_keys_match_direct_computation(spark):
    # Made-up keys and lines for this test: quotes, backslashes, a backtick,
    # non-ASCII text, a key with a space (never a token), empty and null keys.
    keys = ["it's", "back\\slash", "tick`", "naïve", "日本", "two words", "", None, "x"]
    lines = [(1, "it's a naïve line"), (2, "back\\slash only"), (3, "two words here"), (4, None),
             (5, ""), (6, "tick` and 日本"), (7, "xx y"), (8, "a\tx\fb"), (9, "It's not")]
    key_df = spark.createDataFrame([(k,) for k in keys], "key string")
    line_df = spark.createDataFrame(lines, "line_id long, line string")
    got = {r[0] for r in keyword_lines(line_df, "line", key_df, "key", "line_id").select("line_id").collect()}
    members = {k for k in keys if k}
    want = {i for i, text in lines if text is not None
            and any(t in members for t in text.replace("\t", " ").replace("\f", " ").split(" ") if t)}
    assert got == want == {1, 2, 6, 8}
