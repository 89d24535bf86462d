"""Properties on random inputs, checked against brute-force Python results:
ranks are exactly 1..N in value order, top-k is the k largest distinct
values, medians and deviations match direct computation, and results do not
depend on how the input is partitioned."""

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from batchlens.operators import aggregates as A
from batchlens.operators.ordering import sort_with_rank, top_k_distinct

INT32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)
SMALL = st.integers(min_value=-20, max_value=20)
VALUES = st.lists(st.one_of(SMALL, INT32), min_size=0, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values, parts):
    return spark.createDataFrame([(v,) for v in values], "value int").repartition(parts)


@SETTINGS
@given(values=VALUES, parts=st.integers(1, 5), chunk=st.integers(1, 8), buckets=st.integers(1, 9))
def test_ranks_are_one_to_n_in_value_order(spark, values, parts, chunk, buckets):
    ranked = sort_with_rank(frame(spark, values, parts), "value", chunk_rows=chunk, max_buckets=buckets)
    got = sorted((r["rank"], r["value"]) for r in ranked.collect())
    assert got == list(enumerate(sorted(values), start=1))


@SETTINGS
@given(values=VALUES, parts=st.integers(1, 5), k=st.integers(1, 6))
def test_top_k_is_the_k_largest_distinct_values(spark, values, parts, k):
    got = [tuple(r) for r in top_k_distinct(frame(spark, values, parts), "value", k).orderBy("rank").collect()]
    want = list(enumerate(sorted(set(values), reverse=True)[:k], start=1))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), SMALL), min_size=1, max_size=60), parts=st.integers(1, 4))
def test_median_and_deviations_match_direct_computation(spark, rows, parts):
    df = spark.createDataFrame(rows, "key int, value int").repartition(parts)
    groups = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    pop = {r["key"]: r for r in A.median_stddev(df, "key", "value").collect()}
    sample = {r["key"]: r for r in A.histogram_median_stddev(A.value_histogram(df, "key", "value"), "key").collect()}
    assert set(pop) == set(groups) == set(sample)
    for key, vals in groups.items():
        assert pop[key]["median"] == statistics.median(vals) == sample[key]["median"]
        assert math.isclose(pop[key]["stddev"], statistics.pstdev(vals), rel_tol=1e-9, abs_tol=1e-9)
        if len(vals) == 1:
            assert sample[key]["stddev"] is None
        else:
            assert math.isclose(sample[key]["stddev"], statistics.stdev(vals), rel_tol=1e-9, abs_tol=1e-9)


TEXT = st.lists(st.text(alphabet="ab \t\x0bc\n\f", max_size=12), max_size=25)


@SETTINGS
@given(texts=TEXT, parts=st.integers(1, 5))
def test_word_counts_do_not_depend_on_partitioning(spark, texts, parts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    want = {}
    for t in texts:
        for tok in t.replace("\t", " ").replace("\n", " ").replace("\f", " ").split(" "):
            if tok:
                want[tok] = want.get(tok, 0) + 1
    got = {r["word"]: r["count"] for r in A.word_count(df.repartition(parts), "line").collect()}
    assert got == want
