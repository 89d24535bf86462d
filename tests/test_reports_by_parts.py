"""Operators that cut a large group into parts, against plain loops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from batchlens.operators import bloom
from batchlens.operators.aggregates import percentiles
from batchlens.operators.ordering import dense_rank_by
from batchlens.operators.phrases import phrase_mentions
from batchlens.operators.sessions import next_events

START = dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc)


def test_each_event_meets_the_one_that_follows(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "b", None]), START + dt.timedelta(seconds=rng.choice([0, 60, 1800]) * n), i, f"p{i % 7}")
            for i, n in enumerate(rng.choices(range(40), k=400))]
    rows += [("c", START, 1, "x"), ("c", START + dt.timedelta(seconds=1800), 2, None), ("d", None, 3, "x"),
             ("d", START, 4, "x"), ("d", START + dt.timedelta(seconds=1800, microseconds=1), 5, "y")]
    want, clients = [], defaultdict(list)
    for key, time, order, value in rows:
        if key is not None and time is not None:
            clients[key].append((time, order, value))
    for key, events in clients.items():
        events.sort(key=lambda e: e[:2])
        want += [(key, a[2], b[2]) for a, b in zip(events, events[1:]) if b[0] - a[0] <= dt.timedelta(seconds=1800)]
    found = next_events(spark.createDataFrame(rows, "k string, t timestamp, o long, v string"), "k", "t", "o", "v")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    assert next_events(found.sparkSession.createDataFrame([], "k string, t timestamp, o long, v string"),
                       "k", "t", "o", "v").collect() == []


def test_ranks_within_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), n, rng.choice([-1.5, 0.25, 0.5, 90.0, rng.random() * 9])) for n in range(300)]
    places = {g: sorted({v for k, _, v in rows if k == g}, reverse=True) for g in ("a", "b", None)}
    found = dense_rank_by(spark.createDataFrame(rows, "g string, n int, v double"), ["g"], "v").collect()
    assert {tuple(r) for r in found} == {(g, n, v, 1 + places[g].index(v)) for g, n, v in rows}
    assert len(found) == len(rows)


def test_percentiles_are_values_that_occur(spark):
    rows = [("one", 0.5)] + [("twenty", float(n)) for n in range(1, 21)] + [("ties", 3.0)] * 7 + [("none", None)]
    found = percentiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", p95=95, p99=99).collect()
    assert {tuple(r) for r in found} == {
        ("one", 1, 0.5, 0.5, 0.5), ("twenty", 20, 10.5, 19.0, 20.0), ("ties", 7, 3.0, 3.0, 3.0)}


def test_phrases_overlap_and_repeat(spark):
    lines = [(1, "f", "red fir  red\tfir red"), (2, "f", "red"), (3, "g", "fir\x0bred fir red"), (4, "h", "red fir red"),
             (5, "g", None), (6, "g", "")]
    keys = [(1, " red fir"), (2, "red fir red"), (3, "red fir"), (4, "Red"), (5, " \t"), (6, None), (7, "red fir red fir red fir")]
    found = phrase_mentions(spark.createDataFrame(lines, "id int, file string, line string"), "line", "id", "file",
                            spark.createDataFrame(keys, "key_id int, key string"), "key")
    assert {r.key_id: (r.mentions, r.lines, r.groups) for r in found.collect()} == {
        1: (3, 2, 2), 2: (3, 2, 2), 3: (3, 2, 2), 4: (0, 0, 0), 7: (0, 0, 0)}


def test_a_filter_too_large_to_send_is_refused(spark):
    lines = spark.createDataFrame([("a",)], "line string")
    spec = bloom.BloomSpec(8 * bloom.LARGEST_FILTER_BYTES + 64, 7, bloom.HASH_FAMILY)
    with pytest.raises(ValueError, match="too large"):
        bloom.bloom_probe(lines, "line", spec, spark.createDataFrame([], "word long, bits long"))
