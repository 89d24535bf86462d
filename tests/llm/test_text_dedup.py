"""Near duplicates, repeated lines and repeated passages."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import plain
import pytest
from corpora import odd_texts, table

from batchlens.llm import substring_dedup
from batchlens.llm.components import connected_components
from batchlens.llm.line_dedup import drop_repeated_lines
from batchlens.llm.simhash import indexed_places, near_duplicate_groups, near_fingerprints
from batchlens.llm.substring_dedup import drop_repeated_passages


def test_any_four_places_hold_an_indexed_triple():
    triples = [set(t) for t in indexed_places()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_groups_equal_those_of_all_pairs(spark):
    texts = odd_texts()
    prints = {i: plain.fingerprint(t) for i, t in texts.items()}
    want = plain.components(prints)
    rows = near_duplicate_groups(table(spark, texts, repeat=50)).collect()
    assert len(rows) == len(texts) + 50
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows} == {
        (i, prints[i], want[i]) for i in texts}


@pytest.mark.parametrize("distance", [4, 3, 1, 0])
@pytest.mark.parametrize("longest_list", [8192, 3])
def test_links_connect_like_all_pairs_in_short_and_long_lists(spark, distance, longest_list):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for start in list(prints)[:6]:
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                start ^= 1 << bit
            prints.add(start)
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"),
                              distance, longest_list)
    group = {r.node: r.component for r in connected_components(links).collect()}
    want = plain.components({p: p % 2**64 for p in signed}, distance)
    smallest = {p: min(q for q in signed if want[q] == want[p]) for p in signed}
    assert {p: group.get(p, p) for p in signed} == smallest


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 300).selectExpr("id a", "id - 1 b")
    rows = connected_components(links.union(spark.createDataFrame([(500, 500), (None, 3)], "a long, b long"))).collect()
    assert {r.node: r.component for r in rows} == dict.fromkeys(range(300), 0)


def test_lines_stay_in_the_first_document_only(spark):
    texts = odd_texts()
    want = plain.without_repeated_lines(texts)
    docs = table(spark, texts, repeat=60)
    got = drop_repeated_lines(docs)
    assert set(got.columns) == {*docs.columns, "n_dropped"}
    rows = got.collect()
    assert len(rows) == len(texts) + 60
    assert {(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows} == {(i, *w) for i, w in want.items()}


def test_lines_of_up_to_two_documents_can_stay(spark):
    texts = {1: "a common line\nx", 2: "a common line", 3: "a common line\nrare words", 4: "rare words"}
    got = drop_repeated_lines(table(spark, texts), max_documents=2)
    assert {r.doc_id: r.text for r in got.collect()} == {1: "a common line\nx", 2: "", 3: "rare words", 4: "rare words"}


@pytest.mark.parametrize("most_cells", [substring_dedup.MOST_CELLS, 64])
def test_passages_stay_where_they_stand_first(spark, monkeypatch, most_cells):
    monkeypatch.setattr(substring_dedup, "MOST_CELLS", most_cells)
    texts = odd_texts()
    want = plain.without_repeated_passages(texts)
    rows = drop_repeated_passages(table(spark, texts, repeat=60)).collect()
    assert len(rows) == len(texts) + 60
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in rows} == {(i, *w) for i, w in want.items()}


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_repeated_lines, drop_repeated_passages])
def test_no_rows_and_rows_without_id(spark, operator):
    assert operator(table(spark, {})).collect() == []
    text = "words that stand here twice " * 12
    rows = operator(spark.createDataFrame([(None, text), (1, text), (None, None)], "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "None", "None"]
