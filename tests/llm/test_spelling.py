"""Variants of a spelling."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from corpora import SCHEMA, odd_texts, table

from batchlens.llm import spelling
from batchlens.llm.spelling import SortedWords, near_words, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1:] == b[at + 1:] or a[at + 1:] == b[at:] or a[at:] == b[at + 1:])


def variants(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    """(n, n_near, form, form_n) by word, from all pairs."""
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit_apart(word, w))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = n, len(near), form, counts.get(form)
    return found


def with_roots(found: dict[str, tuple]) -> dict[str, tuple]:
    roots = {}
    for word in found:
        root = word
        while found[root][2]:
            root = found[root][2]
        roots[word] = root
    return {w: (*row, roots[w]) for w, row in found.items()}


@pytest.mark.parametrize("seed", range(40))
def test_the_sorted_list_gives_all_pairs(seed):
    rng = random.Random(seed)
    listed = sorted({"".join(rng.choices("abÿ", k=rng.randint(1, 6))) for _ in range(seed)})
    others = listed + ["".join(rng.choices("abÿ", k=rng.randint(1, 8))) for _ in range(20)]
    index = SortedWords(listed)
    word, near = index.near(others)
    assert sorted(zip(word, near)) == [
        (i, j) for i, a in enumerate(others) for j, b in enumerate(listed) if one_edit_apart(a, b)]
    word, prefix = index.near(others, prefixes=True)
    assert sorted(zip(word, prefix)) == [
        (i, j) for i, a in enumerate(others) for j, b in enumerate(listed)
        if any(a[:n] == b or one_edit_apart(a[:n], b) for n in range(len(a) + 1))]


def test_an_edit_is_looked_for_beside_the_half_it_leaves():
    listed = ["bridge", "bridges", "fridge", "midge"]
    index = SortedWords(listed)
    places, backwards = index.backwards
    assert [listed[n] for n in places] == ["midge", "bridge", "fridge", "bridges"]
    # by the first letters "bri" only the ending can differ, by the last ones only the beginning
    ahead, back = (
        part._near([word], np.array([6]), np.array([3]))[1] for part, word in ((index, "bridge"), (backwards, "egdirb")))
    assert [listed[n] for n in ahead] == ["bridges"] and [listed[places[n]] for n in back] == ["fridge"]


@pytest.mark.parametrize("section_words", [7, 1 << 17])
def test_sections_lose_no_pair(spark, section_words):
    rng = random.Random(3)
    counts = {"".join(rng.choices("abcé", k=rng.randint(3, 7))): rng.randint(1, 40) for _ in range(400)}
    rows = near_words(spark.createDataFrame([*counts.items()], "word string, n long"), section_words).collect()
    want = {w: row for w, row in variants(counts, ratio=0).items() if row[1]}
    assert {(r.word, r.n_near, r.form, r.form_n) for r in rows} == {(w, *row[1:4]) for w, row in want.items()}
    assert len(rows) == len(want)


def test_variants_equal_those_of_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 50)
    rng = random.Random(9)
    texts = odd_texts()
    # a chain of forms, ties, letters outside A-Z and words that touch digits
    chain = {"bridgest": 900, "bridges": 80, "Bridge": 8, "brodge": 5, "ÉCLAIR": 9, "éclair": 60,
             "Éclair": 2, "naïve×": 5, "naïve": 30, "naïves": 30}
    found = [w for w, n in chain.items() for _ in range(n)]
    rng.shuffle(found)
    texts |= {100 + n: "1".join(found[n::9]) for n in range(9)}
    counts = Counter(w for t in texts.values() for w in spelling.WORD.findall((t or "").encode().lower().decode()))
    want = with_roots(variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 5}))
    rows = spelling_variants(table(spark, texts), min_letters=5).collect()
    assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == {(w, *row) for w, row in want.items()}
    assert len(rows) == len(want) and want["bridge"][4] == "bridgest"


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_variants(table(spark, {1: None, 2: "", 3: "1 2 3", 4: "rareword"}), min_count=2).collect() == []
