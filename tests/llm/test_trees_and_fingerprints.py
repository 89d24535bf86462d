"""Conversation trees, and fingerprints for edit distance. All texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from corpora import odd_texts, sentence

from batchlens.llm import conversation_tree as trees
from batchlens.llm.conversation_tree import conversation_tree
from batchlens.llm.order_minhash import PLACES, fingerprint, fingerprint_of, likeness, numbered_runs

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string, depth int, parent long, Conv string"


def plain_tree(conversations: list[tuple[int, tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations):
        ends[turns].append(str(conv_id))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)

    def below(path: tuple) -> list[tuple]:
        return [p for p in members if p[:len(path)] == path]

    return {(
        ids[0], len(path), members[path[:-1]][0] if path else None, len(ids),
        sum(len(p) == len(path) + 1 for p in below(path)),
        sum(len(below(p)) == 1 for p in below(path)),
        sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below(path) if p),
        hashlib.sha256(",".join(ends[path]).encode()).hexdigest()) for path, ids in members.items()}


@pytest.mark.parametrize("range_ids", [4096, 3])
def test_the_tree_equals_one_of_plain_loops(spark, monkeypatch, range_ids):
    monkeypatch.setattr(trees, "RANGE_IDS", range_ids)
    rng = random.Random(2)
    turns = [("user", "Hello"), ("user", "Hellö"), ("", ""), ("user", ""), ("userHello", ""), ("bot", "x" * 5000)]
    conversations = [(n, tuple(rng.choices(turns, k=rng.choice([0, 1, 2, 3, 9])))) for n in range(-50, 250)]
    conversations += [(n, (turns[0], turns[5])) for n in range(300, 400)]
    conversations += [(500, (turns[0], *(("user", str(n)) for n in range(200))))]
    rows = [(i, [(r or None, t or None) for r, t in c] or rng.choice([None, []]), "p", 1, 2, "c") for i, c in conversations]
    rows.append((None, [("user", "no id")], "p", 1, 2, "c"))
    found = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert set(map(tuple, found)) == plain_tree(conversations) and len(found) == len(set(found))


def test_repeated_rows_and_no_rows(spark):
    again = spark.createDataFrame([(7, [("user", "ab")], "", 0, 0, "")] * 3, SCHEMA)
    root, leaf = sorted(conversation_tree(again).collect(), key=lambda r: r.depth)
    assert (root.n_convs, root.n_children, root.saved_bytes, root.parent_conv_id) == (3, 1, 4, None)
    assert (leaf.n_convs, leaf.n_children, leaf.saved_bytes, leaf.parent_conv_id) == (3, 0, 4, 7)
    assert leaf.ends_sha256 == hashlib.sha256(b"7,7,7").hexdigest()
    assert conversation_tree(again.where("false")).collect() == []


def share(a: str, b: str) -> float:
    size = len(a) // PLACES
    return sum(a[n:n + size] == b[n:n + size] for n in range(0, len(a), size)) / PLACES


def test_runs_are_numbered_by_occurrence():
    runs = numbered_runs(b"abcdefgh" * 3)
    assert len(runs) == 17 == len(set(runs))
    assert runs[0] == numbered_runs(b"abcdefgh")[0] and runs[8] == numbered_runs(b"abcdefgh--abcdefgh")[10]


def test_fingerprints_fall_with_edits_and_swaps():
    rng = random.Random(4)
    edited, swapped, other = [], [], []
    for _ in range(60):
        text = sentence(rng, 300)
        words = text.split()
        shares = []
        for edits in (0, 3, 30, 150):
            changed = list(words)
            for at in rng.sample(range(300), edits):
                changed[at] = sentence(rng, 1)
            shares.append(share(fingerprint_of(text.encode()), fingerprint_of(" ".join(changed).encode())))
        edited.append(shares)
        swapped.append(share(fingerprint_of(text.encode()), fingerprint_of(" ".join(words[150:] + words[:150]).encode())))
        other.append(share(fingerprint_of(text.encode()), fingerprint_of(sentence(rng, 300).encode())))
    same, few, some, many = np.mean(edited, axis=0)
    assert same == 1 and few > 0.85 and few > some > many > np.mean(other) and np.mean(other) < 0.05
    # all runs but a few are shared, but half of the pairs change their order
    assert 0.4 < np.mean(swapped) < 0.6


def test_columns_of_fingerprints(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, texts.get(i + 1)) for i, t in texts.items()], "id long, a string, b string")
    rows = docs.withColumns({"fa": fingerprint("a"), "fb": fingerprint("b")}).withColumns(
        {"ab": likeness("fa", "fb"), "aa": likeness("fa", "fa")}).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.fa == fingerprint_of((r.a or "").encode()) and len(r.fa) == 256
        assert r.aa == 1 and r.ab == share(r.fa, r.fb)
    assert docs.where("false").select(fingerprint("a")).collect() == []
