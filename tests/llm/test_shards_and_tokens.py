"""Shards, packed sequences, token files and the whole pipeline."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from corpora import odd_texts, sentence, table
from tokenizers import Tokenizer

import corpus_pipeline
from batchlens.llm.packing import hilbert_key, pack_sequences
from batchlens.llm.sharding import assign_shards, cuts, smallest_capacity
from batchlens.llm.token_files import EliasFano, read_token_files, write_token_files
from batchlens.llm.tokens import LETTERS, Encoder

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name: str, texts: dict[int, str | None]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_cuts_keep_to_the_smallest_capacity():
    rng = random.Random(2)
    for _ in range(200):
        sizes, shards = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))], rng.randint(1, 4)

        def largest(at):
            return max(sum(sizes[a:b]) for a, b in zip([0, *at], [*at, len(sizes)]))

        best = min(largest(at) for n in range(shards) for at in combinations(range(1, len(sizes)), n))
        assert smallest_capacity(sizes, shards) == best == largest(cuts(sizes, shards))


def test_shards_are_even_and_hold_copies_together(spark):
    rng = random.Random(4)
    # without the one text that is larger than an equal part by itself
    texts = {i: t for i, t in odd_texts().items() if len(t or "") < 10_000}
    texts |= {n: sentence(rng, rng.randint(1, 200)) for n in range(100, 3000)}
    texts |= {n: "the same text again and again " * 20 for n in range(5000, 6000)}
    rows = assign_shards(table(spark, texts, repeat=100), 8).collect()
    assert len(rows) == len(texts) + 100
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[texts[r.doc_id] or ""].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    own = next(iter(homes[texts[5000]]))
    rest = sorted(size for shard, size in sizes.items() if shard != own)
    assert len(sizes) == 8 and rest[-1] < 1.05 * rest[0]
    assert assign_shards(table(spark, {})).collect() == []


@pytest.mark.parametrize("name", TOKENIZERS)
def test_cached_words_give_the_same_ids(name):
    texts = {i: t or "" for i, t in odd_texts().items()}
    texts |= {900: "  two  spaces \n end ", 901: "it's <|endoftext|> é ́x Σας", 902: "a  b", 903: " lead"}
    encoder = Encoder(tokenizer_file(name))
    for _ in range(2):
        found = encoder.encode([t.encode() for t in texts.values()])
        assert [np.frombuffer(f, encoder.dtype).tolist() for f in found] == list(encoded(name, texts).values())


#: Made-up pieces: white space of all kinds, letters that change when normalised, special tokens.
PIECES = [" ", " ", " ", "\n", "\xa0", "\t", "\r\n", "\u3000", "\x1c", "\x85", "\u2028", ".", ",", "'s", "'", "İ", "ẞ", "Σ",
          "e\u0301", "\u0301", "ﬁ", "the", "Word", "BİLGİ", "12", "日本", "<|endoftext|>", "<|startoftext|>", "<|", "🙂", "\u200b", "\0"]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_random_texts_get_the_ids_of_the_plain_call(name):
    rng = random.Random(12)
    texts = ["".join(rng.choices(PIECES, weights=[9, 9, 9] + [1] * (len(PIECES) - 3), k=rng.randint(1, 9)))
             for _ in range(20_000)]
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file(name)), Encoder(tokenizer_file(name))
    found = encoder.encode([t.encode() for t in texts])
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


class NoTexts:
    """Stands in for a tokenizer that must not be given any text."""

    def encode_batch(self, texts: list[str], **_) -> list:
        assert texts == []
        return []

    encode_batch_fast = encode_batch


@pytest.mark.parametrize("name", TOKENIZERS)
def test_plain_words_go_straight_to_the_model(name):
    rng = random.Random(13)
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file(name)), Encoder(tokenizer_file(name))
    letters = [c for c in LETTERS if ord(c) in encoder.spelling]
    # made-up words, some with marks behind them, some at the start of a line
    words = ["".join(rng.choices(letters, k=rng.randint(1, 7)) + rng.choices("!#.,'$\"-_>/", k=rng.randint(0, 3)))
             for _ in range(20_000)]
    texts = ["\n".join([" ".join(words[n:n + 3]), words[n + 3]]) for n in range(0, len(words), 4)]
    encoder.tokenizer = NoTexts()
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_the_curve_visits_each_place_by_single_steps():
    points = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_key(points, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_hold_every_token_once(spark):
    texts = odd_texts()
    ids = encoded(TOKENIZERS[0], texts)
    rows = pack_sequences(table(spark, texts), tokenizer_file(TOKENIZERS[0]), 256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.doc_tokens == len(ids[r.doc_id]) + 1
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: sum((p for _, p in sorted(parts)), []) for i, parts in pieces.items()} == {
        i: [*own, 0] for i, own in ids.items()}
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert sum(sum(n for _, n in parts) < 256 for parts in sequences.values()) <= 8
    assert max(sum(n for _, n in parts) for parts in sequences.values()) == 256
    assert pack_sequences(table(spark, {}), tokenizer_file(TOKENIZERS[0])).collect() == []


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [2**40, 2**40 + 1], list(range(0, 9000, 7)), [1] * 600 + [10**6]])
def test_elias_fano_round_trip(values):
    stored = b"xy" + EliasFano.of(np.array(values, np.int64)).to_bytes() + b"z"
    read, end = EliasFano.read(stored, 2)
    assert end == len(stored) - 1 and read.all().tolist() == values
    assert [read[i] for i in range(len(values))] == values


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_token_files_round_trip(spark, scratch, coalesced):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    texts = odd_texts()
    ids = encoded(TOKENIZERS[1], texts)
    write_token_files(table(spark, texts, repeat=2), f"{scratch}/files", tokenizer_file(TOKENIZERS[1]), 2)
    rows = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*texts, *list(texts)[:2]])
    start = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]) + 1)
        assert np.frombuffer(r.ids, "<u4").tolist() == [*ids[r.doc_id], 2]
        start += r.n_tokens
    write_token_files(table(spark, {}), f"{scratch}/none", tokenizer_file(TOKENIZERS[1]), 2)
    assert read_token_files(spark, f"{scratch}/none").collect() == []
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_the_pipeline_keeps_one_good_copy(spark, scratch):
    rng = random.Random(6)
    good = {n: sentence(rng, 150) for n in range(20)}
    item = sentence(rng, 30)
    texts = good | {20: good[3], 21: f"{good[4]} end", 22: f"{sentence(rng, 50)} {item}", 23: "short", 24: None}
    docs = table(spark, texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        assert docs.columns == table(spark, {}).columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == kept[1] == set(range(23))
    # number 20 has lost its only line, and no other text is empty
    assert kept[2] == {*range(21), 22} and kept[3] == set(range(21))
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == kept[3]
