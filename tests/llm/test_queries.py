"""The corpus queries' own columns, from tables that the tests write, against plain loops."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import plain
import pytest
from corpora import odd_texts, sentence, table
from tokenizers import Tokenizer

from batchlens.llm import queries


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return odd_texts() | {200: "it\n\xa0\xa0is BİLGİ, <|endoftext|>"} | {n: sentence(rng, 60) for n in range(300, 340)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    table(spark, texts).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 2)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(rows, *columns: str) -> dict:
    found = {r[0]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ids_of(texts: dict, name: str, end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in texts.items()}


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {i: plain.fingerprint(t) for i, t in texts.items()}
    groups = plain.components(prints)
    rows = queries.near_duplicates(spark, folder).collect()
    assert by_id(rows, "fingerprint", "component_id") == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_shards(spark, folder, texts):
    rows = queries.balanced_shards(spark, folder).collect()
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert by_id(rows, "size", "text_crc32", "law", "grown_shard") == {
        i: (len(d) + 1, zlib.crc32(d), "bytes", None) for i, d in data.items()}
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[data[r.doc_id]].add(r.shard)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_lines_and_passages(spark, folder, texts):
    for query, want, columns in [
            (queries.repeated_lines, plain.without_repeated_lines(texts), ("n_lines", "n_dropped")),
            (queries.repeated_passages, plain.without_repeated_passages(texts), ("n_words", "n_removed"))]:
        found = by_id(query(spark, folder).collect(), *columns, "kept_sha256")
        assert found == {i: (a, b, sha256(text)) for i, (a, b, text) in want.items()}


def test_quality_measurements_and_verdicts(spark, folder, texts):
    rows = queries.quality_verdicts(spark, folder).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = {i: plain.quality(t) for i, t in texts.items()}
    assert by_id(rows, *names, "base_failed") == {
        i: (*w, w[0] < 20 or 100 * w[4] > 30 * w[0]) for i, w in want.items()}
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_scores_and_held_out_documents(spark, folder, texts):
    rows = queries.quality_scores(spark, folder).collect()
    assert by_id(rows, "held_out") == {i: (zlib.crc32(str(i).encode()) % 4 == 2,) for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_packed_pieces(spark, folder, texts):
    ids, pieces, sequences = ids_of(texts, "byte_bpe_50k.json", 0), defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start:r.start + r.length])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, size in [*((sorted(p), len(ids[i])) for i, p in pieces.items()), *((sorted(p), None) for p in sequences.values())]:
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) == (size or min(1024, sum(n for _, n in parts)))
    assert pieces.keys() == texts.keys()


def test_token_offsets(spark, folder, texts):
    want, start = {}, 0
    for i, ids in sorted(ids_of(texts, "word_bpe_49k.json", 2).items()):
        want[i] = start, len(ids), checksum(ids)
        start += len(ids)
    assert by_id(queries.token_offsets(spark, folder).collect(), "start", "n_tokens", "ids_crc32") == want


def test_url_verdicts(spark, tmp_path):
    rng = random.Random(5)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    hosts = ["net", "x.NET", "example.net", "a.example.net", "badexample.net", "example.com", "w.example.com", "org", "b.org", "borg"]
    urls = [None, "", "example.net/en/", "://", *(
        f"{rng.choice(['http', 'HTTPS', 'a?b'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/de/x', '/fr/', '/fr', '/EN/'])}"
        f"{rng.choice(['', '?q=/en/', '#/fr/', '/://z'])}" for _ in range(400))]
    spark.createDataFrame([*enumerate(urls)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    want = {}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.translate(plain.LOWER)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want[i] = (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert by_id(queries.url_verdicts(spark, str(tmp_path)).collect(), "host", "path", "rule", "verdict") == want
