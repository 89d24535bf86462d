"""Quality rules and scores, benchmark passages, URL rules."""

from __future__ import annotations

import random

import plain
import pytest
from corpora import odd_texts, sentence, table
from pyspark.sql import functions as F

from batchlens.llm.classifier import isotonic, score_quality
from batchlens.llm.decontamination import find_benchmark_passages
from batchlens.llm.quality_rules import POLICIES, RULES, ablations, drop_low_quality, quality_ledger
from batchlens.llm.url_filters import UrlRule, judge_urls, site_rule, word_rule


def test_measurements_equal_plain_counts(spark):
    texts = odd_texts()
    rows = quality_ledger(table(spark, texts, repeat=9)).collect()
    assert len(rows) == len(texts) + 9
    for r in rows:
        want = plain.quality(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = r.failures & 1, r.failures >> 1 & 1
        assert failed == (want[0] < 20, 100 * want[4] > 30 * want[0])


def test_policies_and_ablations_follow_from_the_ledger(spark):
    good = sentence(random.Random(5), 80)
    texts = {1: good, 2: "too short", 3: good.upper(), 4: good.replace(" ", "# "), 5: None}
    docs = table(spark, texts)
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    assert {r.doc_id for r in drop_low_quality(docs, "base").collect()} == {1, 3, 4}
    found = {r.rule: (r.n_failed, r.n_only) for r in ablations(quality_ledger(docs)).collect()}
    assert set(found) == set(POLICIES["2026-1"]) == set(RULES)
    assert found["shouting"] == (1, 1) and found["many_symbols"] == (1, 1) and found["few_words"][0] == 2


def edited(words: list[str], rng: random.Random, n: int) -> list[str]:
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [sentence(rng, 1)] * rng.randint(0, 1)
    return words


def test_edited_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(3)
    items = {i: sentence(rng, rng.randint(10, 60)) for i in range(40)}
    texts, want = {}, {}
    for n in range(400):
        around = sentence(rng, 60).split()
        texts[n] = " ".join(around)
        if n % 2:
            item = rng.randrange(40)
            words = items[item].split()
            n_edits = rng.randint(0, len(words) // 5)
            texts[n] = " ".join(around[:20] + edited(words, rng, n_edits) + around[20:]).title()
            want[n, item] = n_edits
    bench = spark.createDataFrame([*items.items(), (90, None), (None, "x"), (91, "few words"), (1, items[1])],
                                  "item_id long, text string")
    rows = find_benchmark_passages(table(spark, texts), bench).collect()
    found = {(r.doc_id, r.item_id): r.distance for r in rows}
    assert len(rows) == len(found) and found.keys() <= want.keys()
    assert all(found[k] <= want[k] for k in found)
    assert all(k in found for k, n in want.items() if n == 0)
    assert len(found) >= 0.98 * len(want)


def test_passages_in_odd_texts_and_tables_without_rows(spark):
    texts = odd_texts()
    item = " ".join(texts[0].split()[:30])
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    rows = find_benchmark_passages(table(spark, texts | {99: f"a {item}", 100: item}, repeat=1), bench).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in rows} >= {(0, 7, 0), (99, 7, 0), (100, 7, 0)}
    assert find_benchmark_passages(table(spark, {}), bench).collect() == []
    assert find_benchmark_passages(table(spark, texts), bench.where("false")).collect() == []


def test_isotonic_pools_what_falls():
    assert isotonic([1, 0, 3, 2], [2, 2, 3, 4]).tolist() == [0.25, 0.25, 5 / 7, 5 / 7]


def test_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(8)
    texts = {n: sentence(rng, rng.randint(5, 90)) for n in range(600)}
    texts |= {n: t.replace(" ", "$ ") for n, t in texts.items() if n % 3 == 0} | {900: None, 901: "", 902: "x " * 9000}
    labels = spark.createDataFrame([(n, int(n % 3 > 0) if n % 50 else None) for n in range(600)],
                                   "doc_id long, quality int")
    scores = score_quality(table(spark, texts), labels, F.col("doc_id") % 4 != 2, F.col("doc_id") % 4 == 3)
    found = {r.doc_id: r.score for r in scores.collect()}
    assert found.keys() == texts.keys() and all(0 <= s <= 1 for s in found.values())
    held = [n for n in range(600) if n % 4 == 2]
    assert sum((found[n] >= 0.7) == (n % 3 > 0) for n in held) >= 0.95 * len(held)
    with pytest.raises(ValueError, match="labelled"):
        score_quality(table(spark, texts), labels.where("false"), F.lit(True), F.lit(False))
    assert score_quality(table(spark, {}), labels, F.lit(True), F.lit(False)).collect() == []
    raw = score_quality(table(spark, texts), labels, F.lit(True), F.lit(False)).collect()
    assert len(raw) == len(texts) and all(0 <= r.score <= 1 for r in raw)


URLS = {
    "http://NET/": ("net", "/", "net/", "block"),
    "https://a.example.net/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://a.example.net/en": ("a.example.net", "/en", "net/", "block"),
    "https://a.internet/": ("a.internet", "/", None, "allow"),
    "https://a.net": ("a.net", "", None, "allow"),
    "https://free-casino.org/fr/x": ("free-casino.org", "/fr/x", "org/fr/", "allow"),
    "https://free-casino.org/de/": ("free-casino.org", "/de/", "word:casino", "block"),
    "https://x.org/casino": ("x.org", "/casino", None, "allow"),
    "ftp://casinos.org?a#b": ("casinos.org", "", None, "allow"),
    "http://u/q://net/": ("u", "/q://net/", None, "allow"),
    "http://x/Zz9": ("x", "/Zz9", "any", "block"),
    "no scheme.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls_are_judged_by_the_longest_site_rule(spark):
    rules = [site_rule("block", "net"), site_rule("allow", "example.net", "/en/"), site_rule("allow", "org", "/fr/"),
             word_rule("casino"), UrlRule("any", "block", "Z[a-z]9$")]
    urls = list(URLS)
    pages = spark.createDataFrame([(n % len(urls), urls[n % len(urls)], "h", 1) for n in range(3 * len(urls))],
                                  "page_id long, url string, host string, token int")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == 3 * len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[urls[r.page_id]], urls[r.page_id]
    assert judge_urls(pages.where("false"), rules).collect() == []
