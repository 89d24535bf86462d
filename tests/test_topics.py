"""Topics of made-up lines whose themes are known."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from batchlens.operators.topics import topic_mix, topic_vocabulary, topic_words

# themes of made-up words
THEMES = {theme: [theme + a + b for a in "abcdef" for b in "abcdefghij"] for theme in ("sea", "sky")}


def lines_of(rng: random.Random, file: str, sea: int, sky: int) -> list[tuple[str, str]]:
    """Lines on either theme, each with a word that all lines share."""
    return [(file, "The " + ", ".join(rng.choices(THEMES[theme], k=8)).title())
            for theme, n in (("sea", sea), ("sky", sky)) for _ in range(n)]


def test_themes_and_their_shares_are_found(spark):
    rng = random.Random(5)
    rows = lines_of(rng, "wet", 300, 0) + lines_of(rng, "dry", 0, 300) + lines_of(rng, "both", 450, 150)
    rows += [("wet", None), ("wet", ""), ("none", "12 34"), ("none", None), (None, "Seaaa seaab seaac")]
    found = topic_mix(spark.createDataFrame(rows, "file string, line string"), "line", "file", topics=2).collect()
    theme = {}
    for row in found:
        themes = {word[:3] for word in row.words}
        assert len(themes) == 1 and len(row.words) == 10
        theme[row.topic] = themes.pop()
    assert sorted(theme.values()) == ["sea", "sky"]
    share = {(r.file, theme[r.topic]): r.share for r in found}
    assert {file for file, _ in share} == {"wet", "dry", "both", None}
    for file, sea in (("wet", 1), ("dry", 0), ("both", 0.75)):
        assert share[file, "sea"] == pytest.approx(sea, abs=0.1)
        assert share[file, "sea"] + share[file, "sky"] == pytest.approx(1)


def test_vocabulary_leaves_out_common_and_single_words(spark):
    lines = [(f"all w{chr(97 + n % 15)} w{chr(97 + n % 15)} {'once' if n == 3 else 'All'}",) for n in range(60)]
    words = spark.createDataFrame(lines, "line string").select(topic_words(F.col("line")).alias("words"))
    assert topic_vocabulary(words, 99) == [f"w{chr(97 + n)}" for n in range(15)]
    assert topic_vocabulary(words, 2) == ["wa", "wb"]


def test_text_without_words_has_no_topics(spark):
    for rows in ([], [("a", None), ("a", "1 2")]):
        found = topic_mix(spark.createDataFrame(rows, "file string, line string"), "line", "file")
        assert found.columns == ["file", "topic", "share", "words"] and not found.collect()
