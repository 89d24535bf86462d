"""Small corpora for the tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["an", "be", "co", "du", "el", "fi", "go", "hu", "in", "ja", "ko", "lu"]
SCHEMA = "doc_id long, text string, Id string, `row` int, places int, n_lines int, measured string, label int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def odd_texts(seed: int = 1) -> dict[int, str | None]:
    """Texts with copies, near copies, shared lines and passages, and with no
    words, no text, odd white space, letters of several bytes, and one that
    is far longer than the rest."""
    rng = random.Random(seed)
    texts: list[str | None] = [sentence(rng, rng.randint(1, 120)) for _ in range(40)]
    line, passage = "Read the terms of use below", sentence(rng, 45)
    texts += [
        None, None, "", " ", "\n\n", "\t \x0b\x0c\r\n", "one", "one two three", "ONE two THREE",
        f"{line}\nfirst of its kind\n{line}", f"  {line.upper()} \r\nsecond", f"x\n{line}\ty\n {line}",
        f"{sentence(rng, 9)} {passage} {sentence(rng, 7)}", f"{passage} end", f"start  {passage}\n{passage}",
        "É" * 12 + "\nÉcole  maternelle  là-bas", "é" * 12 + "\nécole", "the the " * 60, "the " * 50,
        "日本語のテキスト\n日本語のテキスト、長い行です\n", "日本語のテキスト、長い行です", "a\u0085b 　 c\x1c d  e   f \n g",
        "\n".join(sentence(rng, 12) for _ in range(4000)),
    ]
    base = sentence(rng, 200)
    texts += [base, base, base, base + " end", "new " + base, base.replace(" an ", " be ", 1), base.upper()]
    return dict(enumerate(texts, -3))


def table(spark: SparkSession, texts: dict[int, str | None], repeat: int = 0) -> DataFrame:
    """The texts as documents, with more columns whose names the operators
    use too. The first ``repeat`` rows come twice."""
    rows = [(i, t, "x", None, 1, 2, None, 3) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:repeat], SCHEMA).repartition(5)
