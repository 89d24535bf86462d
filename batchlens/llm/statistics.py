"""Measurements of a document's text that rules and models judge by."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.llm.words import covered, utf8

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_distinct_words", "n_upper", "n_digits", "n_exclamations", "n_stops", "n_commas")
#: Words in a window that counts as repeated when it occurs again.
WINDOW = 8


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window found twice or more. ``numbers`` has equal
    numbers for equal words. Windows of 1, 2, 4... words get numbers of
    their own from the numbers of their halves, so none are confused."""
    size, span = len(numbers), 1
    if size <= window:
        return 0
    while span < window:
        step = min(span, window - span)
        pairs = numbers[:-step] * (numbers.max() + 1) + numbers[step:]
        numbers, counts = np.unique(pairs, return_inverse=True, return_counts=True)[1:]
        span += step
        if len(counts) == len(pairs):
            return 0
    return int(covered(np.flatnonzero(counts[numbers] > 1), window, size).sum())


def measures_of(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.split()
    joined = b"".join(words)
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words), len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace")),
        _count(joined, SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated_words(numbers),
        len(known), _count(joined, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _count(joined, b"0123456789"),
        _count(joined, b"!"), _count(joined, b"."), _count(joined, b","))


def measures(text: str) -> Column:
    """MEASURES of a text column as a struct of longs; a null text has the
    measures of an empty one, all 0."""

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measures_of(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return of(utf8(text))
