"""Fingerprints of texts that tell how alike they are in edit distance.

A text is a set of overlapping runs of 8 bytes, each with its number: how
often it has occurred up to there. A fingerprint has many places. For each,
one hash function picks the two least numbered runs, and the pair, in the
order in which it stands in the text, is hashed again. Two texts agree in a
place if they share both runs in the same order, which becomes rarer with
every edit, and also when parts of a text change places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.llm.words import utf8

RUN = 8
PLACES = 64
#: Hexadecimal digits of a place.
DIGITS = 4
#: Numbers that are hashed at once.
BLOCK = 1 << 16

#: A hash function for each place: it puts the numbers nearest to a mask, bit by bit, first.
MASKS = np.random.default_rng(5).integers(0, 1 << 32, PLACES, np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def numbered_runs(text: bytes) -> np.ndarray:
    """A hash of each run of bytes and its number, in text order. A shorter
    text is one run."""
    text = text.ljust(RUN, b"\0")
    runs = _mixed(np.ndarray((len(text) - RUN + 1,), "<u8", text, strides=(1,)).astype(np.uint64))
    # equal runs stand together in order of their places, which take the low bits
    low = np.uint64((1 << len(runs).bit_length()) - 1)
    ordered = np.sort((runs & ~low) | np.arange(len(runs), dtype=np.uint64))
    again = np.concatenate([[False], (ordered[1:] ^ ordered[:-1]) <= low])
    if again.any():
        at = np.arange(len(runs))
        number = at - np.maximum.accumulate(np.where(again, 0, at))
        later = (ordered[again] & low).astype(np.int64)
        runs[later] = _mixed(runs[later] + number[again].astype(np.uint64))
    return runs


def fingerprint_of(text: bytes) -> str:
    """The fingerprint of one text."""
    runs = numbered_runs(text)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    step = max(1, BLOCK // len(runs))
    pairs = []
    for at in range(0, PLACES, step):
        ranks = short ^ MASKS[at:at + step, None]
        rows, first = np.arange(len(ranks)), ranks.argmin(axis=1)
        ranks[rows, first] = np.uint32(0xFFFFFFFF)
        second = ranks.argmin(axis=1)
        pairs.append(np.sort([first, second], axis=0))
    earlier, later = runs[np.concatenate(pairs, axis=1)]
    return (_mixed(earlier * np.uint64(3) + later) >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


def fingerprint(text: str) -> Column:
    """Fingerprints of a text column, as strings of 256 hexadecimal digits.
    Equal texts have equal ones. A null text counts as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t) for t in texts], dtype=object)

    return of(utf8(text))


def likeness(a: str, b: str) -> Column:
    """The share, 0 to 1, of places in which two columns of fingerprints
    agree; null if either is."""
    places = F.sequence(F.lit(1), F.lit(PLACES * DIGITS), F.lit(DIGITS))
    equal = F.filter(places, lambda n: F.substring(F.col(a), n, F.lit(DIGITS)) == F.substring(F.col(b), n, F.lit(DIGITS)))
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.size(equal) / PLACES)
