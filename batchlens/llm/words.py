"""Small helpers shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters. UTF-8 never uses their bytes inside another character, so the
operators split and compare words as bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def utf8(text: str) -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names
    are compared without regard to case, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, schema: str,
             function: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]) -> DataFrame:
    """``mapInArrow`` for a function that yields columns as a dict of arrays."""
    names = [field.split()[0] for field in schema.split(", ")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(source):
            yield pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], names=names)

    return df.mapInArrow(batches, schema)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def covered(starts: np.ndarray, width: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in an interval that begins at one of
    ``starts`` and is ``width`` places long."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0
