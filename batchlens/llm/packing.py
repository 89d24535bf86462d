"""Pack tokenised documents into training sequences, similar ones together.

Each document gets a vector (how often its tokens fall in each of a fixed
number of hashed classes), which is projected to three dimensions. A Hilbert
curve through this space gives documents that lie near each other nearby
places in one order. Sequences are filled along it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.tokens import encoder
from batchlens.llm.words import map_rows, utf8
from batchlens.session import materialize

CLASSES, DIMENSIONS, BITS = 512, 3, 16
#: Texts that a task encodes at once.
AT_ONCE = 1000


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each point (a row of whole numbers below 2**bits) on a
    Hilbert curve. From the coarsest cubes to the finest, each cube's own
    turn of the curve is undone, which leaves a Gray code of the place."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    key, gray = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            gray ^= axis >> bit & 1
            key = key << 1 | gray
    return key


def curve_places(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The Hilbert key of each document; ``ids`` holds all their tokens one
    after another, at least one each."""
    random = np.random.default_rng(11)
    sides = random.normal(size=(CLASSES, DIMENSIONS))
    classes = (ids.astype(np.uint32) * np.uint32(2654435769)) >> np.uint32(32 - CLASSES.bit_length() + 1)
    starts = np.cumsum(lengths) - lengths
    places = np.column_stack([np.add.reduceat(side[classes], starts) for side in sides.T]) / lengths[:, None]
    # a mean of n tokens spreads as 1 / sqrt(n); texts of a few hundred fill the cube
    inside = 1 / (1 + np.exp(-8 * places))
    return hilbert_key((inside * ((1 << BITS) - 1)).astype(np.int64))


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(id, ids: binary of 2 or 4 bytes a token, width: int, curve: long)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encodes = encoder(tokenizer_path)
        end = np.array([end_id], encodes.dtype).tobytes()
        for batch in batches:
            for n in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(n, AT_ONCE)
                ids = [found + end for found in encodes.encode(part.column(1).to_pylist())]
                lengths = np.array([len(i) for i in ids]) // encodes.dtype.itemsize
                yield {"id": part.column(0), "ids": ids,
                       "width": np.full(len(ids), encodes.dtype.itemsize, np.int32),
                       "curve": curve_places(np.frombuffer(b"".join(ids), encodes.dtype), lengths)}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text")),
                    f"id {kind}, ids binary, width int, curve long", encode)


def pack_sequences(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: (id, start, length, doc_tokens,
    sequence_id, offset: long, ids: binary).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers. A document ends with ``end_id``. ``start`` counts its tokens
    before the piece, ``offset`` those of its sequence. Documents are cut wherever a sequence is full, so
    only the last sequence of each task has room left. Sequence ids are
    unique, but not without gaps. A null or empty text is a document of its
    end token alone. Null ids stay null; repeated rows are packed as often
    as they occur.
    """
    # a stored table, since Spark reads it twice: for the curve's ranges, and to sort
    tokens = materialize(tokenized(docs, tokenizer_path, end_id, id_col, text_col), "tokens")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        at, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = []
            for n, (ids, width) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                start = 0
                while start < len(ids):
                    length = min(len(ids) - start, sequence_tokens - at % sequence_tokens)
                    rows.append((n, start, length, len(ids), first + at // sequence_tokens,
                                 at % sequence_tokens, ids[start:start + length].tobytes()))
                    start, at = start + length, at + length
            if rows:
                names = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids")
                owner, *columns = zip(*rows)
                yield {"id": batch.column(0).take(pa.array(owner))} | dict(zip(names, columns))

    kind = docs.schema[id_col].dataType.simpleString()
    # copies share a place on the curve, so a hash of the row splits large groups of them
    ordered = tokens.repartitionByRange("curve", F.xxhash64("id")).sortWithinPartitions("curve", F.xxhash64("id"))
    return map_rows(ordered.select("id", "ids", "width"), f"id {kind}, start long, length long, doc_tokens long, "
                    "sequence_id long, offset long, ids binary", fill).withColumnRenamed("id", id_col)
