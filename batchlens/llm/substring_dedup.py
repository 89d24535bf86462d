"""Remove passages that stand earlier in the corpus, whatever surrounds them.

The unit is a window of consecutive words. Most windows occur once, so a
count-min sketch first finds those that may occur again; it may count too
many, never too few. Only these are compared exactly.

A window is counted by its anchor, the least hash among the runs of 8 words
in it. Equal windows have equal anchors, and neighbouring windows mostly
share theirs, which leaves about a seventh as many to count. Neighbouring
windows travel together as a chunk, cut at some anchors, and a chunk that
stands whole in an earlier document is settled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import covered, map_rows, sliding, utf8
from batchlens.session import materialize

ANCHOR_WORDS = 8
#: Rows of the sketch: an anchor is taken for repeated if all of its cells are.
DEPTH = 2
#: Cells of a sketch row for each byte of text, and at most. All rows' bits, 64
#: MB at most, are sent to every task. A corpus that needs more cells still
#: gets the same result, but more windows pass the sketch.
CELLS_PER_BYTE, MOST_CELLS = 0.15, 1 << 28
#: One in so many anchors starts a chunk.
CHUNK_ANCHORS = 4
#: Cells that one task adds up at a time.
BLOCK_CELLS = 1 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def _mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[seed]
    return values ^ (values >> np.uint64(29))


def run_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``width`` neighbouring words, from the words' hashes.
    Each turn makes the hash of a longer run from two overlapping ones."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = _mixed(hashes[:-step] * _ODD[1] + _mixed(hashes[step:], seed), seed)
        span += step
    return hashes


def word_hashes(text: bytes) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in text.split()], np.uint64)


def anchors_of_windows(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and each anchor once for every place in the
    text where it stands."""
    runs = run_hashes(hashes, min(ANCHOR_WORDS, width))
    span = width - min(ANCHOR_WORDS, width) + 1
    least = sliding(runs, span, np.minimum)
    padded = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    return least, runs[sliding(padded, span, np.maximum) == runs]


def cells_of(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in each row of the sketch; rows follow one
    another in one numbering."""
    return [(_mixed(anchors, row + 1) % np.uint64(cells)).astype(np.int64) + row * cells for row in range(DEPTH)]


def repeated_cells(texts: DataFrame, width: int, cells: int) -> np.ndarray:
    """One bit per cell of the sketch: whether two anchors or more fell in.

    Each task sends a block's cells that it has met, those met again twice.
    The blocks of all tasks are added up in parallel; their bits, a fixed
    number, come to the driver.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = [anchors_of_windows(h, width)[1] for t in batch.column(1).to_pylist()
                     if len(h := word_hashes(t)) >= width]
            if not found:
                continue
            met, counts = np.unique(np.concatenate(cells_of(np.concatenate(found), cells)), return_counts=True)
            blocks, starts = np.unique(met // BLOCK_CELLS, return_index=True)
            once, again = (met % BLOCK_CELLS).astype("<u4"), (met[counts > 1] % BLOCK_CELLS).astype("<u4")
            cuts = np.searchsorted(met[counts > 1] // BLOCK_CELLS, blocks)
            yield {"block": blocks, "cells": [
                a.tobytes() + b.tobytes() for a, b in zip(np.split(once, starts[1:]), np.split(again, cuts[1:]))]}

    def add(parts: pa.Table) -> pa.Table:
        counts = np.zeros(BLOCK_CELLS, np.uint8)
        for part in parts.column("cells"):
            # a part has no cell more than twice, so the counts never overflow
            np.add.at(counts, np.frombuffer(part.as_buffer(), "<u4"), 1)
            np.minimum(counts, 2, out=counts)
        return pa.table({"block": parts.column("block")[:1], "bits": [np.packbits(counts > 1).tobytes()]})

    parts = map_rows(texts, "block long, cells binary", sketch)
    bits = np.zeros(-(-DEPTH * cells // BLOCK_CELLS) * BLOCK_CELLS // 8, np.uint8)
    for row in parts.groupBy("block").applyInArrow(add, "block long, bits binary").toLocalIterator():
        at = row["block"] * BLOCK_CELLS // 8
        bits[at:at + BLOCK_CELLS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def maybe_repeated(anchors: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    """Whether the sketch counts each anchor twice or more."""
    found = np.ones(len(anchors), bool)
    for cell in cells_of(anchors, cells):
        found &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def chunks_of(text: bytes, width: int, bits: np.ndarray,
              cells: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start, length, windows, marks) of each chunk of neighbouring windows
    that may be repeated. Windows are 64-bit hashes. A mark is 32 bits of the
    window's anchor, a hash of other words with other constants, so that two
    windows taken for equal agree in 96 bits. Neighbours mostly share their
    mark, which compresses well. Chunks of windows that stand earlier in the
    same text have no lists, since they need no comparison."""
    hashes = word_hashes(text)
    if len(hashes) < width:
        return
    anchors = anchors_of_windows(hashes, width)[0]
    places = np.flatnonzero(maybe_repeated(anchors, bits, cells))
    if not len(places):
        return
    windows = run_hashes(hashes, width, 2)[places]
    marks = (anchors[places] >> np.uint64(32)).astype(np.uint32).view(np.int32)
    first = np.zeros(len(places), bool)
    first[np.unique(windows, return_index=True)[1]] = True
    anchors = anchors[places]
    cut = (anchors[1:] != anchors[:-1]) & (anchors[1:] % np.uint64(CHUNK_ANCHORS) == 0)
    new = np.flatnonzero((np.diff(places) > 1) | cut | (first[1:] != first[:-1])) + 1
    signed = windows.view(np.int64)
    for a, b in zip([0, *new], [*new, len(places)]):
        end = b if first[a] else a
        yield int(places[a]), int(b - a), signed[a:end], marks[a:end]


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """The keys that several ids have, with the smallest of these (first)."""
    return rows.groupBy(*key).agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").drop("last")


def repeated_passages(texts: DataFrame, width: int) -> DataFrame:
    """(id, start, length) of runs of windows that each stand earlier: in a
    document with a smaller id, or before in the same one. ``texts`` has id
    and text (binary)."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cells = int(min(MOST_CELLS, max(BLOCK_CELLS, size * CELLS_PER_BYTE)))
    bits = repeated_cells(texts, width, cells)
    kind = texts.schema["id"].dataType

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = [(n, *chunk) for n, text in enumerate(batch.column(1).to_pylist())
                    for chunk in chunks_of(text, width, bits, cells)]
            if rows:
                owner, start, length, windows, marks = zip(*rows)
                yield {"id": batch.column(0).take(pa.array(owner)), "start": pa.array(start, pa.int32()),
                       "length": pa.array(length, pa.int32()),
                       "windows": pa.array(windows, pa.list_(pa.int64())),
                       "marks": pa.array(marks, pa.list_(pa.int32()))}

    chunks = materialize(map_rows(texts, f"id {kind.simpleString()}, start int, length int, "
                                  "windows array<bigint>, marks array<int>", find), "chunks")
    within = chunks.where(F.size("windows") == 0).select("id", "start", "length")
    across = chunks.where(F.size("windows") > 0).withColumns(
        {"h1": F.xxhash64("windows"), "h2": F.xxhash64(F.lit(1), "windows")})
    # Owners are tables of their own, since Spark splits a passage that very
    # many documents hold only if neither side of the join is an aggregate.
    owners = materialize(_shared(across, "h1", "h2"), "chunk-owners")
    owned = materialize(across.drop("length").join(owners, ["h1", "h2"], "left").select(
        "id", "start", F.size("windows").alias("length"),
        *[F.when(F.coalesce(F.col("id") == F.col("first"), F.lit(True)), F.col(c)).alias(c)
          for c in ("windows", "marks")]), "owned-chunks")
    whole = owned.where("windows is null").select("id", "start", "length")
    single = owned.where("windows is not null").select(
        "id", F.posexplode(F.arrays_zip("windows", "marks")).alias("place", "window"), "start").select(
        "id", (F.col("start") + F.col("place")).alias("start"), "window.*")
    earliest = materialize(_shared(single, "windows", "marks"), "window-owners")
    parted = single.join(earliest, ["windows", "marks"]).where("id > first").select(
        "id", "start", F.lit(1).alias("length"))
    return within.union(whole).union(parted)


def drop_repeated_passages(docs: DataFrame, window_words: int = 20, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed: long) for every row of ``docs``.

    A word goes if it lies in a run of ``window_words`` words that also
    starts earlier: in a document with a smaller id, or before in the same
    one. Runs are judged on the texts as they came in. The words that stay
    are joined by single spaces. A null or empty text becomes empty. Rows
    that share an id are copies of one document and get the same result. A
    row whose id is null keeps its words and doesn't count.

    Runs are compared by 96 bits of hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    passages = repeated_passages(texts.where("id is not null"), window_words).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, starts, lengths in zip(*(batch.column(n).to_pylist() for n in (1, 2, 3))):
                words = text.split()
                if starts:
                    gone = covered(np.array(starts), np.array(lengths) + window_words - 1, len(words))
                    kept.append(b" ".join([words[n] for n in np.flatnonzero(~gone)]))
                    removed.append(int(gone.sum()))
                else:
                    kept.append(b" ".join(words))
                    removed.append(0)
                sizes.append(len(words))
            yield {"id": batch.column(0), "text": kept, "n_words": pa.array(sizes, pa.int64()),
                   "n_removed": pa.array(removed, pa.int64())}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts.join(passages, "id", "left"), f"id {kind}, text binary, n_words long, n_removed long",
                    cut).select(F.col("id").alias(id_col), F.col("text").cast("string").alias(text_col),
                                "n_words", "n_removed")
