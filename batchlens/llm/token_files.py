"""Token files: documents' ids one after another, with a compact index.

A folder holds one file per task, in ascending order of document ids. A file
is a row of frames, and a frame holds, all little-endian:

- magic ``BLTF``, bytes per token (u32), documents, tokens, and the least
  document id (3 x 64 bit);
- the document ids less the least one, and the places where documents end,
  each as an Elias-Fano sequence;
- the token ids;
- the tokens of the file up to here (64 bit, big-endian) and a line feed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.llm.tokens import encoder
from batchlens.llm.words import map_rows, utf8

MAGIC = b"BLTF"
HEADER = struct.Struct("<4sIQQq")
TRAILER = struct.Struct(">Qc")
#: A frame is closed when it has this many tokens.
FRAME_TOKENS = 1 << 20
AT_ONCE = 1000
#: Words whose ids a process keeps, fewer than elsewhere, to leave room for frames.
KNOWN_WORDS = 1 << 19


class EliasFano:
    """A rising sequence of n numbers in about 2 + log2(largest / n) bits each.

    The low bits of each number are stored as they are. The high bits are a
    row of marks: number i sets bit (high part + i). The place of every
    256th mark is stored too, so that any number is found by reading a short
    stretch of marks.
    """

    SIZES = struct.Struct("<QBQ")
    STEP = 256

    def __init__(self, count: int, low_bits: int, low: np.ndarray, marks: np.ndarray, samples: np.ndarray) -> None:
        self.count, self.low_bits, self.low, self.marks, self.samples = count, low_bits, low, marks, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> places & np.uint64(1)).astype(np.uint8), bitorder="little")
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        marks = np.zeros(int(set_bits[-1]) + 1 if count else 0, np.uint8)
        marks[set_bits] = 1
        return cls(count, low_bits, low, np.packbits(marks, bitorder="little"), set_bits[::cls.STEP].astype("<u8"))

    def to_bytes(self) -> bytes:
        sizes = self.SIZES.pack(self.count, self.low_bits, len(self.marks))
        return sizes + self.low.tobytes() + self.marks.tobytes() + self.samples.tobytes()

    @classmethod
    def read(cls, data: bytes, at: int) -> tuple[EliasFano, int]:
        """The sequence stored at a place of ``data``, and where it ends."""
        count, low_bits, n_marks = cls.SIZES.unpack_from(data, at)
        at += cls.SIZES.size
        parts = []
        for kind, n in ((np.uint8, (count * low_bits + 7) // 8), (np.uint8, n_marks), ("<u8", -(-count // cls.STEP))):
            parts.append(np.frombuffer(data, kind, n, at))
            at += parts[-1].nbytes
        return cls(count, low_bits, *parts), at

    def _low(self, start: int, stop: int) -> np.ndarray:
        first, last = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[first // 8:(last + 7) // 8], bitorder="little")
        bits = bits[first % 8:first % 8 + last - first].reshape(stop - start, self.low_bits).astype(np.int64)
        return (bits << np.arange(self.low_bits)).sum(axis=1)

    def __getitem__(self, i: int) -> int:
        """Number ``i``, from the marks after the last sampled place."""
        byte = int(self.samples[i // self.STEP]) // 8
        ahead = i % self.STEP + int(np.unpackbits(
            self.marks[byte:byte + 1], count=int(self.samples[i // self.STEP]) % 8, bitorder="little").sum())
        while (here := int(np.bitwise_count(self.marks[byte]))) <= ahead:
            ahead, byte = ahead - here, byte + 1
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.marks[byte:byte + 1], bitorder="little"))[ahead])
        return (place - i << self.low_bits) + int(self._low(i, i + 1)[0])

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.marks, bitorder="little"))
        return (places - np.arange(self.count) << self.low_bits) + self._low(0, self.count)


def frame(doc_ids: list[int], ids: list[bytes], width: int, before: int) -> bytes:
    """A frame without its line feed; ``before`` counts the file's tokens so far."""
    ends = np.cumsum([len(i) // width for i in ids])
    tokens = int(ends[-1])
    return b"".join([
        HEADER.pack(MAGIC, width, len(ids), tokens, doc_ids[0]),
        EliasFano.of(np.array(doc_ids, np.int64).view(np.uint64) - np.array(doc_ids[:1], np.int64).view(np.uint64)
                     ).to_bytes(),
        EliasFano.of(ends).to_bytes(), *ids, struct.pack(">Q", before + tokens)])


def documents_in(file: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, where documents end, token ids) of each frame."""
    at = 0
    while at < len(file):
        magic, width, _, tokens, least = HEADER.unpack_from(file, at)
        if magic != MAGIC:
            raise ValueError(f"no token frame at byte {at}")
        doc_ids, at = EliasFano.read(file, at + HEADER.size)
        ends, at = EliasFano.read(file, at)
        yield doc_ids.all() + least, ends.all(), np.frombuffer(file, f"<u{width}", tokens, at)
        at += tokens * width + TRAILER.size


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every text, each followed by ``end_id``, to a
    new folder of token files.

    A null or empty text has its end token alone. Repeated rows are written
    as often as they occur. A row without an id can't be looked up and is
    not written. Without rows, the folder has no frames.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encodes = encoder(tokenizer_path, KNOWN_WORDS)
        width, end = encodes.dtype.itemsize, np.array([end_id], encodes.dtype).tobytes()
        doc_ids, ids, size, before = [], [], 0, 0
        for batch in batches:
            for n in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(n, AT_ONCE)
                doc_ids += part.column(0).to_pylist()
                ids += [found + end for found in encodes.encode(part.column(1).to_pylist())]
                size += sum(map(len, ids[-part.num_rows:])) // width
                if size >= FRAME_TOKENS:
                    yield {"frame": [frame(doc_ids, ids, width, before)]}
                    doc_ids, ids, size, before = [], [], 0, before + size
        if ids:
            yield {"frame": [frame(doc_ids, ids, width, before)]}

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text"))
    frames = map_rows(texts.repartitionByRange("id").sortWithinPartitions("id"), "frame binary", encode)
    # the text writer puts a string's bytes in the file as they are, and a line feed
    frames.select(F.col("frame").cast("string")).write.text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens: long, ids: binary) per document of a folder
    of token files. ``start`` counts the tokens of all documents before it,
    ``ids`` holds little-endian unsigned 32-bit numbers."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    part = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^part-(\d+)", 1).cast("long")
    total = F.conv(F.hex(F.expr(f"substring(content, -{TRAILER.size}, 8)")), 16, 10).cast("long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one short row for each file
    starts = files.select(part.alias("part"), total.alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start, file in zip(batch.column(0).to_pylist(), batch.column(1)):
                for doc_ids, ends, ids in documents_in(file.as_buffer()):
                    starts = np.concatenate([[0], ends[:-1]])
                    for n in range(0, len(ends), AT_ONCE):
                        spans = list(zip(starts[n:n + AT_ONCE], ends[n:n + AT_ONCE]))
                        yield {"doc_id": doc_ids[n:n + AT_ONCE], "start": starts[n:n + AT_ONCE] + start,
                               "n_tokens": [b - a for a, b in spans],
                               "ids": [ids[a:b].astype("<u4").tobytes() for a, b in spans]}
                    start += int(ends[-1])

    placed = files.select(part.alias("part"), "content").join(F.broadcast(starts), "part")
    return map_rows(placed.select("start", "content"), "doc_id long, start long, n_tokens long, ids binary", decode)
