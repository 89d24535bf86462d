"""Find passages of benchmark items in documents, small edits included.

Texts are compared word by word. The CGK embedding turns a window of words
into a longer sequence: it walks over the window, writes down the word it
stands on, and a coin that depends on that word and the step decides whether
it moves on. Windows a few edits apart fall into step again, so their
sequences agree in most places. Bit sampling then looks at a few places of
the sequence at a time: an item is a candidate for a window that agrees with
it in all places of one sample. An exact edit distance decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import map_rows, utf8

#: Lower-cases A-Z and makes a space of every ASCII character that is
#: neither a letter nor a digit.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Walks, and samples of PLACES places taken from each. Together they find
#: over 0.99 of the windows at a similarity of 0.8 (tests measure it).
WALKS, SAMPLES, PLACES = 12, 8, 2
GRAM = 3
#: Bytes of benchmark text that one search carries to every task.
BLOCK_BYTES = 16 << 20
FIELDS = "distance int, n_item_words int, start long"


def _moves(words: np.ndarray, walk: int, step: int) -> np.ndarray:
    """The coin of each word at one step of a walk: 0 or 1."""
    mixed = (words.astype(np.uint64) + np.uint64((walk << 20) + step << 32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(63)).astype(np.int64)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edits (words put in, left out or changed) between ``item``
    and any stretch of ``text``, and where that stretch ends."""
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for n, word in enumerate(item, 1):
        changed = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[n], changed]) - columns) + columns
    return int(row.min()), int(row.argmin())


class BenchmarkIndex:
    """Items by the places of their embeddings, for one block of items."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float, min_words: int) -> None:
        texts = [(i, t.translate(PLAIN).split()) for i, t in items]
        texts = [(i, words) for i, words in texts if len(words) >= min_words]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, words in texts for w in words}))}
        self.items = [(i, np.array([self.vocabulary[w] for w in words])) for i, words in texts]
        self.edits = [int(len(words) * (1 - similarity) + 1e-9) for _, words in texts]
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *(
            self._grams(w, np.arange(len(w) - GRAM + 1)) for _, w in self.items)]))
        self.seen = np.zeros(1_048_583, bool)  # a prime, so that triples spread
        self.seen[self.grams % len(self.seen)] = True
        # items of nearly equal length share a window: classes grow by an eighth
        self.classes: dict[int, list[int]] = defaultdict(list)
        for n, (_, words) in enumerate(self.items):
            self.classes[int(np.log(len(words)) / np.log(1.125))].append(n)
        self.tables = {c: self._tables(members) for c, members in self.classes.items()}

    def _grams(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A number for the triple of words at each place."""
        base = len(self.vocabulary) + 1
        return (words[places] * base + words[places + 1]) * base + words[places + 2]

    def _sampled(self, words: np.ndarray, starts: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """For each sample, a key of what the embeddings of the windows that
        begin at ``starts`` have in its places."""
        base = len(self.vocabulary) + 1
        for walk in range(WALKS):
            random = np.random.default_rng(walk)
            samples = random.integers(0, 2 * length - 1, (SAMPLES, PLACES))
            seen, at = {}, starts
            for step in range(samples.max() + 1):
                here = words[np.minimum(at, len(words) - 1)]
                if step in samples:
                    seen[step] = here
                at = at + _moves(here, walk, step)
            for sample in samples:
                key = np.zeros(len(starts), np.int64)
                for place in sample:
                    key = key * base + seen[place]
                yield key

    def _length(self, members: list[int]) -> int:
        return min(len(self.items[n][1]) for n in members)

    def _tables(self, members: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each sample, the members' keys in order, and the members."""
        words = np.concatenate([self.items[n][1] for n in members])
        lengths = np.array([len(self.items[n][1]) for n in members])
        tables = []
        for keys in self._sampled(words, np.cumsum(lengths) - lengths, self._length(members)):
            order = np.argsort(keys, kind="stable")
            tables.append((keys[order], np.array(members)[order]))
        return tables

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Where the items' word triples stand in the text. A small table by
        a hash of the triple rules most others out."""
        known = words < len(self.vocabulary)
        places = np.flatnonzero(known[:-2] & known[1:-1] & known[2:])
        grams = self._grams(words, places)
        places = places[self.seen[grams % len(self.seen)]]
        return places[np.isin(self._grams(words, places), self.grams)]

    def _worth_a_look(self, hits: np.ndarray, members: list[int]) -> np.ndarray:
        """Where windows begin that hold enough of the items' word triples.
        An edit spoils three triples at most, so no item is lost."""
        needed = min(max(1, len(self.items[n][1]) - GRAM + 1 - GRAM * self.edits[n]) for n in members)
        width = max(len(self.items[n][1]) + self.edits[n] for n in members)
        last = hits[:max(0, len(hits) - needed + 1)]
        first = np.maximum(hits[needed - 1:] - width + 1, 0)
        first, last = first[first <= last], last[first <= last]
        count = last - first + 1
        return np.unique(np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count))

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, start) pairs that agree in a sample, in order."""
        pairs = [np.zeros(0, np.int64)]
        hits = self._hits(words) if len(words) >= GRAM else pairs[0]
        for c, members in self.classes.items():
            starts = self._worth_a_look(hits, members)
            if not len(starts):
                continue
            for keys, (known_keys, owners) in zip(
                    self._sampled(words, starts, self._length(members)), self.tables[c]):
                first = np.searchsorted(known_keys, keys)
                count = np.searchsorted(known_keys, keys, "right") - first
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                pairs.append(np.unique(owners[np.repeat(first, count) + turn] * len(words) + np.repeat(starts, count)))
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(words)))

    def passages(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text's place in ``texts``, item id, distance, item's words, first
        word) for each item found in a text, at its closest match."""
        split = [t.translate(PLAIN).split() for t in texts]
        ends = np.cumsum([len(words) for words in split])
        known = map(self.vocabulary.get, chain.from_iterable(split), repeat(len(self.vocabulary)))
        flat = np.fromiter(known, np.int64, count=int(ends[-1]) if len(ends) else 0)
        items, starts = self.candidates(flat)
        owners = np.searchsorted(ends, starts, "right")
        # neighbouring starts of one item in one text are looked at together
        fresh = np.ones(len(items), bool)
        lengths = np.array([len(words) for _, words in self.items] or [0])
        fresh[1:] = (np.diff(items) > 0) | (np.diff(owners) > 0) | (np.diff(starts) > lengths[items[1:]])
        at = np.flatnonzero(fresh)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for a, b in zip(at, [*at[1:], len(items)]):
            n, owner = int(items[a]), int(owners[a])
            words, spare = self.items[n][1], self.edits[n]
            low = max(int(ends[owner]) - len(split[owner]), int(starts[a]) - spare - len(words) // 2)
            high = min(int(ends[owner]), int(starts[b - 1]) + 2 * len(words))
            if np.isin(words, flat[low:high]).sum() < len(words) - spare:
                continue  # too many of its words are missing for any match
            distance, end = edit_distance(words, flat[low:high])
            if distance <= spare:
                start = max(0, low + end - len(words) - int(ends[owner]) + len(split[owner]))
                best[owner, n] = min(best.get((owner, n), (distance, start)), (distance, start))
        for (owner, n), (distance, start) in sorted(best.items()):
            yield owner, self.items[n][0], distance, len(self.items[n][1]), start


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                            min_words: int = 8, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item id, distance, n_item_words, start) for each benchmark item
    that stands whole in a document.

    An item is found if at most a share 1 - ``similarity`` of its words must
    be edited to turn it into a stretch of the text; case (A-Z) and ASCII
    punctuation don't count. ``distance`` is the number of edits, ``start``
    the word of the text, from 0, where the closest match begins (give or
    take the edits). Items of fewer than ``min_words`` words, or without
    text or id, are not looked for, since such phrases occur by chance. A
    document without text holds none. A null document id stays null;
    repeated documents give repeated rows, repeated items one row.

    Every task gets the index of a block of items of a fixed size. A larger
    benchmark takes more passes over the documents.
    """
    bench = benchmark.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).cast("long").alias("item"), utf8(item_text_col).alias("text")).distinct()
    blocks = 1 + (bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
    found = None
    for block in range(blocks):
        items = bench.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = BenchmarkIndex([(r["item"], bytes(r["text"])) for r in items], similarity, min_words)

        def search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[dict]:
            for batch in batches:
                rows = list(index.passages(batch.column(1).to_pylist()))
                owner, item, distance, length, start = zip(*rows) if rows else [[]] * 5
                yield {"id": batch.column(0).take(pa.array(owner, pa.int64())), "item": pa.array(item, pa.int64()),
                       "distance": pa.array(distance, pa.int32()), "n_item_words": pa.array(length, pa.int32()),
                       "start": pa.array(start, pa.int64())}

        part = map_rows(texts, f"id {id_type.simpleString()}, item long, {FIELDS}", search)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
