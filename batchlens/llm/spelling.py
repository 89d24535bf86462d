"""Group a corpus's words with the spelling they are probably meant to be.

Two words are near if one edit (a letter put in, left out or changed) makes
them equal. The vocabulary is kept as a sorted list, in which words that
share a prefix stand together. A word is compared with the list letter by
letter: the row of the edit matrix that belongs to a shared prefix is worked
out once for the whole range of words that have it, and a range is left as
soon as its prefix is more than one edit away. Of a row, only the three cells
around the diagonal can be one or less.

One edit leaves the first or the last half of a word as it is. So the words are
also sorted from their last letter to their first, and in both lists only those
that share a half with a word are compared with the rest of it.

The list is cut into sections of bounded length. The same comparison with the
prefixes that whole sections share tells which sections a word must visit.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import map_rows, utf8
from batchlens.session import materialize

#: A word: letters of Latin-1, so that each is one byte there.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
COUNTED = 1 << 17
#: Words of a section of the list, about.
SECTION_WORDS = 1 << 17
#: Letters by which a section's words are taken apart: at most 64 ** 3 openings.
OPENING = 3
#: Letters of the prefixes by which sections are known, at most.
SHARED = OPENING + 2
#: Words that are compared with a section at once.
AT_ONCE = 1 << 11

#: The three cells of a row as one number, each 0, 1 or 2 (more than one).
ROWS = list(product(range(3), repeat=3))
FIRST_ROW = ROWS.index((2, 0, 1))


def _next_row(row: tuple[int, int, int], same: tuple[int, int, int]) -> int:
    """The row after one more letter, from whether it equals the letters of
    the other word that stand before, on and after the diagonal."""
    before = min(row[1] + 1, row[0] + 1 - same[0], 2)
    on = min(row[2] + 1, before + 1, row[1] + 1 - same[1], 2)
    after = min(on + 1, row[2] + 1 - same[2], 2)
    return ROWS.index((before, on, after))


NEXT_ROW = np.array([[_next_row(row, same) for same in product((0, 1), repeat=3)] for row in ROWS], np.uint8)
CELLS = np.array(ROWS, np.uint8)
FEWEST = CELLS.min(axis=1)


def letters_of(words: list[str]) -> np.ndarray:
    """A row of letters for each word, with zeros after its end."""
    width = max(map(len, words), default=0) + 3
    return np.array([w.encode("latin-1") for w in words], f"S{width}").view(np.uint8).reshape(len(words), width)


class SortedWords:
    """A sorted list of words, or of prefixes, to compare others with."""

    def __init__(self, words: list[str]) -> None:
        self.letters = letters_of(words)
        unlike = self.letters[1:] != self.letters[:-1]
        # equal neighbours share all of their letters
        shared = np.where(unlike.any(axis=1), unlike.argmax(axis=1), self.letters.shape[1])
        self.shared = np.concatenate([[-1], shared, [-1]]) if words else np.zeros(1, int)

    @cached_property
    def backwards(self) -> tuple[np.ndarray, SortedWords]:
        """The sorted list of the words spelt backwards, after the place of each in this one."""
        words = self.letters.view(f"S{self.letters.shape[1]}")[:, 0]
        spelt = np.array([w[::-1] for w in words], words.dtype)
        places = np.argsort(spelt)
        return places, SortedWords([w.decode("latin-1") for w in spelt[places]])

    def near(self, words: list[str], prefixes: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``words``, place in the list) of all pairs that are
        exactly one edit apart. With ``prefixes``, of all pairs where the
        listed one is at most one edit away from how the word begins."""
        lengths = np.array([len(w) for w in words], np.int64)
        if prefixes:
            return self._near(words, lengths, np.zeros_like(lengths), prefixes)
        half, (places, backwards) = lengths // 2, self.backwards
        word, near = self._near(words, lengths, half)
        also, turned = backwards._near([w[::-1] for w in words], lengths, lengths - half)
        # some pairs share both halves
        size = max(len(places), 1)
        return np.divmod(np.union1d(word * size + near, also * size + places[turned]), size)

    def _near(self, words: list[str], lengths: np.ndarray, alike: np.ndarray,
              prefixes: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of ``near`` that have the first ``alike`` letters of each word in common."""
        others = np.pad(letters_of(words), ((0, 0), (1, self.letters.shape[1] + 3)))
        word, row = np.arange(len(words)), np.full(len(words), FIRST_ROW, np.uint8)
        starts, group = np.array([0, len(self.letters)]), np.zeros(len(words), np.int64)
        found = [(word[:0], word[:0])]
        for depth in range(self.letters.shape[1]):
            # each range is split by the letter that follows its prefix
            splits = self.shared <= depth
            parts, first = np.flatnonzero(splits), np.cumsum(splits)[starts] - 1
            count = first[group + 1] - first[group]
            turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            group = np.repeat(first[group], count) + turn
            word, row = np.repeat(word, count), np.repeat(row, count)
            letter = self.letters[parts[group], depth]
            ended = letter == 0
            if ended.any():
                ends, at, cell = word[ended], parts[group[ended]], lengths[word[ended]] - depth + 1
                hit = np.full(len(ends), True) if prefixes else (
                    (cell >= 0) & (cell <= 2) & (CELLS[row[ended], np.clip(cell, 0, 2)] == 1))
                found.append((ends[hit], at[hit]))
            same = [others[word, depth + n] == letter for n in range(3)]
            row = NEXT_ROW[row, same[0] * 4 + same[1] * 2 + same[2]]
            stays = ~ended & (FEWEST[row] <= (depth >= alike[word]))
            word, row, group, starts = word[stays], row[stays], group[stays], parts
            if not len(word):
                break
        return tuple(np.concatenate(side) for side in zip(*found))


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 1) -> DataFrame:
    """(word, n: long): how often each word occurs, A-Z in lower case. A null
    text has no words; repeated rows count each time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts: Counter[str] = Counter()

        def rows() -> dict:
            kept = [w for w in counts if len(w) >= min_letters]
            return {"word": pa.array(kept, pa.string()), "n": pa.array([counts[w] for w in kept], pa.int64())}

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED:
                    yield rows()
                    counts.clear()
        yield rows()

    return map_rows(docs.select(utf8(text_col)), "word string, n long", count).groupBy("word").agg(
        F.sum("n").alias("n"))


def _visits(listed: DataFrame) -> DataFrame:
    """(section, word): the sections that may hold words near each listed word.

    Sections are known by the prefixes that their words share. Words that
    differ in their first letters are taken apart, since a section in which
    they meet would share too little and be visited by every word. So there
    are at most as many prefixes as sections and openings together. Which
    ones are near is worked out once for neighbours that begin alike.
    """
    ends = listed.groupBy("section", F.left("word", F.lit(OPENING))).agg(
        F.min("word").alias("low"), F.max("word").alias("high")).collect()
    shared = sorted((os.path.commonprefix([r["low"], r["high"]])[:SHARED], r["section"]) for r in ends)
    sections, column = np.unique(np.array([section for _, section in shared], np.int64), return_inverse=True)
    distinct, first = np.unique([prefix for prefix, _ in shared], return_index=True)
    size, prefixes = np.diff([*first, len(shared)]), SortedWords(distinct.tolist())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.column(0).slice(at, AT_ONCE)
                # a prefix and one edit reach no further than this
                begins, like = np.unique([w[:SHARED + 1] for w in part.to_pylist()], return_inverse=True)
                begin, prefix = prefixes.near(begins.tolist(), prefixes=True)
                count = size[prefix]
                turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                visited = np.zeros((len(begins), len(sections)), bool)
                visited[np.repeat(begin, count), column[np.repeat(first[prefix], count) + turn]] = True
                word, section = visited[like].nonzero()
                yield {"section": sections[section], "word": part.take(pa.array(word))}

    return map_rows(listed.select("word"), "section long, word string", visit)


def near_words(words: DataFrame, section_words: int = SECTION_WORDS) -> DataFrame:
    """(word, n_near, form, form_n) for each of the distinct ``words`` (word,
    n) that has near ones: their number, and the most frequent of them, the
    first in code-point order among equals."""
    sections = 1 + words.count() // section_words
    listed = materialize(words.repartitionByRange(sections, "word").sortWithinPartitions("word").select(
        F.spark_partition_id().cast("long").alias("section"), "word", "n"), "word-list")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        section, known, counts, index = None, [], [], None
        for batch in batches:
            sections, ns = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            # a section's list comes before the words that visit it
            cuts = np.flatnonzero((np.diff(sections) != 0) | (np.diff(np.isnan(ns.astype(float))) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(sections)]):
                if a == b:
                    continue
                if sections[a] != section:
                    section, known, counts, index = sections[a], [], [], None
                part = batch.column(1).slice(a, b - a)
                if not np.isnan(ns[a]):
                    known += part.to_pylist()
                    counts.append(ns[a:b].astype(np.int64))
                    continue
                if index is None:
                    index, frequent = SortedWords(known), np.concatenate(counts)
                for at in range(0, len(part), AT_ONCE):
                    asked = part.slice(at, AT_ONCE)
                    word, near = index.near(asked.to_pylist())
                    order = np.lexsort((near, -frequent[near], word))
                    word, first, count = np.unique(word[order], return_index=True, return_counts=True)
                    best = near[order][first]
                    yield {"word": asked.take(pa.array(word)), "n_near": count,
                           "form": pa.array([known[i] for i in best], pa.string()), "form_n": frequent[best]}

    visits = _visits(listed).select("section", "word", F.lit(None).cast("long").alias("n"))
    met = listed.union(visits).repartition("section").sortWithinPartitions("section", F.col("n").isNull(), "word")
    found = map_rows(met, "word string, n_near long, form string, form_n long", compare)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form), where the root is
    the last of a word's form, that form's form and so on. Each turn doubles
    the steps taken. Forms grow in frequency, so there are few."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        roots = longer.drop("moved")


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5,
                      text_col: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root), one row for each word of at
    least ``min_letters`` letters that occurs ``min_count`` times or more.

    ``n_near`` counts the words of the result that are one edit away. The
    most frequent of these is the word's ``form`` if it occurs at least
    ``ratio`` times as often, else ``form`` and ``form_n`` are null. Among
    equally frequent ones, the first in code-point order is taken. ``root``
    follows the forms to the last, and is the word itself without a form. A
    group of variants has one root.

    Words are runs of Latin-1 letters, A-Z in lower case. Null and empty
    texts have none; repeated rows count each time. Without words, there are
    no rows.
    """
    words = materialize(word_counts(docs, text_col, min_letters).where(F.col("n") >= min_count), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    known = materialize(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form")).alias("form"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    return known.join(_roots(known.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
