"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, that is 8 bytes at 8 places. Two fingerprints
with at most d differing bits share at least 8 - d of these bytes. The index
therefore maps positional bytes to fingerprints, and a pair is a candidate
only if the two share that many.

A list for one byte at one place would hold 1/256 of all fingerprints.
The lists are instead kept for three places at once: 20 of the 56 triples
are enough for any four shared places to contain one of them whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import connected_components
from batchlens.llm.words import map_rows, utf8
from batchlens.session import materialize

BYTES = 8
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Lists longer than this are not compared pair by pair.
LONGEST_LIST = 8192


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], 42)
             for a, b in zip(first[at:at + BLOCK], last[at:at + BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a long, from its shingles of lower-case
    words (A-Z only are lowered), repeats included. A text of fewer words is
    one shingle; a text without words, or null, has fingerprint 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return of(utf8(text))


def indexed_places() -> list[tuple[int, int, int]]:
    """Triples of byte places such that any four places contain one.

    The places form a ring of three groups. A triple is indexed if it lies
    in one group, or has two places in a group and one in the next."""
    group = [place * 3 // BYTES for place in range(BYTES)]

    def kept(triple: tuple[int, int, int]) -> bool:
        n = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in n or any(n[g] == 2 and n[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(BYTES), 3) if kept(t)]


def _postings(fingerprints: DataFrame) -> DataFrame:
    """(list, fingerprint): the lists in which each fingerprint stands."""
    def byte(place: int) -> Column:
        return F.shiftrightunsigned("fingerprint", 8 * place).bitwiseAND(F.lit(255))

    lists = [F.lit(n << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)
             for n, (a, b, c) in enumerate(indexed_places())]
    return fingerprints.select(F.explode(F.array(*lists)).alias("list"), "fingerprint")


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows sorted by list, dealt anew so that no list is spread over two."""
    lists, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        lists = np.concatenate([lists, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if not len(lists):
            continue
        cut = np.searchsorted(lists, lists[-1])
        if cut:
            yield lists[:cut], prints[:cut]
            lists, prints = lists[cut:], prints[cut:]
    if len(lists):
        yield lists, prints


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; root holds each member's set."""
    while True:
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        if (high == low).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def linked_in_lists(lists: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each row, a row of its list that links lead to (itself if none)."""
    root = np.arange(len(lists))
    left, step = np.arange(len(lists)), 0
    while len(left):
        step += 1
        left = left[left + step < len(lists)]
        left = left[lists[left] == lists[left + step]]
        unlike = prints[left] ^ prints[left + step]
        shared = (unlike.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= BYTES - max_distance)
        near = left[near[np.bitwise_count(unlike[near]) <= max_distance]]
        if len(near):
            root = _unite(root, near, near + step)
    return root


def _links_of_long_lists(postings: DataFrame, max_distance: int) -> DataFrame:
    """Links within lists too long to compare all pairs.

    Two fingerprints are at most d bits apart exactly if some point lies
    within d/2 bits (rounded down) of one and d/2 (rounded up) of the other.
    So every fingerprint visits the points around it, and those that meet at
    a point are linked with the least that came by the shorter way. The work
    grows with the length of the list, not with its square.
    """
    near, far = max_distance // 2, -(-max_distance // 2)
    places = indexed_places()
    flips = []
    for triple in places:
        free = [8 * p + bit for p in range(BYTES) if p not in triple for bit in range(8)]
        masks = [sum(1 << b for b in c) for n in range(far + 1) for c in combinations(free, n)]
        flips.append(np.array(masks, np.uint64).view(np.int64))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at, x in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy()):
                masks = flips[at >> 24]
                yield {"list": np.full(len(masks), at), "point": masks ^ x,
                       "fingerprint": np.full(len(masks), x),
                       "bits": np.bitwise_count(masks.view(np.uint64)).astype(np.int32)}

    visits = map_rows(postings.select("list", "fingerprint"),
                      "list long, point long, fingerprint long, bits int", visit)
    hubs = visits.groupBy("list", "point").agg(
        F.min(F.when(F.col("bits") <= near, F.col("fingerprint"))).alias("hub"),
        F.count("*").alias("n")).where("n > 1 and hub is not null")
    return visits.join(hubs, ["list", "point"]).where("fingerprint != hub").select(
        F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct()


def near_fingerprints(fingerprints: DataFrame, max_distance: int = 4,
                      longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links (a, b) that connect the same distinct fingerprints (column
    ``fingerprint``: long) as all pairs with at most ``max_distance``
    differing bits would. At most one link per fingerprint and list comes
    out, however many pairs a group of copies has."""
    if not 0 <= max_distance <= 4:
        raise ValueError("the index finds pairs with 0 to 4 differing bits")
    postings = _postings(fingerprints)
    long_lists = postings.groupBy("list").count().where(F.col("count") > longest_list)
    long_lists = materialize(long_lists.select("list"), "long-lists")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for lists, prints in _whole_lists(batches):
            root = linked_in_lists(lists, prints, max_distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield {"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)}

    short = postings.join(long_lists, "list", "left_anti").select("list", "fingerprint")
    links = map_rows(short.repartition("list").sortWithinPartitions("list"), "a long, b long", compare)
    if long_lists.isEmpty():
        return links
    return links.union(_links_of_long_lists(postings.join(long_lists, "list", "left_semi"), max_distance))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint: long, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``max_distance``
    bits; component_id is the smallest id that links lead to. Texts without
    words share fingerprint 0 and link like any others. Repeated rows come
    out as often as they came in. A null id stays null and names no group
    unless the group has no other id, whose component_id is then null.
    """
    prints = materialize(docs.select(
        F.col(id_col), fingerprint(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct")
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_distance))
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
