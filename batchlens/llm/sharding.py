"""Deal documents into shards of nearly equal size, copies together.

Equal texts form a group that stays whole. Groups are ordered by a hash of
their text and gathered in cells, runs of this order of about 1/1024 of a
shard each, so that a fixed number of sizes decides the cuts, whatever the
size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.words import utf8
from batchlens.session import materialize

CELLS_PER_SHARD = 1024


def longest_run(sizes: list[int], start: int, capacity: int) -> int:
    """The end of the longest run of groups from ``start`` that fits."""
    while start < len(sizes) and sizes[start] <= capacity:
        capacity -= sizes[start]
        start += 1
    return start


def shards_needed(sizes: list[int], capacity: int) -> int:
    """How many shards of a capacity (at least the largest size) hold the
    groups in their order."""
    shards, at = 0, 0
    while at < len(sizes):
        at, shards = longest_run(sizes, at, capacity), shards + 1
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least shard capacity at which ``shards`` contiguous runs suffice."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if shards_needed(sizes, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard but the first starts. No shard exceeds the smallest
    feasible capacity; within it, a cut falls where the shard comes nearest
    to an equal part of what is left."""
    capacity = smallest_capacity(sizes, shards)
    # latest[k]: from here on, k shards hold the rest
    latest = [len(sizes)]
    backwards = sizes[::-1]
    for _ in range(shards):
        latest.append(len(sizes) - longest_run(backwards, len(sizes) - latest[-1], capacity))
    found, at, left = [], 0, sum(sizes)
    for after in range(shards - 1, 0, -1):
        share, used, end = left / (after + 1), 0, at
        last = longest_run(sizes, at, capacity)
        while end < last and (end < latest[after] or used + sizes[end] / 2 <= share):
            used += sizes[end]
            end += 1
        found.append(end)
        at, left = end, left - used
    return found


def shard_of_cell(sizes: dict[int, int], shards: int, cell: Column) -> Column:
    """The shard of each cell. A cell larger than an equal part of what is
    left gets a shard of its own; the others are cut in their order."""
    left, own = sum(sizes.values()), []
    for n in sorted(sizes, key=lambda c: (-sizes[c], c)):
        if len(own) == shards - 1 or sizes[n] * (shards - len(own)) <= left:
            break
        own.append(n)
        left -= sizes[n]
    rest = sorted(sizes.keys() - set(own))
    shard = F.lit(len(own))
    for cut in cuts([sizes[n] for n in rest], shards - len(own)):
        if cut < len(rest):
            shard = shard + (cell >= rest[cut]).cast("int")
    for at, n in enumerate(own):
        shard = F.when(cell == n, at).otherwise(shard)
    return shard.cast("int")


def numbered(rows: DataFrame, group: str, number: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    ``rows`` has a column ``row`` from ``monotonically_increasing_id``, whose
    upper bits name the task that made it. Rows are counted within a task
    first, so no task sees more of a large group than one task has made."""
    part = F.shiftright("row", 33)
    within = Window.partitionBy("part", group).orderBy("row")
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("part", part)
    starts = rows.groupBy("part", group).count().select(
        "part", group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    placed = rows.withColumn("within", F.row_number().over(within) - 1).join(starts, ["part", group])
    return placed.withColumn(number, F.col("start") + F.col("within")).drop(
        "part", "row", "within", "start")


def assign_shards(docs: DataFrame, shards: int = 16, cells_per_shard: int = CELLS_PER_SHARD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size: long, text_crc32: long, shard: int, slot: long) per row.

    A row's size is the bytes of its text plus 1 for a separator. Shards are
    numbered from 0 and are of nearly equal size; rows of equal text share a
    shard, which is larger if such a group exceeds an equal part. Slots
    number the rows of a shard from 0 without gaps. A null text is an empty
    one; repeated rows and null ids each take a slot of their own. With
    fewer groups than shards, some shards stay empty.
    """
    text = utf8(text_col)
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(shards * cells_per_shard)).cast("int").alias("cell"),
        F.monotonically_increasing_id().alias("row")), "sized-documents")
    sizes = {r["cell"]: r["size"] for r in sized.groupBy("cell").agg(F.sum("size").alias("size")).collect()}
    placed = sized.withColumn("shard", shard_of_cell(sizes, shards, F.col("cell"))).drop("cell")
    return numbered(placed, "shard", "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")
