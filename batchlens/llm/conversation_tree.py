"""A tree of the turns that conversations begin with.

A node stands for a sequence of turns, and every conversation that starts
with it is a member. A model that keeps its state at a node reads the turns
up to there once for all members.

The tree is peeled from its deepest level. There, conversations of equal
turns are one node. Cut by their last turn, these nodes meet the
conversations that end one turn earlier, and all that are now equal are put
together, with sums of what lies below them. A level is thus found and
measured in one step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import map_rows
from batchlens.session import materialize, run_folder

PATH = "array<struct<h1:bigint,h2:bigint,n_bytes:int>>"
#: Ids of so wide a range are listed in one row.
RANGE_IDS = 4096


def _turn(turn: Column) -> Column:
    """A turn as two hashes of its role and text, and the text's bytes."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    return F.struct(F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
                    F.octet_length(text).alias("n_bytes"))


@dataclass
class _Ended:
    """Conversations of equal turns, met in order of their ids."""

    key: tuple[int, int]
    path: pa.Array
    first: int
    n_convs: int = 0
    ids: hashlib._Hash = field(default_factory=hashlib.sha256)

    def add(self, ids: list[int]) -> None:
        self.ids.update(("," * (self.n_convs > 0) + ",".join(map(str, ids))).encode())
        self.n_convs += len(ids)


def ended_conversations(paths: DataFrame) -> DataFrame:
    """(path, conv_id, n_convs, ends_sha256) for each distinct path of
    ``paths`` (id, path): its smallest id, the number of ids, and a digest of
    all ids in ascending order.

    A digest needs its ids one after another. They are listed in short rows
    first, in parallel, so that the task that reads them has few rows even
    for a path that very many conversations take.
    """
    lists = paths.groupBy("path", F.floor(F.col("id") / RANGE_IDS).alias("range")).agg(
        F.sort_array(F.collect_list("id")).alias("ids")).select(
        F.xxhash64("path").alias("k1"), F.xxhash64(F.lit(1), "path").alias("k2"), "range", "path", "ids")

    def rows(ended: list[_Ended]) -> dict:
        return {"path": pa.concat_arrays([e.path for e in ended]), "conv_id": [e.first for e in ended],
                "n_convs": [e.n_convs for e in ended], "ends_sha256": [e.ids.hexdigest() for e in ended]}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        ended: list[_Ended] = []
        for batch in batches:
            k1, k2, ids = (batch.column(n).to_pylist() for n in ("k1", "k2", "ids"))
            for n, key in enumerate(zip(k1, k2)):
                if not ended or ended[-1].key != key:
                    ended.append(_Ended(key, batch.column("path").slice(n, 1), ids[n][0]))
                ended[-1].add(ids[n])
            if len(ended) > 1:
                yield rows(ended[:-1])
                del ended[:-1]
        if ended:
            yield rows(ended)

    ordered = lists.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "range")
    return map_rows(ordered, f"path {PATH}, conv_id long, n_convs long, ends_sha256 string", digest)


def _saved(at: str) -> Column:
    """What members but the first save from turn ``at`` of ``whole`` on."""
    rest = F.slice("whole", F.col(at), F.size("whole"))
    return (F.col("n_convs") - 1) * F.aggregate(rest, F.lit(0).cast("long"), lambda sum_, turn: sum_ + turn["n_bytes"])


def _cut_own_turns(ended: DataFrame) -> DataFrame:
    """Paths without the last turns that no other path reaches, so that very
    long conversations don't add levels.

    The beginnings of 1, 2, 4, 8... turns are counted. A path is cut after
    the first that it alone has. (path, depth, conv_id, n_convs, ends_sha256,
    n_children, n_leaves, saved_bytes) describe what is left, ``whole`` and
    ``own_ends`` the path as it was and the digest at its end.
    """
    sizes = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size("path"))).cast("int")),
                        lambda n: F.pow(F.lit(2), n).cast("int"))
    # two paths that meet by chance in a hash are only cut later
    starts = ended.where(F.size("path") > 0).select("conv_id", F.xxhash64("path").alias("id"), F.explode(F.transform(
        sizes, lambda n: F.struct(n.alias("size"), F.xxhash64(F.slice("path", F.lit(1), n)).alias("start")))).alias("s"))
    alone = starts.groupBy("s").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.min("id").alias("id"))
    first = alone.where("n = 1").groupBy("conv_id", "id").agg(F.min("s.size").alias("depth"))
    cut = ended.withColumn("id", F.xxhash64("path")).join(first, ["conv_id", "id"], "left").withColumns({
        "whole": F.col("path"), "own_ends": F.col("ends_sha256"),
        "depth": F.coalesce("depth", F.size("path"))}).withColumn("next", F.col("depth") + 1)
    shorter = F.col("depth") < F.size("whole")
    return cut.select(
        F.slice("whole", F.lit(1), F.col("depth")).alias("path"), "depth", "conv_id", "n_convs",
        F.when(~shorter, F.col("ends_sha256")).alias("ends_sha256"), shorter.cast("long").alias("n_children"),
        shorter.cast("long").alias("n_leaves"), _saved("next").alias("saved_bytes"), "whole", "own_ends")


def conversation_tree(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node: (conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_bytes: long, ends_sha256: string).

    ``conversations`` has an id (long) and the turns, an array of structs
    with ``role`` and ``text``. A node at depth d is a sequence of d turns
    that some conversation starts with. ``conv_id`` is its smallest member,
    whose first d turns are the node's; ``parent_conv_id`` is that of its
    parent, null for the root. ``n_leaves`` counts the nodes without children
    at or below it. ``saved_bytes`` adds up, at or below it, the text that
    all members but the first need not have read again. ``ends_sha256``
    digests the ids of the members that end there, ascending and joined by
    commas, to compare trees by.

    Null roles and texts count as empty ones, null turns as no turns. Such a
    conversation ends at the root. Rows without id are left out; repeated
    rows count as conversations of their own. Without conversations there is
    no root. Every level that conversations share takes one job.
    """
    ids = conversations.where(F.col(id_col).isNotNull())
    paths = ids.select(F.col(id_col).cast("long").alias("id"), F.coalesce(
        F.transform(F.col(turns_col), _turn), F.array().cast(PATH)).alias("path"))
    # in order of depth, so that a level reads little more than its own rows
    stumps = materialize(_cut_own_turns(materialize(ended_conversations(paths), "ended-conversations"))
                         .sortWithinPartitions("depth"), "stumps")
    one, fields = F.lit(1).cast("long"), ("n_children", "n_leaves", "saved_bytes")
    tree, below = run_folder(stumps.sparkSession, "tree"), None
    own = stumps.where("depth < size(whole)").select(
        "*", F.explode(F.sequence(F.col("depth") + 1, F.size("whole"))).alias("at"))
    last = F.col("at") == F.size("whole")
    own.select(
        F.slice("whole", F.lit(1), F.col("at")).alias("path"), "conv_id", "n_convs",
        F.when(last, F.col("own_ends")).alias("ends_sha256"), F.when(last, 0).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), _saved("at").alias("saved_bytes")).write.parquet(f"{tree}/level=own")
    for depth in range(stumps.agg(F.max("depth")).first()[0] or 0, -1, -1):
        met = stumps.where(F.col("depth") == depth).select("path", "conv_id", "n_convs", "ends_sha256", *fields)
        if below is not None:
            met = met.union(below.select(F.slice("path", 1, depth), "conv_id", "n_convs",
                                         F.lit(None).cast("string"), one, "n_leaves", "saved_bytes"))
        level = met.groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
            F.max("ends_sha256").alias("ends_sha256"), *(F.sum(name).alias(name) for name in fields))
        bytes_here = F.coalesce(F.get("path", F.lit(depth - 1))["n_bytes"], F.lit(0))
        level.withColumns({
            "n_leaves": F.greatest("n_leaves", one),
            "saved_bytes": F.col("saved_bytes") + (F.col("n_convs") - 1) * bytes_here,
        }).write.parquet(f"{tree}/level={depth}")
        below = stumps.sparkSession.read.parquet(f"{tree}/level={depth}")
    nodes = stumps.sparkSession.read.parquet(tree).withColumn("depth", F.size("path").cast("long"))
    # tables on both sides, so that Spark can split a parent of very many
    parents = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("depth") > 0, F.slice("path", 1, F.greatest(F.size("path") - 1, F.lit(0))))
    return nodes.join(parents, parent == F.col("parent"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *fields,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
