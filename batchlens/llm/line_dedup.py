"""Remove lines that stand in several documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import WHITE_SPACE, unused_name
from batchlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What counts as the same line: white space at both ends and the case
    of A-Z don't matter. ``lower`` is quicker, but also changes other
    letters, so it serves lines without any."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(
        F.translate(key, UPPER, LOWER))


def without_places(lines: Column, places: Column) -> Column:
    """An array without the elements at ``places`` (ascending, from 0): the
    slices between them, put together."""
    fences = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(places) + 1),
        lambda n: F.slice(lines, F.get(fences, n - 1) + 2, F.get(fences, n) - F.get(fences, n - 1) - 1)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_documents: int = 1,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shorter texts, and two new columns: ``n_lines`` (before)
    and ``n_dropped``, both long; input columns of these names are replaced.

    A line of at least ``min_chars`` characters that more than
    ``max_documents`` documents hold stays only in the one with the smallest
    id, there wherever it stands. Other lines stay in their order, joined by
    a line feed. A null or empty text is one empty line and becomes empty.
    Rows that share an id are copies and count as one document. A row whose
    id is null keeps its lines and doesn't count.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    keys = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(lines).alias("place", "line")).select(
        "id", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    # two hashes with different seeds, so that different lines never meet
    hashed = materialize(keys.select(
        "id", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines")
    if max_documents == 1:
        repeated = hashed.groupBy("h1", "h2").agg(
            F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    else:
        repeated = hashed.groupBy("h1", "h2", "id").agg(F.lit(1)).groupBy("h1", "h2").agg(
            F.min("id").alias("first"), F.count("*").alias("n")).where(
            F.col("n") > max_documents).drop("n")
    # as a table of its own, since Spark splits a line that very many
    # documents hold only if neither side of the join is an aggregate
    repeated = materialize(repeated, "repeated-lines")
    owner, places = unused_name(docs, "owner"), unused_name(docs, "places")
    dropped = hashed.join(repeated, ["h1", "h2"]).where("id > first").groupBy(
        F.col("id").alias(owner)).agg(F.array_sort(F.collect_set("place")).alias(places))
    marked = docs.join(dropped, docs[id_col] == dropped[owner], "left").drop(owner)
    left_out = F.coalesce(F.col(places), F.array().cast("array<int>"))
    return marked.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.size(left_out).cast("long"),
        text_col: F.when(F.col(places).isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(
            F.array_join(without_places(lines, left_out), "\n")),
    }).drop(places)
