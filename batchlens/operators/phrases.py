"""Where phrases of one or more tokens stand in lines of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import tokens


def phrase_mentions(lines: DataFrame, text: str, id_col: str, group: str, phrases: DataFrame,
                    phrase: str) -> DataFrame:
    """``phrases`` with (mentions, lines, groups: long): at how many places
    each stands in ``text``, in how many rows, and in how many distinct
    values of ``group``.

    A phrase stands wherever its tokens follow one another, whatever white
    space lies between; places may overlap. Phrases that don't occur have
    zeros, repeated ones a row each, and those that are null or without a
    token are left out. ``id_col`` tells rows apart. Rows without text
    mention nothing.

    For each length that a phrase has, the runs of so many tokens are looked
    up among the phrases. Only the runs found are grouped, first by row, so
    a phrase that very many rows mention is counted in many tasks.
    """
    listed = phrases.withColumn("_run", F.array_join(tokens(F.col(phrase)), " ")).where(F.col("_run") != "")
    # a few numbers: as many as phrases differ in length
    lengths = sorted(r[0] for r in listed.select(F.size(tokens(F.col(phrase)))).distinct().collect())
    words = lines.where(F.col(text).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(group).alias("_group"), tokens(F.col(text)).alias("_tokens"))
    none = F.array().cast("array<string>")

    def runs_of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("_tokens") - (size - 1))
        return F.when(F.size("_tokens") >= size, F.transform(
            starts, lambda at: F.array_join(F.slice("_tokens", at, F.lit(size)), " "))).otherwise(none)

    runs = F.flatten(F.array(none, *map(runs_of, lengths)))
    found = words.select("_id", "_group", F.explode(runs).alias("_run")).join(
        listed.select("_run"), "_run", "left_semi")
    by_line = found.groupBy("_run", "_group", "_id").agg(F.count("*").alias("_n"))
    by_group = by_line.groupBy("_run", "_group").agg(F.sum("_n").alias("_n"), F.count("*").alias("_lines"))
    counts = by_group.groupBy("_run").agg(
        F.sum("_n").alias("mentions"), F.sum("_lines").alias("lines"), F.count("*").alias("groups"))
    return listed.join(counts, "_run", "left").drop("_run").fillna(0, ["mentions", "lines", "groups"])
