"""Exact keyword screening: rows with a token equal to a listed key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import tokens


def keyword_lines(df: DataFrame, text: str, keys: DataFrame, key: str, id_col: str) -> DataFrame:
    """Rows of ``df`` with at least one token of ``text`` exactly equal to a
    non-null, non-empty key; each row appears once.

    The distinct tokens of each row are matched with the keys, and the rows
    that hit are picked by id and a hash of the text, so rows that share an
    id but not the text are told apart. Spark broadcasts the keys if they
    are few. Otherwise it can split a token that very many rows hold, since
    neither side of that join is an aggregate.
    """
    members = keys.where(F.col(key) != "").select(F.col(key).alias("_token"))
    row = [F.col(id_col).alias("_id"), F.xxhash64(text).alias("_hash")]
    found = df.select(*row, F.explode(F.array_distinct(tokens(F.col(text)))).alias("_token"))
    hits = found.join(members, "_token", "left_semi").select("_id", "_hash").distinct()
    return df.join(hits, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash")), "left_semi")
