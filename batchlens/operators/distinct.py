"""Distinct values and set operations.

``distinct`` plans as a partial aggregate in each map task followed by a
hash shuffle of the survivors, so a value repeated millions of times (the
hottest client or user) crosses the network once per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """UNION DISTINCT of inputs with the same columns; exact comparison."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def distinct_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Distinct values of the key columns; rows with a null key are dropped."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for k in ks:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).select(*ks).distinct()


def append_new_keys(stored: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Distinct keys of ``batch`` that ``stored`` does not hold yet: the rows
    to append so that the stored set becomes the union of both."""
    ks = [keys] if isinstance(keys, str) else list(keys)
    return distinct_keys(batch, ks).join(stored.select(*ks), on=ks, how="left_anti")
