"""Total ordering with ranks, and top-k.

``sort_with_rank`` numbers every row 1..N in ascending value order without a
single-partition window. It works on the value histogram instead of the
rows: equal values are interchangeable, so a value that occurs c times
simply owns c consecutive ranks. The steps are

1. aggregate the input to ``(value, count)`` with a partial aggregate, and
   write that histogram once as a table in the shared folder, because three
   branches read it;
2. cut the integer value range into equal-width buckets. A bucket of width
   w holds at most w distinct integers, so its share of the histogram is
   bounded whatever the data; bucket totals (at most ``max_buckets`` rows)
   are prefix-summed in one small window;
3. inside each bucket a running sum over its histogram rows gives each
   value the rank where its run starts;
4. the ranks are dealt to partitions of equal size, at most ``chunk_rows``,
   in their order. Runs are cut where a partition ends, sent there, and
   expanded into their rows. A value holding a tenth of the input spreads
   over many tasks, and the output partitions come out in rank order without
   shuffling the expanded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import materialize


def sort_with_rank(df: DataFrame, value: str, rank: str = "rank", chunk_rows: int = 1 << 24,
                   max_buckets: int = 1024) -> DataFrame:
    """Every non-null integer ``value`` with its rank 1..N in ascending order.

    Duplicates stay and take consecutive ranks. The output is partitioned in
    rank order. See the module notes for the plan.
    """
    spark = df.sparkSession
    hist = materialize(
        df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    )
    bounds = hist.agg(
        F.min(value).alias("lo"), F.max(value).alias("hi"), F.sum("_c").alias("n")
    ).first()
    value_type = hist.schema[value].dataType
    if bounds is None or bounds["n"] is None:
        return spark.createDataFrame([], f"{rank} bigint, {value} {value_type.simpleString()}")
    lo, hi, total = int(bounds["lo"]), int(bounds["hi"]), int(bounds["n"])
    span = hi - lo + 1
    # At most `max_buckets` buckets; for 32-bit values each spans at most
    # 2**32 / max_buckets distinct integers.
    width = max(1, -(-span // max_buckets))
    offset_v = F.col(value).cast("long") - F.lit(lo)
    bucketed = hist.withColumn("_b", F.floor(offset_v / F.lit(width)).cast("long"))

    # Rows before each bucket: a window over at most `span / width` rows.
    totals = bucketed.groupBy("_b").agg(F.sum("_c").alias("_bt"))
    before_bucket = totals.select(
        "_b",
        (F.sum("_bt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_bb"),
    ).fillna(0, subset=["_bb"])

    # Rows before each value inside its bucket.
    in_bucket = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    runs = bucketed.select(
        "_b", value, "_c", F.coalesce(F.sum("_c").over(in_bucket), F.lit(0)).alias("_vb")
    ).join(F.broadcast(before_bucket), "_b")
    runs = runs.select(value, "_c", (F.col("_bb") + F.col("_vb")).alias("_start"))

    # Every partition gets the same number of ranks. A run is cut where one
    # partition ends, so a frequent value spreads over many.
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = min(chunk_rows, -(-total // parallel))
    end = F.col("_start") + F.col("_c")
    chunk = F.sequence(F.floor(F.col("_start") / size), F.floor((end - 1) / size))
    chunks = runs.select(value, "_start", end.alias("_end"), F.explode(chunk).alias("_chunk")).select(
        value, "_chunk",
        (F.greatest("_start", F.col("_chunk") * size) + 1).alias("_first"),
        F.least("_end", (F.col("_chunk") + 1) * size).alias("_last"),
    )
    ordered = chunks.repartitionById(-(-total // size), F.col("_chunk").cast("int")).sortWithinPartitions("_first")
    return ordered.select(
        F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias(rank), value
    )


def top_k_distinct(df: DataFrame, value: str, k: int = 5, rank: str = "rank",
                   out: str | None = None) -> DataFrame:
    """The k largest distinct non-null values, descending, ranked from 1.

    Plans as a partial distinct, a shuffle of the distinct values and a
    take-ordered step that keeps k rows per partition before the final merge.
    """
    out = out or value
    top = (
        df.where(F.col(value).isNotNull())
        .select(F.col(value).alias(out))
        .distinct()
        .orderBy(F.col(out).desc())
        .limit(k)
    )
    return top.select(F.row_number().over(Window.orderBy(F.col(out).desc())).cast("bigint").alias(rank), out)


def top_k_counts(counts: DataFrame, key: str, count: str = "count", k: int = 5,
                 rank: str = "rank") -> DataFrame:
    """Rows whose ``count`` is among the k largest distinct counts.

    Each row gets the rank of its count; equal counts share a rank and all
    appear. The counts are read twice (to find the top counts and to pick
    the rows that carry them), so they are written once as a table: one row per
    key, where recomputing them would scan and aggregate the whole input a
    second time. The top counts are at most k rows, so joining them back is
    a broadcast with a proven size bound.
    """
    counts = materialize(counts)
    top = top_k_distinct(counts, count, k, rank)
    return counts.join(F.broadcast(top), count).select(rank, key, count)


def dense_rank_by(df: DataFrame, keys: list[str], value: str, rank: str = "rank", width: float = 1.0) -> DataFrame:
    """``df`` with the place of each row's ``value`` (a number) among the
    distinct ones of its group, 1 for the largest; equal values share a place.

    The distinct values of a group are cut into ranges of equal width. Each
    range is ranked by itself and moved by the number of values above it, so
    a group with a large share of all rows is not sorted in one task.
    """
    rows = materialize(df.withColumn("_range", F.floor(F.col(value) / width)))
    distinct = materialize(rows.select(*keys, "_range", value).distinct(), "distinct-values")
    above = Window.partitionBy(*keys).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = distinct.groupBy(*keys, "_range").agg(F.count("*").alias("_n")).select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.col("_range").alias("_of_range"),
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"))
    inside = F.row_number().over(Window.partitionBy(*keys, "_range").orderBy(F.desc(value)))

    def same(names: list[str]) -> list[Column]:
        return [F.col(n).eqNullSafe(F.col(f"_of_{n.lstrip('_')}")) for n in names]

    ranked = materialize(distinct.withColumn("_inside", inside).join(ranges, same([*keys, "_range"])).select(
        *(F.col(k).alias(f"_of_{k}") for k in keys), F.col(value).alias(f"_of_{value}"),
        (F.col("_above") + F.col("_inside")).alias(rank)), "ranked-values")
    return rows.join(ranked, same([*keys, value])).select(*df.columns, rank)
