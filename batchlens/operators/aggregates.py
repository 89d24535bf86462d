"""Grouped and global aggregations.

The operators are ``groupBy().agg()`` over built-in aggregate functions, so
Spark plans a partial aggregate before the shuffle: each map task sends one
row per group it saw, never the raw rows. A hot group (one word, one hour,
one client holding a third of all rows) therefore costs one row per task on
the wire, not a third of the table in one reducer. Exact medians go through
a value histogram first, so their final step works on distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from batchlens.operators.ingest import NULL_OR_EMPTY, UNKNOWN, explode_tokens, state_category
from batchlens.session import materialize

# Width of the value ranges that medians are looked up in: the most distinct
# integers that one task sorts for a group.
RANGE_WIDTH = 1 << 20


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Rows per distinct non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count))


def word_count(df: DataFrame, text: str = "line", word: str = "word") -> DataFrame:
    """Occurrences of each whitespace-delimited token over all rows."""
    return count_by(explode_tokens(df.select(text), text, word), word)


def max_by_key(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "max") -> DataFrame:
    """Largest ``value`` per group; groups without a value are absent."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*_cols(keys))
        .agg(F.max(value).alias(out))
    )


def mean_by_key(df: DataFrame, keys: str | Sequence[str], value: str, out: str = "mean") -> DataFrame:
    """Unweighted, unrounded mean of the values present in each group."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*_cols(keys))
        .agg(F.avg(F.col(value).cast("double")).alias(out))
    )


def extremes(df: DataFrame, value: str, stat: str = "stat", out: str = "value") -> DataFrame:
    """Global largest and smallest value as two rows, ``max`` and ``min``.

    Input without values gives no rows rather than a row of nulls.
    """
    agg = df.agg(
        F.max(value).alias("_max"), F.min(value).alias("_min"), F.count(value).alias("_n")
    )
    return agg.where(F.col("_n") > 0).select(
        F.explode(
            F.array(
                F.struct(F.lit("max").alias(stat), F.col("_max").alias(out)),
                F.struct(F.lit("min").alias(stat), F.col("_min").alias(out)),
            )
        ).alias("_s")
    ).select("_s.*")


def median_stddev(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Exact median and population standard deviation per group.

    The median is the middle value, or the mean of the two middle values for
    an even count; one value gives deviation 0.0. The rows are first reduced
    to a ``(keys..., value, count)`` histogram, shuffled by key and value, so
    that a group holding a third of the input is spread over many reducers
    and its final step only sees one row per distinct value.
    """
    return _histogram_stats(value_histogram(df, keys, value), _cols(keys), value, "count", ddof=0)


def value_histogram(df: DataFrame, keys: str | Sequence[str], value: str,
                    weight: str | None = None, count: str = "count") -> DataFrame:
    """Frequency of each value per group, ``(keys..., value, count)``.

    With ``weight`` set, adds the weights instead of counting rows, which is
    how partial histograms merge.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*_cols(keys), value)
        .agg(measure.cast("bigint").alias(count))
    )


def histogram_median_stddev(hist: DataFrame, keys: str | Sequence[str], value: str = "value",
                            count: str = "count") -> DataFrame:
    """Exact median and sample standard deviation of the multisets that a
    ``(keys..., value, count)`` histogram describes.

    The median is frequency-weighted with the usual interpolation (the mean of
    the two middle values for an even total). The deviation divides by the
    total count minus one and is null for a single member.
    """
    return _histogram_stats(hist, _cols(keys), value, count, ddof=1)


def percentiles(df: DataFrame, keys: str | Sequence[str], value: str, **percents: int) -> DataFrame:
    """Per group: ``hits``, the number of values, their exact ``median``, and
    a column for each named percentile, e.g. ``p95=95``.

    Percentile p of n values in ascending order, equal ones kept, is the one
    at place p * n / 100, rounded up, so it is always a value that occurs.
    Groups without a value are absent.
    """
    ks = _cols(keys)
    placed = _placed_histogram(value_histogram(df, keys, value), ks, value, "count")
    return placed.groupBy(*ks).agg(
        F.sum("_count").alias("hits"), _median().alias("median"),
        *(_member(F.expr(f"({int(p)} * _total + 99) div 100")).alias(name) for name, p in percents.items()))


def _histogram_stats(hist: DataFrame, ks: list[str], value: str, count: str, ddof: int) -> DataFrame:
    """Median and standard deviation (divisor n - ddof) per group of a
    histogram. The squared deviations add up from partial sums."""
    v, c = F.col("_value").cast("double"), F.col("_count")
    return _placed_histogram(hist, ks, value, count).groupBy(*ks).agg(
        _median().alias("median"),
        F.sqrt(F.try_divide(F.sum(c * (v - F.col("_mean")) * (v - F.col("_mean"))), F.sum(c) - ddof)).alias("stddev"),
    )


def _member(place: Column) -> Column:
    """The value of the member at a place, counted from 1, of a placed histogram."""
    here = (place <= F.col("_upto")) & (place > F.col("_upto") - F.col("_count"))
    return F.max(F.when(here, F.col("_value").cast("double")))


def _median() -> Column:
    return (_member(F.expr("(_total + 1) div 2")) + _member(F.expr("_total div 2 + 1"))) / 2


def _placed_histogram(hist: DataFrame, ks: list[str], value: str, count: str) -> DataFrame:
    """A histogram with how many members of its group stand up to each value
    (``_upto``), and the group's ``_total`` and ``_mean``.

    Each group is cut into value ranges. The ranges' totals tell the mean and
    how many members stand before each range; running counts inside a range
    then find each value's place. So no task sees more of a group than one
    range, or one row for each of its ranges.
    """
    v, c = F.col("_value").cast("double"), F.col("_count")
    stored = materialize(hist.where(F.col(value).isNotNull()).select(
        *ks, F.col(value).alias("_value"), F.col(count).alias("_count"),
        F.floor(F.col(value) / RANGE_WIDTH).alias("_range")), "histogram")
    group = Window.partitionBy(*ks)
    ranges = stored.groupBy(*ks, "_range").agg(F.sum(c).alias("_n"), F.sum(c * v).alias("_sum")).select(
        *(F.col(k).alias(f"_of_{k}") for k in ks), F.col("_range").alias("_of_range"),
        (F.sum("_n").over(group.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(group).alias("_total"),
        (F.sum("_sum").over(group) / F.sum("_n").over(group)).alias("_mean"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in ks]
    upto = F.sum(c).over(Window.partitionBy(*ks, "_range").orderBy("_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return stored.join(ranges, [*same, F.col("_range") == F.col("_of_range")]).withColumn(
        "_upto", F.col("_before") + upto)


def merge_histograms(*hists: DataFrame, keys: str | Sequence[str], value: str = "value",
                     count: str = "count") -> DataFrame:
    """Merge partial histograms by adding the counts of equal (keys, value)."""
    ks = _cols(keys)
    union = hists[0]
    for h in hists[1:]:
        union = union.unionByName(h)
    return union.groupBy(*ks, value).agg(F.sum(count).cast("bigint").alias(count))


def count_by_category(df: DataFrame, col: str, known: tuple[str, ...] = ("AL", "AK"),
                      category: str = "category") -> DataFrame:
    """Rows per category of ``col``: each known value matched exactly,
    ``Unknown`` for other values and ``Null or Empty`` for missing ones.
    Categories without rows are absent."""
    return (
        df.select(state_category(F.col(col), known).alias(category))
        .groupBy(category)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def category_metrics(col: Column, known: tuple[str, ...] = ("AL", "AK")) -> list[Column]:
    """Named counting expressions, one per category, for ``DataFrame.observe``."""
    cat = state_category(col, known)
    names = [*known, UNKNOWN, NULL_OR_EMPTY]
    return [F.count_if(cat == F.lit(n)).alias(n) for n in names]


def observe_categories(df: DataFrame, col: str, known: tuple[str, ...] = ("AL", "AK"),
                       name: str = "State") -> tuple[DataFrame, Observation]:
    """Attach category tallies of ``col`` to ``df`` as job metrics.

    The rows flow on unchanged; the tallies are gathered by the same scan
    and can be read from the returned ``Observation`` once an action on the
    returned DataFrame has succeeded.
    """
    obs = Observation(name)
    return df.observe(obs, *category_metrics(F.col(col), known)), obs
