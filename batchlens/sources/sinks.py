"""Sinks: key-sorted text results, hash shards and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.ingest import fail_on_problems, keep_where, usable
from batchlens.session import materialize


def render_tsv(cols: Sequence[str | Column], trailing_tab: bool = False) -> Column:
    """One text line from columns joined by tabs; a null renders as an empty
    field, so the fields never shift."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    line = F.concat_ws("\t", *parts)
    return F.concat(line, F.lit("\t")) if trailing_tab else line


def write_kv_text(df: DataFrame, path: str, columns: Sequence[str], order_by: Sequence[str | Column] = (),
                  mode: str = "errorifexists", trailing_tab: bool = False,
                  single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines (or bare keys) sorted by ``order_by``.

    The sort is on the typed columns, before rendering, so numbers sort as
    numbers. ``orderBy`` range-partitions the rows, and the text writer keeps
    that order across its part files, so reading the parts in name order
    gives one sorted listing. ``mode`` is ``errorifexists`` (refuse an
    existing folder, the default) or, when the caller asks for it,
    ``overwrite`` (replace the folder). ``single_file`` gathers
    everything into one part and is meant for small results only.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.select(render_tsv(columns, trailing_tab).alias("value")).write.mode(mode).text(path)


def write_sharded(df: DataFrame, path: str, key: str, shards: int, mode: str = "errorifexists",
                  trailing_tab: bool = False) -> None:
    """Write ``shards`` hash-disjoint text files, each sorted by ``key``."""
    (
        df.repartition(shards, key)
        .sortWithinPartitions(key)
        .select(render_tsv([key], trailing_tab).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed result table as Parquet."""
    df.write.mode(mode).parquet(path)


def with_status(parsed: DataFrame, typed: Sequence[str], raw: Sequence[str],
                problem: str = "problem") -> DataFrame:
    """One row layout for usable and quarantined rows of a parse.

    Usable rows carry the typed columns and ``outcome = 'ok'``; quarantined
    rows carry the raw columns, the ``reason`` and ``outcome = 'quarantine'``.
    Columns listed in both are kept on every row.
    """
    ok = F.col(problem).isNull()
    cols = [F.when(ok, F.col(c)).alias(c) for c in typed if c not in raw]
    cols += [F.col(c) if c in typed else F.when(~ok, F.col(c)).alias(c) for c in raw]
    cols += [F.col(problem).alias("reason"),
             F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("outcome")]
    return parsed.select(*cols)


def write_with_quarantine(parsed: DataFrame, path: str, typed: Sequence[str], raw: Sequence[str],
                          problem: str = "problem", mode: str = "errorifexists") -> None:
    """Write usable and quarantined rows of one parse in a single pass.

    The output is partitioned by ``outcome``: ``outcome=ok`` holds the typed
    columns, ``outcome=quarantine`` the raw columns and the reason. Both come
    from one scan of the input, so the raw text is read once.
    """
    with_status(parsed, typed, raw, problem).write.mode(mode).partitionBy("outcome").parquet(path)


def refuse_existing(spark: SparkSession, mode: str, *paths: str | None) -> None:
    """Stop a job that may not replace an output before it writes any.
    Outputs that the job doesn't write are None."""
    for path in paths if mode == "errorifexists" else ():
        if path is None:
            continue
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
            raise AnalysisException(f"{path} exists already; nothing was written")


def usable_after_quarantine(parsed: DataFrame, quarantine_path: str | None, typed: Sequence[str], raw: Sequence[str],
                            reasons: tuple[str, ...] = (), reason_col: str = "reason",
                            mode: str = "errorifexists") -> DataFrame:
    """The usable rows of a parse (columns ``typed``), once its rejected rows
    (columns ``raw`` and the reason) are written to ``quarantine_path``.

    Only rows rejected for one of ``reasons`` are written, if any are given;
    others are skipped. Without a ``quarantine_path`` such a row stops the
    job, when the usable rows are first read.

    The text is parsed once. Both kinds of rows go to one table below the
    shared folder, where usable rows keep no raw text, and are read from there.
    """
    if quarantine_path is None:
        return usable(fail_on_problems(parsed, reasons=reasons)).select(*typed)
    problem = F.col("problem")
    rejected = problem.isin(*reasons) if reasons else problem.isNotNull()
    wanted = keep_where(parsed, problem.isNull() | rejected)
    once = materialize(wanted.select(
        *typed, *[F.when(problem.isNotNull(), F.col(c)).alias(f"raw_{c}") for c in raw], "problem"), "parsed")
    once.where(problem.isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in raw], problem.alias(reason_col)).write.mode(mode).parquet(quarantine_path)
    return once.where(problem.isNull()).select(*typed)
