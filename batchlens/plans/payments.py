"""Payment jobs over ``payment_lines``: parsing, top payments, extremes and
a global ascending numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import parse_int32
from batchlens.operators.aggregates import extremes
from batchlens.operators.ingest import ingest_delimited, ingest_payments, usable
from batchlens.operators.ordering import sort_with_rank, top_k_distinct
from batchlens.plans import sql
from batchlens.session import read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import refuse_existing, usable_after_quarantine, write_kv_text, write_with_quarantine

TABLE = "payment_lines"


def payments_of(lines: DataFrame) -> DataFrame:
    """Usable lines with their ``payment``."""
    return usable(ingest_payments(lines))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments_of(read_table(spark, tables_dir, TABLE).select("line")).select("payment")


def top_payments_of(lines: DataFrame, k: int = 5) -> DataFrame:
    """(rank, payment) of the k largest distinct payments."""
    return top_k_distinct(payments_of(lines.select("line")), "payment", k)


def payment_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, payment) of every usable line."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "line")
    return payments_of(lines).select("line_id", "payment")


def top_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest distinct payments, ranked from the largest."""
    return top_payments_of(read_table(spark, tables_dir, TABLE))


def payment_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ``max`` and ``min`` of the usable payments."""
    return extremes(_payments(spark, tables_dir), "payment")


def payment_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable payment with its rank 1..N in ascending order."""
    return sort_with_rank(_payments(spark, tables_dir), "payment")


def account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, sum and largest of each account's payments. Lines that agree
    in all four fields as written are one payment that landed again."""
    names = {0: "seq", 1: "account", 2: "written", 3: "code"}
    lines = usable(ingest_delimited(read_table(spark, tables_dir, TABLE).select("line"), "line", ",", 4, names, strip=True))
    landed = lines.select(*names.values()).distinct().withColumn("payment", parse_int32(F.col("written")))
    return landed.where(F.col("payment").isNotNull()).groupBy("account").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("payment").cast("long")).alias("total"),
        F.max("payment").alias("largest"))


def run_top_payments(spark: SparkSession, input_path: str, output_path: str,
                     quarantine_path: str | None, k: int = 5, mode: str = "errorifexists") -> None:
    """Quarantine lines with a bad payment field and write
    ``rank<TAB>payment`` text in rank order. If ``quarantine_path`` is None,
    such a line stops the job. Lines with another field count are skipped.
    Pass ``mode="overwrite"`` to replace an existing output folder."""
    refuse_existing(spark, mode, output_path, quarantine_path)
    parsed = ingest_payments(read_lines(spark, input_path, file_col="source_file"))
    paid = usable_after_quarantine(parsed, quarantine_path, ["payment"], ["source_file", "line"],
                                   reasons=("bad payment",), mode=mode)
    top = top_k_distinct(paid, "payment", k)
    write_kv_text(top, output_path, ["rank", "payment"], order_by=["rank"], mode=mode, single_file=True)


def run_payment_ingest(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """Write usable payment lines as (line_id, payment) (``outcome=ok``) and
    the rest with line_id, line and reason (``outcome=quarantine``), in one
    pass."""
    parsed = ingest_payments(lines.select("line_id", "line"))
    write_with_quarantine(parsed, output_path, typed=["line_id", "payment"], raw=["line_id", "line"], mode=mode)

# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_PAYMENTS = (
    f"SELECT line_id, source_file, {sql.int32('f[3]')} AS payment FROM (SELECT line_id, source_file, "
    f"{sql.fields(sql.strip('line'), ',')} AS f FROM payment_lines WHERE line IS NOT NULL) "
    f"WHERE len(f) = 4 AND {sql.int32('f[3]')} IS NOT NULL"
)
PAYMENT_LINES_PARSE_SQL = f"SELECT line_id, payment FROM ({_PAYMENTS})"
TOP_PAYMENTS_SQL = sql.top_k(_PAYMENTS, "payment")
PAYMENT_EXTREMES_SQL = sql.extremes(_PAYMENTS, "payment")
PAYMENT_RANKS_SQL = f"SELECT CAST(row_number() OVER (ORDER BY payment) AS BIGINT) AS rank, payment FROM ({_PAYMENTS})"
ACCOUNT_TOTALS_SQL = (
    f"SELECT account, CAST(count(*) AS BIGINT) AS payments, CAST(sum(payment) AS BIGINT) AS total, "
    f"max(payment) AS largest FROM (SELECT DISTINCT f, f[2] AS account, {sql.int32('f[3]')} AS payment "
    f"FROM (SELECT {sql.fields(sql.strip('line'), ',')} AS f FROM payment_lines WHERE line IS NOT NULL) "
    f"WHERE len(f) = 4) WHERE payment IS NOT NULL GROUP BY account"
)
