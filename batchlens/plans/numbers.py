"""Integer-list jobs over ``number_lines``: parsing, extremes and a global
ascending numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.aggregates import extremes
from batchlens.operators.ingest import ingest_integers, usable
from batchlens.operators.ordering import sort_with_rank
from batchlens.plans import sql
from batchlens.session import read_table
from batchlens.sources.lines import read_lines
from batchlens.sources.sinks import refuse_existing, usable_after_quarantine, write_kv_text, write_with_quarantine

TABLE = "number_lines"


def integers_of(lines: DataFrame) -> DataFrame:
    """Valid non-blank lines with their 32-bit ``value``."""
    return usable(ingest_integers(lines))


def integer_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, value) of every valid line; blanks skipped."""
    lines = read_table(spark, tables_dir, TABLE).select("line_id", "line")
    return integers_of(lines).select("line_id", "value")


def value_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ``max`` and ``min`` of the valid integers."""
    values = integers_of(read_table(spark, tables_dir, TABLE).select("line")).select("value")
    return extremes(values, "value")


def sort_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid integer with its rank 1..N in ascending order."""
    values = integers_of(read_table(spark, tables_dir, TABLE).select("line")).select("value")
    return sort_with_rank(values, "value")


def _values_of_files(spark: SparkSession, input_path: str, quarantine_path: str | None, mode: str) -> DataFrame:
    parsed = ingest_integers(read_lines(spark, input_path, file_col="source_file"))
    return usable_after_quarantine(parsed, quarantine_path, ["value"], ["source_file", "line"],
                                   reason_col="problem", mode=mode)


def run_value_extremes(spark: SparkSession, input_path: str, output_path: str,
                       quarantine_path: str | None, mode: str = "errorifexists") -> None:
    """Write ``stat<TAB>value`` text, max first, and quarantine invalid
    lines. If ``quarantine_path`` is None, an invalid line stops the job. Pass ``mode="overwrite"`` to replace an existing output folder."""
    refuse_existing(spark, mode, output_path, quarantine_path)
    result = extremes(_values_of_files(spark, input_path, quarantine_path, mode), "value")
    # 'max' sorts before 'min', so the ascending order writes max first.
    write_kv_text(result, output_path, ["stat", "value"], order_by=["stat"],
                  mode=mode, single_file=True)


def run_sort_numbers(spark: SparkSession, input_path: str, output_path: str,
                     quarantine_path: str | None) -> None:
    """Write ``rank<TAB>value`` text in rank order (an existing output is an
    error) and quarantine invalid lines. If ``quarantine_path`` is None, an
    invalid line stops the job."""
    refuse_existing(spark, "errorifexists", output_path, quarantine_path)
    ranked = sort_with_rank(_values_of_files(spark, input_path, quarantine_path, "errorifexists"), "value")
    # The ranked rows come out already range-partitioned in rank order.
    write_kv_text(ranked, output_path, ["rank", "value"], mode="errorifexists")


def run_integer_ingest(lines: DataFrame, output_path: str, mode: str = "errorifexists") -> None:
    """Write valid lines as (line_id, value) (``outcome=ok``) and invalid ones
    with line_id, line and reason (``outcome=quarantine``), in one pass.
    Blank lines are skipped."""
    parsed = ingest_integers(lines.select("line_id", "line"))
    write_with_quarantine(parsed, output_path, typed=["line_id", "value"], raw=["line_id", "line"], mode=mode)

# Expected results restated as DuckDB SQL over the raw tables; the tests
# compare each query above with its statement.
_VALUES = (
    f"SELECT line_id, {sql.int32('s')} AS value FROM (SELECT line_id, {sql.strip('line')} AS s "
    f"FROM number_lines WHERE line IS NOT NULL) WHERE s <> '' AND {sql.int32('s')} IS NOT NULL"
)
INTEGER_LINES_PARSE_SQL = _VALUES
VALUE_EXTREMES_SQL = sql.extremes(_VALUES, "value")
SORT_NUMBERS_SQL = f"SELECT CAST(row_number() OVER (ORDER BY value) AS BIGINT) AS rank, value FROM ({_VALUES})"
