"""DuckDB SQL fragments for the expected-result statements beside each query.

Each statement restates, in DuckDB's dialect and over the raw tables, what
its query returns, independently of the Spark code. The test suite runs both
and compares them.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """Remove characters at or below U+0020 from both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def tokens(x: str) -> str:
    """List of tokens: runs of characters other than space, tab, LF, CR, FF."""
    return f"regexp_extract_all({x}, '[^ \\t\\n\\r\\f]+')"


def fields(x: str, sep: str) -> str:
    """Split on ``sep`` with trailing empty fields dropped (1-based list)."""
    esc = "\\t" if sep == "\t" else sep
    char = "chr(9)" if sep == "\t" else f"'{sep}'"
    return f"string_split(regexp_replace({x}, '({esc})+$', ''), {char})"


def int32(x: str) -> str:
    """Value of unpadded optional-sign ASCII-digit text within 32 bits."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


def request(s: str, marker: str = "HTTP/1.0") -> str:
    """Request text of a stripped access line ``s``, or NULL."""
    g = f"(instr({s}, 'GET') - 1)"
    p = f"(instr({s}, 'POST') - 1)"
    start = f"(CASE WHEN {g} > 0 THEN {g} WHEN {p} > 0 THEN {p} END)"
    end = f"(instr({s}, '{marker}') - 1)"
    return (
        f"(CASE WHEN length({s}) > 20 AND {start} IS NOT NULL AND {end} >= {start} "
        f"THEN {strip(f'substring({s}, {start} + 1, {end} - {start})')} END)"
    )


def top_k(source: str, col: str, k: int = 5) -> str:
    """k largest distinct values of ``col`` in ``source``, ranked."""
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {col} DESC) AS BIGINT) AS rank, {col} "
        f"FROM (SELECT DISTINCT {col} FROM ({source}) WHERE {col} IS NOT NULL "
        f"ORDER BY {col} DESC LIMIT {k})"
    )


def top_k_counts(counts: str, key: str, k: int = 5) -> str:
    """Rows of ``counts`` whose count is among the k largest distinct counts."""
    return (
        f"WITH c AS ({counts}), t AS ({top_k('SELECT count FROM c', 'count', k)}) "
        f"SELECT t.rank, c.{key}, c.count FROM c JOIN t USING (count)"
    )


def extremes(source: str, col: str) -> str:
    """Rows ('max', largest) and ('min', smallest); none for empty input."""
    return (
        f"SELECT 'max' AS stat, max({col}) AS value FROM ({source}) HAVING count({col}) > 0 "
        f"UNION ALL SELECT 'min', min({col}) FROM ({source}) HAVING count({col}) > 0"
    )
