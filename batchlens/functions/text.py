"""Column expressions for raw text lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the line jobs strip from both
# ends of a line before reading it ("trim" in the classic Java sense).
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# Token separators: space, tab, line feed, carriage return and form feed.
# Vertical tab and non-ASCII spaces are not separators and stay in a token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# An optional sign and ASCII digits, nothing else (no padding, no exponent).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove characters at or below U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def tokens(c: Column | str) -> Column:
    """Array of whitespace-delimited tokens, taken exactly as written.

    A null line gives a null array; a blank line gives an empty array.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator, dropping trailing empty fields.

    ``'ann\\t75\\t'`` gives two fields and ``'1,a,9,'`` three. A line made
    only of separators gives one empty field, which no caller distinguishes
    from zero fields because every rule asks for two or more.
    """
    esc = "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep
    stripped = F.regexp_replace(_col(c), F.lit(f"(?:{esc})+\\z"), F.lit(""))
    return F.split(stripped, esc, -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line; null when the line is shorter."""
    return F.get(fields, index)


def first_field(c: Column | str, sep: str = "\t") -> Column:
    """Text before the first separator, or the whole line: never null for a
    non-null line, and the empty string for separator-led lines."""
    return F.substring_index(_col(c), sep, 1)


def parse_int32(c: Column | str) -> Column:
    """The 32-bit value of unpadded integer text, else null.

    The pattern check comes first because Spark's cast would also accept
    padded text such as ``' 5'``; ``try_cast`` then turns out-of-range values
    into null instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
