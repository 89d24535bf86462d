"""The access-log parse against a plain Python parser without patterns."""

from __future__ import annotations

import os
import string
from datetime import datetime

import pytest

from batchlens.plans import access_log
from batchlens.session import read_table
from compare import assert_same_rows, spark_rows
from conftest import data_root

CONTROL_AND_SPACE = "".join(map(chr, range(33)))


def digits(text: str) -> bool:
    return text != "" and set(text) <= set(string.digits)


def parse(line: str | None) -> tuple | None:
    """The fields of a well-formed line: it must be put together again from
    its parts without a difference."""
    parts = (line or "").strip(CONTROL_AND_SPACE).split(" ")
    if len(parts) not in (10, 11) or parts[1:3] != ["-", "-"] or not parts[0]:
        return None
    client, stamp, zone, request = parts[0], parts[3], parts[4], " ".join(parts[5:-3])
    status, size, seconds = parts[-3:]
    try:
        time = datetime.strptime(f"{stamp} {zone}", "[%d/%b/%Y:%H:%M:%S %z]")
    except ValueError:
        return None
    if f"{time:[%d/%b/%Y:%H:%M:%S %z]}" != f"{stamp} {zone}" or request[:1] != '"' or request[-1:] != '"':
        return None
    method, url, *protocol = request[1:-1].split(" ")
    whole, point, part = seconds.partition(".")
    if not (method and set(method) <= set(string.ascii_letters) and url and all(protocol)
            and digits(status) and len(status) == 3 and (size == "-" or digits(size))
            and digits(whole) and (digits(part) or not point)):
        return None
    return (client, round(time.timestamp() * 1_000_000), method, url, protocol[0] if protocol else None,
            int(status), None if size == "-" else int(size), float(seconds))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_equals_a_plain_parser(spark, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables in {folder}")
    lines = {tuple(r) for r in read_table(spark, tables, "access_lines").select("line_id", "line").collect()}
    want = [(line_id, *fields) for line_id, line in lines if (fields := parse(line))]
    columns, got = spark_rows(access_log.access_log_parse(spark, tables))
    assert got
    assert_same_rows((columns, got), (columns, want))
