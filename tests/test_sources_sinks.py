"""Line sources and text sinks: round trips, write modes and shards."""

# Every line, address, name and key below is made up for the test; some lines
# are deliberately malformed to exercise the quarantine rules.

import gzip
import os

import pytest
from pyspark.errors import AnalysisException

from batchlens.sources.lines import read_key_list, read_lines
from batchlens.sources.sinks import write_kv_text, write_sharded
from batchlens.sources.stored import StoredTable


def parts(folder):
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def read_parts(folder):
    out = []
    for f in parts(folder):
        with open(os.path.join(folder, f), encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_read_lines_folder_union_keeps_blank_lines(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", newline="") as fh:
        fh.write("x\r\n\r\ny\n")
    with open(os.path.join(src, "b.txt"), "w", newline="") as fh:
        fh.write("z\rw\n")
    with open(os.path.join(src, "_ignored"), "w") as fh:
        fh.write("hidden\n")
    got = sorted(r["line"] for r in read_lines(spark, src).collect())
    assert got == ["", "w", "x", "y", "z"]


def test_key_list_reads_gzip_and_plain(spark, scratch):
    with gzip.open(os.path.join(scratch, "keys.gz"), "wt") as fh:
        fh.write("elm\nred fir \n")
    with open(os.path.join(scratch, "more.txt"), "w") as fh:
        fh.write("Oak\n")
    got = sorted(r["key"] for r in read_key_list(spark, scratch).collect())
    assert got == ["Oak", "elm", "red fir "]


def test_kv_text_sorted_nulls_empty_and_modes(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([(10, "a"), (9, None), (100, "b")], "k int, v string")
    write_kv_text(df, out, ["k", "v"], order_by=["k"])
    assert read_parts(out) == ["9\t", "10\ta", "100\tb"]
    with pytest.raises(AnalysisException):
        write_kv_text(df, out, ["k", "v"], order_by=["k"])
    write_kv_text(df.where("k > 9"), out, ["k", "v"], order_by=["k"], mode="overwrite")
    assert read_parts(out) == ["10\ta", "100\tb"]


def test_sharded_output_is_disjoint_and_sorted(spark, scratch):
    out = os.path.join(scratch, "shards")
    df = spark.createDataFrame([(f"line {i:02d}",) for i in range(30)], "line string")
    write_sharded(df, out, "line", 2, trailing_tab=True)
    files = parts(out)
    assert len(files) == 2
    seen = []
    for f in files:
        with open(os.path.join(out, f)) as fh:
            rows = fh.read().split("\n")[:-1]
        assert all(r.endswith("\t") for r in rows)
        assert rows == sorted(rows)
        seen.extend(rows)
    assert sorted(seen) == sorted(f"line {i:02d}\t" for i in range(30))


def test_stored_table_versions_and_ledger(spark, scratch):
    store = StoredTable(spark, os.path.join(scratch, "store"))
    assert not store.exists()
    store.commit(spark.createDataFrame([("a", 1)], "k string, n bigint"),
                 spark.createDataFrame([("f1",)], "file string"))
    store.commit(spark.createDataFrame([("a", 2)], "k string, n bigint"),
                 spark.createDataFrame([("f2",)], "file string"))
    assert store.versions() == [1, 2]
    assert [tuple(r) for r in store.read().collect()] == [("a", 2)]
    assert sorted(r[0] for r in store.taken_files().collect()) == ["f1", "f2"]
    appended = StoredTable(spark, os.path.join(scratch, "set"), append_only=True)
    appended.commit(spark.createDataFrame([("x",)], "v string"))
    appended.commit(spark.createDataFrame([("y",)], "v string"))
    assert sorted(r[0] for r in appended.read().collect()) == ["x", "y"]
