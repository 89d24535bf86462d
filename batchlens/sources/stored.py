"""Stored result tables that later batches merge into.

A stored table is a folder of numbered versions on the shared file system:

    <table>/v00000001/data    the rows (Parquet)
    <table>/v00000001/files   names of the input files this version took in

A version counts once Spark's ``_SUCCESS`` marker of its ``data`` folder
exists; the ledger is written before the data, so a job that dies half-way
leaves an uncommitted version that readers ignore. A new version always
takes an unused number, so nothing already written is ever replaced.

Two layouts are offered. A *snapshot* table keeps the full result in each
version and readers take the newest one (upserts such as summed counts or
running maxima rewrite the small result table). An *append-only* table
keeps only the new rows in each version and readers take the union (sets of
distinct values grow without rewriting stored rows). Old versions are kept;
pruning them is left to the table's owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredTable:
    """A versioned result table at ``path``; see the module notes."""

    def __init__(self, spark: SparkSession, path: str, append_only: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.append_only = append_only

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, committed_only: bool) -> list[int]:
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                marker = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}/data/_SUCCESS")
                if not committed_only or fs.exists(marker):
                    out.append(int(name[1:]))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        return self._numbers(committed_only=True)

    def _dir(self, v: int) -> str:
        return f"{self.path}/v{v:08d}"

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Current rows: the newest version, or the union of all versions
        for an append-only table."""
        vs = self.versions()
        if not vs:
            raise FileNotFoundError(f"no committed version in {self.path}")
        if self.append_only:
            return self.spark.read.parquet(*[f"{self._dir(v)}/data" for v in vs])
        return self.spark.read.parquet(f"{self._dir(vs[-1])}/data")

    def taken_files(self) -> DataFrame:
        """Names of every input file already taken in (one column ``file``)."""
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], "file string")
        return self.spark.read.parquet(*[f"{self._dir(v)}/files" for v in vs]).distinct()

    def commit(self, rows: DataFrame, files: DataFrame | None = None) -> int:
        """Write a new version; for a snapshot table ``rows`` is the whole
        table, for an append-only table only the new rows."""
        used = self._numbers(committed_only=False)
        v = (used[-1] + 1) if used else 1
        target = self._dir(v)
        ledger = files if files is not None else self.spark.createDataFrame([], "file string")
        ledger.select(F.col(ledger.columns[0]).cast("string").alias("file")).distinct().write.mode(
            "errorifexists"
        ).parquet(f"{target}/files")
        rows.write.mode("errorifexists").parquet(f"{target}/data")
        return v


def batch_attempt_path(path: str, batch_id: int, whole: bool = False) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id``.

    A replayed micro-batch writes a fresh attempt instead of replacing the
    earlier one; the attempts of one batch hold the same rows. ``whole`` marks
    an attempt that holds the whole table as of this batch, so that readers
    need no earlier one.
    """
    return f"{path}/batch_id={batch_id}/attempt={'whole-' if whole else ''}{uuid.uuid4().hex}"


def committed_batches(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """For each ``batch_id=N`` below ``path`` with a finished attempt (Spark's
    ``_SUCCESS`` marker present), the folder of one such attempt, by id.
    Batches older than the newest that holds the whole table are left out, and
    so are those from ``before`` on."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    ids = [int(n[9:]) for n in names if n.startswith("batch_id=") and n[9:].isdigit()]
    out = {}
    for batch_id in sorted(ids, reverse=True):
        if before is not None and batch_id >= before:
            continue
        batch = f"{path}/batch_id={batch_id}"
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(jvm.org.apache.hadoop.fs.Path(batch)))
        done = [a for a in attempts if a.startswith("attempt=")
                and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{batch}/{a}/_SUCCESS"))]
        if done:
            out[batch_id] = f"{batch}/{done[0]}"
            if done[0].startswith("attempt=whole-"):
                break
    return dict(sorted(out.items()))


def read_batches(spark: SparkSession, path: str, batches: dict[int, str]) -> DataFrame:
    """The chosen attempt folders of ``path``, with column ``batch_id``."""
    return spark.read.option("basePath", path).parquet(*batches.values()).drop("attempt")
