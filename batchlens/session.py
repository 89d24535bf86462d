"""Where jobs keep the tables they own, and how they find input tables.

Stored tables (merge targets, Bloom filters, stream checkpoints and published
stream tables) live below the shared folder the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so
on a cluster it is a distributed file system path. Only a local session that
has no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared work folder: ``spark.checkpoint.dir`` when set.

    A local session without the setting (unit tests) gets a new folder under
    the system temporary directory, which also becomes its checkpoint folder.
    A cluster session without the setting is refused, because a machine-local
    folder is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep stored tables need "
            "a shared folder that every executor can reach"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="batchlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key])
    return _LOCAL_ROOT[key]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/batchlens/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut lineage by writing ``df`` once as a Parquet table in a new folder
    below the shared root, and reading it back.

    Used where a derived table (a histogram, per-key counts) is read by
    several branches of one plan, so that the expensive scan behind it runs
    once and a lost executor does not force the whole lineage to be
    recomputed. A reliable ``checkpoint()`` would compute the plan twice,
    once for its eager count and once to write the files, unless the rows
    were cached first; a written table is one job.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
