"""Line sources: raw text files as a ``line`` column.

A dataset is a file or a folder of files, read as the UNION ALL of their
lines. LF, CRLF and CR line ends are accepted and blank lines are kept.
Hidden and ``_``-prefixed files are skipped, as for every Spark file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], file_col: str | None = None,
               line: str = "line") -> DataFrame:
    """Lines of every file below ``path``; optionally with the file's path.

    The scan splits large files across tasks, so one huge file does not
    become one task.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.text(paths)
    cols = [F.col("value").alias(line)]
    if file_col:
        cols.append(F.col("_metadata.file_path").alias(file_col))
    return df.select(*cols)


def read_key_list(spark: SparkSession, path: str | list[str], key: str = "key") -> DataFrame:
    """Key-list files, one whole untrimmed key per line.

    Files ending in ``.gz`` are decompressed; other files are read as plain
    text. Each gzip file is read by one task, so a long list should arrive
    as several files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.col("value").alias(key))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A line table read as a stream: every Parquet file of the table that
    lands in ``tables_dir`` (``name.parquet`` or ``name*.parquet``) becomes
    input of the next micro-batch."""
    base = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/{name}*.parquet")
