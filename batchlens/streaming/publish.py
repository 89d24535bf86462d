"""Publishing stream results to tables on the shared file system.

Running aggregates (counts, tallies) run in ``update`` mode and each
micro-batch writes the rows it changed into a new attempt folder below
``<table>/batch_id=N``. A replayed micro-batch writes the same rows again in
another attempt, and readers take one finished attempt per batch, so after a
restart nothing is lost or counted twice and nothing written is replaced.
The current table is, per key, the row of the newest committed batch.

Every ``BATCHES_PER_FOLD``-th micro-batch writes the whole current table
instead of its changes, so that readers open a bounded number of batches
however long the stream has run. Older batches may then be removed by the
table's owner. Streams that only append use Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchlens.sources.stored import batch_attempt_path, committed_batches, read_batches


BATCHES_PER_FOLD = 20


def changed_rows_writer(path: str, keys: Sequence[str],
                        batches_per_fold: int = BATCHES_PER_FOLD) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing a micro-batch's changed rows, one per
    key, to ``batch_id=N``, or the whole table in every
    ``batches_per_fold``-th batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = {}
        if batch_id and batch_id % batches_per_fold == 0:
            earlier = committed_batches(batch.sparkSession, path, before=batch_id)
        if earlier:
            values = [c for c in batch.columns if c not in keys]
            log = read_batches(batch.sparkSession, path, earlier).unionByName(
                batch.withColumn("batch_id", F.lit(batch_id)))
            batch = _newest_rows(log, keys, values)
        batch.write.mode("errorifexists").parquet(batch_attempt_path(path, batch_id, whole=bool(earlier)))
    return write


def _newest_rows(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values with the largest ``batch_id``."""
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str],
                 schema: str) -> DataFrame:
    """Per key, the values written by the newest committed micro-batch."""
    batches = committed_batches(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return _newest_rows(read_batches(spark, path, batches), keys, values)


def start_update_query(agg: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str],
                       available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate by ``keys`` in update mode into a published table."""
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(changed_rows_writer(table_path, keys))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append_query(rows: DataFrame, table_path: str, checkpoint: str,
                       partition_by: Sequence[str] = (), available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table with the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", table_path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
