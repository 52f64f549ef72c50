"""Helpers for reading file streams and writing micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark's file source stops tracking files after a week and skips any that look older than that.
_MAX_FILE_AGE = "36500d"

# The first foreachBatch call in a process starts PySpark's callback server, a step that is not thread-safe.
_FIRST_CALLBACK_LOCK = Lock()


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger interval and size limit for a stream's micro-batches.

    If ``every`` is set, e.g. to ``"1 minute"``, the stream runs until stopped; otherwise, until it has caught up.
    A batch reads whole files, at least one, up to ``batch_bytes``.
    """

    every: str | None = None
    batch_bytes: int = 256 * 1024**3


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    batch_config: MicroBatchConfig = MicroBatchConfig(),
    **options: str,
) -> DataFrame:
    """Stream all existing and future files at a path or glob. ``options`` are format-specific reader options."""
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    reader = reader.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=batch_config.batch_bytes,
    )
    # Turn the last path segment into a glob so it can match either a single file or a directory.
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent or '.'}/{{{name}}}")


def run_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    batch_config: MicroBatchConfig = MicroBatchConfig(),
    output_mode: str = "append",
) -> None:
    """Pass each micro-batch to ``write_batch`` and block until the query terminates.

    Spark replays an unfinished batch after a restart, so ``write_batch`` must be idempotent. To support
    this, it receives a batch name that is stable across replays and unique across all streams.
    """
    spark_context = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            f"{spark_context.getLocalProperty('sql.streaming.queryId')}-{batch_id:010d}",
        )

    trigger = (
        {"processingTime": batch_config.every}
        if batch_config.every
        else {"availableNow": True}
    )
    with _FIRST_CALLBACK_LOCK:
        writer = stream_df.writeStream.foreachBatch(process_batch)
    query = (
        writer.outputMode(output_mode)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
