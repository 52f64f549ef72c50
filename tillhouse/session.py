"""Utilities for creating and configuring a SparkSession and running independent jobs concurrently."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

# Maps (session ID, config key) to (number of active overrides, original value).
_CONFIGURED: dict[tuple[int, str], tuple[int, str | None]] = {}
_CONFIG_LOCK = Lock()

# A Parquet split of this size decompresses to at most a few hundred MB for narrow rows such as stock counts.
SMALL_SPLIT_BYTES = 8 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the warehouse jobs. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.enabled": "false",
            # By default, Spark launches one listing task per directory and then caches the listing indefinitely.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
            "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, setting: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    key = id(spark), setting
    with _CONFIG_LOCK:
        ref_count, original_value = _CONFIGURED.get(key) or (
            0,
            spark.conf.get(setting, None),
        )
        _CONFIGURED[key] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _CONFIG_LOCK:
            ref_count, original_value = _CONFIGURED.pop(key)
            if ref_count > 1:
                _CONFIGURED[key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit directory listing to one task per core, unless the session already sets a limit."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return configured(
        spark,
        setting,
        spark.conf.get(setting, None) or spark.sparkContext.defaultParallelism,
    )


def use_small_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the split size for deduplicating mostly distinct rows, where each task holds its whole input."""
    setting = "spark.sql.files.maxPartitionBytes"
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(setting)
        )
    )
    return configured(spark, setting, min(current_bytes, SMALL_SPLIT_BYTES))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata without requiring Python workers on the executors."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct)))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
