"""Scratch directories on storage shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configured
from tillhouse.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> Location:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).path}/{prefix}-{uuid4().hex}"


def resolve_target_dir(spark: SparkSession, target_dir: str | None) -> str:
    """Return a job's output directory, defaulting to a new scratch path for a trial run."""
    return target_dir or new_scratch_path(spark, "run")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for deciding whether to broadcast the result.
    """
    return _materialize(rows, get_scratch_dir(rows.sparkSession).fresh("scratch-").path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits.

    Shuffle file cleanup is enabled within the context, so a multi-step job only needs enough disk for
    its largest step. Use ``materialize`` for results that must outlive the context.
    """
    scratch_dir = new_scratch_path(spark, "steps")
    try:
        with configured(spark, _SHUFFLE_CLEANUP_SETTING, True):
            yield lambda rows: _materialize(rows, f"{scratch_dir}/{uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
