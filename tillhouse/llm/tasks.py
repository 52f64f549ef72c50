"""Helpers for applying Python functions to DataFrames in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, transform, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.words import run_starts

BATCH_BYTES = 2 << 20
DOCUMENT_KEY = ["doc_id", "variant"]

Columns = dict[str, pa.Array | np.ndarray | list]


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, adding a ``variant`` hash to distinguish texts that share an id."""
    text = col("text").cast("string")
    return documents.select(
        col("doc_id").cast("long"),
        text_variant_hash(text).alias("variant"),
        text.alias("text"),
    )


def text_variant_hash(text: Column) -> Column:
    """Hash the text to 64 bits, since enough texts may share an id (or a null id) for 32-bit hashes to collide."""
    return xxhash64(text.cast("string"))


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` once per partition. It yields dicts of columns; missing columns are filled with nulls.

    Input with a ``text`` column is split into batches of a few megabytes, and an oversized text gets its own batch.
    """
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    is_dealt: bool = False,
) -> DataFrame:
    """Apply ``work`` to batches sorted by an integer key, never splitting a group across batches.

    Unlike ``applyInArrow``, this handles thousands of small groups per call. The caller must bound the group size.
    Set ``is_dealt`` to skip the shuffle when the input is already partitioned by ``key``.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start or buffered and buffered[0][key][0].as_py() != keys[0]:
                yield from work(
                    pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield from work(pa.concat_batches(buffered))

    return map_batches(
        (rows if is_dealt else rows.repartition(key)).sortWithinPartitions(key),
        process_partition,
        schema,
    )


def groups(batch: pa.RecordBatch, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one slice per group from a batch sorted by ``key``."""
    starts = run_starts(batch[key].to_numpy()).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def make_struct_udf(
    work: Callable[[Iterator[pa.Array]], Iterable[Columns]], schema: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that returns one struct per input value, so the other columns stay in the JVM."""
    arrow_schema = _arrow_schema(schema)

    def struct_udf(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            chunk["text"]
            for array in arrays
            for chunk in _split_batch(pa.record_batch({"text": array}))
        )
        for columns in work(chunks):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()
        _release_memory()

    return arrow_udf(struct_udf, StructType.fromDDL(schema))


def with_struct_fields(rows: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing existing columns with the same names."""
    return rows.withColumns({name: struct_col[name] for name in names})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it several times."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _release_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if "text" in batch.schema.names and batch.schema.field("text").type in (
        pa.string(),
        pa.large_string(),
    ):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        starts = run_starts(chunk_ids, sizes > BATCH_BYTES).tolist()
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(starts, [*starts[1:], len(batch)])
        )
    elif len(batch):
        yield batch


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))

    def build_array(field: pa.Field) -> pa.Array:
        values = columns.get(field.name, pa.nulls(n_rows))
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.RecordBatch.from_arrays(
        [build_array(field) for field in arrow_schema], schema=arrow_schema
    )
