"""Range partitioning that avoids computing an expensive DataFrame twice.

``repartitionByRange`` first runs everything since the last shuffle just to sample its partition bounds.
When the keys are available from a plain scan, the bounds are sampled from that instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

_KEY, _RANGE = "_range_key", "_range_number"

_SAMPLES_PER_RANGE = 200


def range_partition(
    df: DataFrame, keys_df: DataFrame, key_count: int, num_partitions: int
) -> DataFrame:
    """Partition ``df`` into ascending ranges of the ``keys_df`` columns, with roughly equal key counts.

    The key values affect only partition balance. Every row is assigned a partition, and nulls sort first.
    """
    lower_bounds = _range_lower_bounds(keys_df, key_count, num_partitions)
    assigned_df = df.withColumns({_KEY: struct(*keys_df.columns), _RANGE: lit(0)})
    for power in reversed(range((num_partitions - 1).bit_length())):
        candidate_index = col(_RANGE) + (1 << power)
        meets_lower_bound = col(_KEY) >= get(lower_bounds, candidate_index)
        assigned_df = assigned_df.withColumn(
            _RANGE, when(meets_lower_bound, candidate_index).otherwise(col(_RANGE))
        )
    return (
        assigned_df.drop(_KEY).repartitionById(num_partitions, col(_RANGE)).drop(_RANGE)
    )


def _range_lower_bounds(
    keys_df: DataFrame, key_count: int, num_partitions: int
) -> Column:
    """Return the lower bounds of the ranges as a constant, so partitioning is deterministic across task retries."""
    sample_df = keys_df.sample(
        min(1.0, num_partitions * _SAMPLES_PER_RANGE / max(key_count, 1)), seed=0
    )
    sorted_keys_df = sample_df.agg(
        sort_array(collect_list(struct(*keys_df.columns))).alias(_KEY)
    )
    indices = sequence(lit(0), lit(num_partitions - 1))
    lower_bounds = transform(
        indices,
        lambda index: get(_KEY, (index / num_partitions * size(_KEY)).cast("int")),
    )
    (bounds_json,) = sorted_keys_df.select(to_json(lower_bounds)).first()
    return from_json(lit(bounds_json), ArrayType(keys_df.schema))
