"""Column expressions for business and surrogate keys."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, when, xxhash64


def all_present(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def surrogate_key(*columns: str) -> Column:
    """Return a deterministic 64-bit hash of a business key, or null if any key column is null."""
    return when(all_present(*columns), xxhash64(*columns))
