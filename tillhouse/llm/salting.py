"""Salted lookup joins for skewed join keys, such as the digest of a heavily duplicated text."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_SALTS = 4096


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    store: Callable[[DataFrame], DataFrame],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting the key with a hash of ``salt_columns``.

    Lookup rows are replicated only for the salts that occur with their key. The salted table is materialized so
    Spark knows its size and can broadcast it if it is small, avoiding a shuffle of ``df``. ``keys_df`` is an
    optional cheaper source of the key and ``salt_columns`` for all rows of ``df``.
    """
    salt = pmod(xxhash64(*salt_columns), lit(_NUM_SALTS)).alias("_salt")
    salted_keys = (
        (df if keys_df is None else keys_df).select(key, salt).dropna().distinct()
    )
    return (
        df.select("*", salt)
        .join(store(salted_keys.join(lookup_df, key)), [key, "_salt"], "left")
        .drop("_salt")
    )
