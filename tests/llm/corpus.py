"""Small synthetic corpora and edge-case rows that every text operator must handle."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ré", "sa", "ti", "vo", "zu")

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r"),
    (903, "Lone"),
    (904, "Éclair İstanbul ΣΊΣΥΦΟΣ 日本語 text 🙂 nul\0byte"),
    (None, "a row without an id"),
    (None, None),
    (905, "the same row twice over"),
    (905, "the same row twice over"),
    (906, "one id and a first text"),
    (906, "one id and a second text, which is longer"),
    # These two texts have the same 32-bit hash in Spark.
    (907, "note 53848 holds a second text"),
    (907, "note 75398"),
    (-7, "x" * 5000),
]


def generate_text(seed: int, n_words: int, syllables: int = 3) -> str:
    """Generate text from random words. Fewer syllables per word make repeated words and phrases more likely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=syllables)) for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: list[tuple], *extra_columns: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test for column name collisions."""
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string"
    )
    return df.withColumns({name: lit("extra") for name in ("variant", *extra_columns)})


def sorted_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, regardless of nulls or value types."""
    return sorted((tuple(row) for row in rows), key=repr)
