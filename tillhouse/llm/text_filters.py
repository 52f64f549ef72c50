"""Five common quality filters for web text, expressed as per-document failure conditions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from tillhouse.llm.salting import salted_lookup_join
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.words import flatten, parent_indices, run_starts, split_words

_SYMBOL_PATTERN = "[#$%&*|]"
_METRICS_SCHEMA = """doc_id long, source string, content binary,
    n_words long, n_distinct long, n_capitals long, n_chars long, has_symbols boolean"""


def failure_conditions(
    min_words: int = 200, min_distinct_pct: int = 50, max_uppercase_pct: int = 2
) -> dict[str, Column]:
    """Return predicates on document metrics: A too short, B repetitive, C excess uppercase, D symbols, E duplicate."""
    return {
        "A": col("n_words") < min_words,
        "B": 100 * col("n_distinct") < min_distinct_pct * col("n_words"),
        "C": 100 * col("n_capitals") > max_uppercase_pct * col("n_chars"),
        "D": col("has_symbols"),
        "E": col("is_copy"),
    }


def compute_document_metrics(
    documents: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``doc_id``, ``source`` and the filter metrics for each row, scanning the text only once.

    Words are split on ASCII whitespace and compared exactly. ``is_copy`` is true if a smaller id has the same
    text, so rows tied for the minimum id are not flagged. Rows with a null id are excluded from duplicate
    detection. Null text is treated as empty, and long texts are not truncated. Other columns are ignored, and
    empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    keys = (
        col("doc_id").cast("long"),
        col("source").cast("string"),
        unhex(sha2(text, 256)).alias("content"),
    )
    metrics = store(
        map_batches(
            documents.select(*keys, text.alias("text")),
            _compute_batch_metrics,
            _METRICS_SCHEMA,
        )
    )
    id_ranges = metrics.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = id_ranges.filter("first_id < last_id").drop("last_id")
    joined = salted_lookup_join(metrics, duplicates, "content", ["doc_id"], store)
    is_duplicate = coalesce(col("doc_id") > col("first_id"), lit(False))
    return joined.withColumn("is_copy", is_duplicate).drop("content", "first_id")


def _compute_batch_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts = batch["text"]
        words = split_words(batch["text"])
        row_word_keys = np.sort(
            parent_indices(words.counts()) << 32
            | pc.dictionary_encode(words.strings()).indices.to_numpy()
        )
        data, text_offsets = flatten(texts)
        byte_values = np.frombuffer(data, np.uint8)
        uppercase_pos = np.flatnonzero(
            (byte_values >= ord("A")) & (byte_values <= ord("Z"))
        )
        yield {
            **{name: batch[name] for name in ("doc_id", "source", "content")},
            "n_words": words.counts(),
            "n_distinct": np.diff(
                np.searchsorted(run_starts(row_word_keys), words.bounds)
            ),
            "n_capitals": np.diff(np.searchsorted(uppercase_pos, text_offsets)),
            "n_chars": pc.utf8_length(texts),
            "has_symbols": pc.match_substring_regex(texts, _SYMBOL_PATTERN),
        }
