"""Finding benchmark text in training documents by winnowing, in SQL functions alone.

After Schleimer, Wilkerson and Aiken, "Winnowing" (2003). Of the k-grams in each window of words, the
one with the least hash is a fingerprint. Equal windows choose the same k-gram at the same offset, so
joining the fingerprints of both sides finds every shared window while only a fraction of the k-grams
takes part. Each hit is then extended to the whole window around it and compared word for word.

Short items need shorter k-grams. Windows with the same k share one pass over the corpus, which is
winnowed for the shortest of them; a longer one takes the fingerprint of its beginning.
"""

import string
from collections.abc import Callable
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from tillhouse.llm.tasks import DOCUMENT_KEY, with_document_key, text_variant_hash
from tillhouse.operators.joins import join_null_safe
from tillhouse.scratch import materialize, scratch_tables

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A k-gram's position replaces the low bits of its hash, so the least value also says where it is.
_POSITION_MASK = 2**31 - 1
# The sieve has at most 2**20 words of 64 bits, and a fingerprint sets three bits in one of them.
_SIEVE_ADDRESS_BITS, _SIEVE_PROBES = 20, 3


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """For each document, the words it shares with benchmark items in runs of ``window`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. An item
    with fewer words is one window. Each row gives ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    shared window), the ids of the items concerned as sorted strings in ``items``, and ``contaminated``.

    A null text has no words, in a document or an item. An item without an id marks words but is not
    listed. Repeated items count once. Each document row is judged by its own whole text, however long, whether
    its id is null or repeated. Other columns are ignored, and an empty benchmark contaminates nothing.
    """
    sized = with_document_key(documents).select(
        *DOCUMENT_KEY,
        coalesce(regexp_count("text", lit(_MIXED_CASE_WORD_PATTERN)), lit(0)).alias(
            "n_words"
        ),
    )
    judged = join_null_safe(
        sized, find_matching_windows(documents, benchmark, window), DOCUMENT_KEY, "left"
    )
    return judged.select(
        "doc_id",
        col("n_words").cast("long"),
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The rows, with all their columns, that share no window with the benchmark."""
    hits = find_matching_windows(documents, benchmark, window)
    rows = documents.alias("rows")
    hits = hits.select(DOCUMENT_KEY).alias("hits")
    same_id = col("rows.doc_id").eqNullSafe(col("hits.doc_id"))
    return rows.join(
        hits,
        same_id & (text_variant_hash(col("rows.text")) == col("hits.variant")),
        "left_anti",
    )


def find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """``n_hit`` and ``items`` for each contaminated document."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = with_document_key(documents)
    with scratch_tables(documents.sparkSession) as store:
        items = benchmark.select(
            col("item_id").cast("string"), _words(col("text")).alias("words")
        )
        items = store(
            items.withColumn("size", least(F.size("words"), lit(window))).filter(
                "size > 0"
            )
        )
        sizes = sorted(
            row.size for row in items.select("size").distinct().collect()
        ) or [window]
        passes = [list(alike) for _, alike in groupby(sizes, _gram_size)]
        windows = store(
            reduce(
                DataFrame.union,
                (_build_benchmark_windows(items, alike) for alike in passes),
            ).distinct()
        )
        prints = store(
            windows.select("gram", "fingerprint", "size", "offset").distinct()
        )

        corpus = texts.select(*DOCUMENT_KEY, _words(col("text")).alias("words"))
        found = reduce(
            DataFrame.union, (_fingerprint_documents(corpus, alike) for alike in passes)
        )
        hits = apply_bloom_filter(found, prints).join(prints, ["gram", "fingerprint"])
        start = greatest(col("at") - col("offset"), lit(0))
        phrase = _phrase("context", start - col("context_start"))
        extended = hits.select(*DOCUMENT_KEY, start.alias("start"), "size", phrase)
        # The end of a text can cut a window down to the phrase of a shorter item, so the sizes must agree too.
        confirmed = extended.join(
            windows.select("size", "phrase", "item_id"), ["size", "phrase"]
        )
        covered = flatten(
            collect_set(sequence("start", col("start") + col("size") - 1))
        )
        return materialize(
            confirmed.groupBy(DOCUMENT_KEY).agg(
                F.size(array_distinct(covered)).alias("n_hit"),
                sort_array(collect_set("item_id")).alias("items"),
            )
        )


def apply_bloom_filter(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All rows whose ``fingerprint`` is a wanted one, and a few others, found without shuffling the rows.

    The sieve is a blocked Bloom filter kept as a table. It holds at most 16 MB however many fingerprints are
    wanted, so it can be broadcast where they cannot; more of them only let more other rows through.
    """
    fingerprint = col("fingerprint")
    address = fingerprint.bitwiseAND(2**_SIEVE_ADDRESS_BITS - 1)
    places = (
        shiftright(fingerprint, _SIEVE_ADDRESS_BITS + 6 * n).bitwiseAND(63)
        for n in range(_SIEVE_PROBES)
    )
    one = lit(1).cast("long")
    bits = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, place.cast("int")) for place in places),
    )
    sieve = wanted.groupBy(address.alias("_address")).agg(bit_or(bits).alias("_bits"))
    passes = (address == col("_address")) & (col("_bits").bitwiseAND(bits) == bits)
    return rows.join(broadcast(sieve), passes, "left_semi")


def _words(text: Column) -> Column:
    lowered = translate(
        coalesce(text.cast("string"), lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _phrase(words: str, start: Column) -> Column:
    return array_join(F.slice(words, start + 1, col("size")), " ").alias("phrase")


def _gram_size(size: int) -> int:
    """The largest power of two up to half a window: long enough to be rare, and hashed in few passes."""
    return 2 ** max(0, size.bit_length() - 2)


def _build_benchmark_windows(items: DataFrame, sizes: list[int]) -> DataFrame:
    """Every window of the items whose windows have one of these sizes, with its fingerprint and where that lies."""
    winnowed = _winnow(items.filter(col("size").isin(sizes)), min(sizes))
    whole = F.slice("minima", 1, F.size("words") - col("size") + 1)
    each = winnowed.select("*", posexplode(whole).alias("start", "least"))
    at = col("least").bitwiseAND(_POSITION_MASK).cast("int")
    return each.select(
        "item_id",
        "size",
        _phrase("words", col("start")),
        lit(_gram_size(min(sizes))).alias("gram"),
        get("grams", at).alias("fingerprint"),
        (at - col("start")).alias("offset"),
    )


def _fingerprint_documents(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """The fingerprints of the documents for windows of these sizes, each position once.

    Each comes with the words that a window around it can reach, so a hit never has to find its text again.
    Those words are cut out only for the fingerprints that pass the sieve.
    """
    shortest = min(sizes)
    gram = _gram_size(min(sizes))
    chosen = _winnow(documents, shortest).withColumn(
        "least", explode_outer(array_distinct("minima"))
    )
    at = col("least").bitwiseAND(_POSITION_MASK).cast("int")
    context_start = greatest(at - shortest + gram, lit(0))
    return chosen.select(
        *DOCUMENT_KEY,
        lit(gram).alias("gram"),
        at.alias("at"),
        coalesce(get("grams", at), lit(0)).alias("fingerprint"),
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, at + max(sizes) - context_start).alias(
            "context"
        ),
    )


def _winnow(rows: DataFrame, size: int) -> DataFrame:
    """Add the hashes of all k-grams as ``grams``, and for each window the least of them as ``minima``."""
    gram = _gram_size(size)
    rows = rows.withColumn("grams", transform("words", lambda word: xxhash64(word)))
    rows = _reduce_sliding_windows(
        rows, "grams", gram, lambda left, right: xxhash64(left, right)
    )
    placed = transform(
        "grams", lambda value, at: value.bitwiseAND(~_POSITION_MASK) + at
    )
    return _reduce_sliding_windows(
        rows.withColumn("minima", placed),
        "minima",
        size - gram + 1,
        lambda a, b: least(a, b),
    )


def _reduce_sliding_windows(
    rows: DataFrame, name: str, width: int, combine: Callable[[Column, Column], Column]
) -> DataFrame:
    """Combine every ``width`` consecutive elements of a list, doubling the width with each pass."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        length = greatest(F.size(name) - step, lit(0))
        rows = rows.withColumn(
            name,
            zip_with(
                F.slice(name, 1, length), F.slice(name, step + 1, length), combine
            ),
        )
        reached += step
    return rows
