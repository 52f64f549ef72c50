"""Convert raw documents to training tokens: filter toxicity, deduplicate, decontaminate, mask secrets and tokenize.

Each stage consumes the full output of the previous stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct, when

from tillhouse.llm import bpe, decontamination, near_duplicates, secrets, toxicity
from tillhouse.llm.corpus import WORD_BPE, held_out, read_table, tokenizer_path
from tillhouse.scratch import materialize, scratch_tables
from tillhouse.session import configured

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "1m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.5.

    Null and empty texts have no evidence of toxicity and are kept. Long texts are scored without truncation.
    Duplicate rows are kept or dropped together, and empty input returns an empty result.
    """
    _configure_batch_size(spark)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out(5))
    )
    return docs.filter(toxicity.score_text(col("text"), model)["score"] < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of texts sharing 80% of their five-word shingles.

    Texts without words and rows with a null ID are not clustered. Ties on ID and text are broken
    deterministically. Long texts are compared without truncation, and empty input returns an empty result.
    """
    _configure_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Long texts are searched without truncation. Duplicate rows are kept or
    dropped together, and empty input returns an empty result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged. Long texts are
    scanned without truncation, and empty input returns an empty result.
    """
    scanned_df = secrets.find_secrets(docs.select(struct("*").alias("row"), "text"))
    masked_df = scanned_df.select(
        "row", "secrets", secrets.redact(col("text"), col("secrets")).alias("text")
    )
    updated_columns = {
        "text": col("text"),
        "n_chars": when(size("secrets") > 0, length("text")).otherwise(
            col("row.n_chars")
        ),
    }
    return masked_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, ``token_ids`` and the SHA-256 digest of the decoded text.

    Null and empty texts have no tokens. Long texts are encoded without truncation. Duplicate rows are
    preserved, and empty input returns an empty result.
    """
    _configure_batch_size(spark)
    return bpe.encode(docs, tokenizer_path(WORD_BPE), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _configure_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size unless the session already sets it.

    Text fills Spark's default 64 MB batches, which are held off-heap in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _SMALL_BATCH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing results as Parquet between stages.

    A stage called directly leaves the Arrow batch size reduced because its result is evaluated lazily. This
    function restores the original setting.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    batch_bytes = spark.conf.get(_BATCH_SETTING, None) or _SMALL_BATCH
    with configured(spark, _BATCH_SETTING, batch_bytes), scratch_tables(
        spark
    ) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
