"""Exactly-once ingestion of landing files into bronze.

The landing zone is read as a file stream that stops once all available files are processed. The
checkpoint tracks the files in each micro-batch, and each batch is written under its batch ID, so
reruns and restarts are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    left,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.measures import row_count
from tillhouse.session import cached
from tillhouse.sources import schemas
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.loads import check_schema
from tillhouse.sources.records import RECORD, parse_csv, parse_json
from tillhouse.sources.streams import run_batches, stream_files

SOURCE_SYSTEM = "landing"


@dataclass(frozen=True)
class TextFormat:
    """A text format for landing files and its target bronze table."""

    suffix: str
    table: str
    schema: StructType
    parser: Callable[[DataFrame, str, StructType], DataFrame]
    has_header: bool

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add ``is_skipped`` for empty and header lines, and the parsed ``record`` for valid lines."""
        line = col("line_text")
        is_skipped = line == ""
        if self.has_header:
            is_skipped |= line.startswith(f"{self.schema.names[0]},")
        parsed_df = self.parser(lines_df, "line_text", self.schema)
        return parsed_df.withColumns(
            {"is_skipped": is_skipped, RECORD: when(~is_skipped, col(RECORD))}
        )


SALES_CSV = TextFormat(
    ".csv", "raw_transactions", schemas.SALE, parse_csv, has_header=True
)
STOCK_JSONL = TextFormat(
    ".jsonl", "raw_inventory", schemas.STOCK, parse_json, has_header=False
)
TEXT_FORMATS = (SALES_CSV, STOCK_JSONL)


def load_text_files(
    bronze: Bronze, files: str, text_format: TextFormat, run_ts: datetime
) -> None:
    """Append valid lines from new files at a path or glob to bronze, and quarantine malformed lines."""
    table = bronze.table(text_format.table).create()
    quarantine = bronze.table("quarantine").create()

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            text_format.parse(batch_df).filter(~col("is_skipped"))
        ) as parsed_df:
            with_audit_df = parsed_df.withColumns(_audit_values(run_ts))
            is_valid = col(RECORD).isNotNull()
            table.append(
                with_audit_df.filter(is_valid).select(
                    f"{RECORD}.*", *schemas.AUDIT.names
                ),
                batch_id,
            )
            quarantine.append(
                with_audit_df.filter(~is_valid).select(*quarantine.schema.names),
                batch_id,
            )

    # Lines end in LF or CRLF. By default, Spark would also split on a lone CR inside a field.
    raw_df = stream_files(
        bronze.spark, files, "text", schemas.record(value=schemas.TEXT), lineSep="\n"
    )
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("file_name"), stripped_line.alias("line_text")
    )
    run_batches(
        lines_df,
        write_batch,
        bronze.checkpoint(f"{text_format.table}{text_format.suffix}"),
    )


def load_parquet_files(bronze: Bronze, name: str, files: str, run_ts: datetime) -> None:
    """Append new Parquet files at a path to a bronze table, filling in null audit values.

    Nothing is loaded unless the merged schema of all source files matches the table schema.
    """
    spark = bronze.spark
    table = bronze.table(name).create()
    check_schema(
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(files)
        .schema,
        table.schema,
    )
    audit_cols = {
        column: coalesce(column, default)
        for column, default in _audit_values(run_ts).items()
    }
    stream_df = stream_files(spark, files, "parquet", table.schema).withColumns(
        audit_cols
    )
    run_batches(stream_df, table.append, bronze.checkpoint(f"{name}.parquet"))


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Return the loaded, skipped and rejected line counts and the first rejected line number for each file."""
    file_name = col("file_name")
    status_df = lines_df.filter(
        ~greatest(*(file_name.endswith(fmt.suffix) for fmt in TEXT_FORMATS))
    ).select(
        "file_name",
        "line_no",
        lit(True).alias("is_skipped"),
        lit(False).alias("is_loaded"),
    )
    for fmt in TEXT_FORMATS:
        parsed_df = fmt.parse(lines_df.filter(file_name.endswith(fmt.suffix)))
        status_df = status_df.union(
            parsed_df.select(
                "file_name", "line_no", "is_skipped", col(RECORD).isNotNull()
            )
        )
    is_rejected = ~col("is_skipped") & ~col("is_loaded")
    return status_df.groupBy("file_name").agg(
        row_count().alias("total_lines"),
        count_if("is_loaded").alias("loaded_lines"),
        count_if("is_skipped").alias("skipped_lines"),
        count_if(is_rejected).alias("rejected_lines"),
        F.min(when(is_rejected, col("line_no"))).alias("first_rejected_line"),
    )


def _audit_values(run_ts: datetime) -> dict[str, Column]:
    return {
        "_ingested_at": timestamp_literal(run_ts),
        "_source_system": lit(SOURCE_SYSTEM),
    }
