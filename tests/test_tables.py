"""Tests for stored tables: layout, atomic replacement and partition maintenance."""

import random
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, expr, lit, pmod

from tests.support import values
from tillhouse import scratch
from tillhouse.operators import pruning
from tillhouse.operators.pruning import covering_range_predicate
from tillhouse.sources import tables
from tillhouse.sources.tables import TableLayout, Table, export

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
BY_DAY = TableLayout(day="day", cluster_by=("store", "id"))
BY_STORE = TableLayout(cluster_by=("store",), keyed=True)


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(
        list(data), "id int, day date, store string"
    )


def test_replace_is_idempotent_and_preserves_column_order_and_null_dates(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), BY_DAY)
    for _ in range(2):
        table.replace(rows((1, MONDAY, "a"), (2, None, "b")))
    assert values(table.read()) == [(1, MONDAY, "a"), (2, None, "b")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), BY_DAY)
    table.replace(rows((1, MONDAY, "a")))
    failing_df = rows((2, MONDAY, "a"), (3, TUESDAY, "b")).filter(
        assert_true(col("id") < 3).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read()) == [(1, MONDAY, "a")]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, MONDAY, "a")))
    snapshot_df = table.read()
    table.replace(rows((2, MONDAY, "a")))
    assert values(snapshot_df, "id") == [(1,)]


def test_merge_moves_rows_drops_empty_partitions_and_preserves_others(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), BY_DAY)
    table.replace(rows((1, MONDAY, "a"), (2, TUESDAY, "a"), (None, None, "a")))
    (tuesday_folder,) = (folder for folder in table.folders() if str(TUESDAY) in folder)
    table.merge(
        rows((1, MONDAY, "a"), (1, None, "b"), (None, None, "a")),
        ["id"],
        rows((1, None, "b")),
        position=4,
    )
    assert values(table.read()) == [(1, None, "b"), (2, TUESDAY, "a")]
    assert tuesday_folder in table.folders() and len(table.folders()) == 2
    assert table.position() == 4


def test_rejects_rows_outside_replaced_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), BY_DAY)
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(rows((1, TUESDAY, "a")), {str(MONDAY)})
    assert not table.exists()


def test_read_rejects_mismatched_key(spark, tmp_path, rows):
    Table(spark, str(tmp_path), BY_STORE).replace(rows((1, MONDAY, "a")))
    with pytest.raises(ValueError, match="keyed by"):
        Table(spark, str(tmp_path), TableLayout(cluster_by=("id",), keyed=True)).read()


def test_keyed_table_applies_and_compacts_merges_without_rewriting_base_files(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), BY_STORE)
    rng = random.Random(1)
    history_df = spark.range(30_000).selectExpr(
        "int(id) AS id", f"date'{MONDAY}' AS day", "'old' AS store"
    )
    table.replace(history_df.union(rows((0, MONDAY, "a"), (0, MONDAY, None))))
    (base_folder,), expected = table.folders(), {"a": [0], None: [0]}
    for step in range(1, 9):
        changes = {
            store: [step] * rng.randrange(3)
            for store in rng.sample(["a", "b", "c", None], 2)
        }
        updates_df = rows(
            *(
                (row_id, MONDAY, store)
                for store, row_ids in changes.items()
                for row_id in row_ids
            )
        )
        table.merge(
            rows(*((0, None, store) for store in changes)), ["store"], updates_df
        )
        expected |= changes
    keys_df = spark.createDataFrame([(store,) for store in expected], "store string")
    actual = Counter(values(table.read_keys(keys_df), "store", "id"))
    assert actual == Counter(
        (store, row_id) for store, row_ids in expected.items() for row_id in row_ids
    )
    assert Table(spark, str(tmp_path)).read().count() == 30_000 + actual.total()
    assert table.folders()[0] == base_folder and len(table.folders()) <= 4


@pytest.mark.parametrize(
    "key",
    ["id", "concat('T', lpad(id, 9, '0'))", "date_add(date'1500-01-01', int(id))"],
)
def test_range_predicate_stays_selective_with_outlier_keys(spark, key):
    history_df = spark.range(200_000).select("id", expr(key).alias("key"))
    batch_df = history_df.filter("id in (7, 12345) or id >= 199000")
    assert (
        batch_df.count()
        == history_df.filter(covering_range_predicate(batch_df, "key")).count()
    )
    assert history_df.filter(
        covering_range_predicate(batch_df.limit(0), "key")
    ).isEmpty()


def test_range_predicate_covers_keys_of_any_length(spark):
    keys = [
        None,
        "",
        "T1",
        "T1" + "x" * 256,
        "é" * 40,
        *(f"T{number}" for number in range(100, 130)),
    ]
    batch_df = spark.createDataFrame([(key,) for key in keys], "key string")
    assert batch_df.filter(covering_range_predicate(batch_df, "key")).count() == len(
        keys
    )


@pytest.mark.parametrize("listed", [3, 1000])
def test_read_keys_returns_current_rows_with_file_and_page_pruning(
    spark, tmp_path, monkeypatch, rows, listed
):
    monkeypatch.setattr(tables, "_SEARCHED_BYTES", 5000)
    monkeypatch.setattr(pruning, "_MAX_LISTED_VALUES", listed)
    monkeypatch.setitem(pruning.PRUNING_WRITE_OPTIONS, "maxRecordsPerFile", 150)
    history = [
        (row_id, MONDAY, f"s{row_id // 3:03d}" if row_id % 3 else "hot")
        for row_id in range(1, 1500)
    ]
    table = Table(spark, str(tmp_path), BY_STORE)
    table.replace(rows(*history, (0, MONDAY, None)))
    table.merge(
        rows((0, None, "s007"), (0, None, "s008")),
        ["store"],
        rows((-1, TUESDAY, "s007")),
    )
    keys = [None, "a", "hot", "s000", "s007", "s008", "s250x", "s499", "z"]
    expected = [
        -1,
        0,
        *(row_id for row_id, _, store in history if store in ("hot", "s000", "s499")),
    ]
    actual_df = table.read_keys(
        spark.createDataFrame([(key,) for key in keys * 2], "store string")
    )
    assert values(actual_df, "id") == [(row_id,) for row_id in expected]


def test_sparse_key_lookup_reads_similar_bytes_at_10x_table_size(
    spark, tmp_path, record_property
):
    session = spark.newSession()
    # Hadoop only reports the bytes actually requested when vectored reads and its 64 KB read-ahead are disabled.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    session.conf.set("fs.file.impl.disable.cache", "true")
    session.conf.set("io.file.buffer.size", "512")

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    def measure_lookup(size):
        key = "concat('T', lpad(id, 10, '0')) AS store"
        table = Table(session, str(tmp_path / str(size)), BY_STORE)
        table.replace(
            session.range(size).selectExpr(
                key, "xxhash64(id) AS one", "xxhash64(id, 1) AS other"
            )
        )
        updates_df = session.range(1000).selectExpr(
            f"id * {size // 1000} + pmod(hash(id), {size // 1000}) AS id"
        )
        bytes_before = get_bytes_read()
        assert (
            table.read_keys(
                updates_df.union(session.range(size, size + 50_000)).selectExpr(key)
            ).count()
            == 1000
        )
        return get_bytes_read() - bytes_before, table.location.size()

    (small_bytes, _), (large_bytes, stored_bytes) = measure_lookup(
        500_000
    ), measure_lookup(5_000_000)
    record_property(
        "bytes",
        {
            "read": small_bytes,
            "read_at_tenfold": large_bytes,
            "stored_at_tenfold": stored_bytes,
        },
    )
    assert large_bytes < 1.6 * small_bytes and large_bytes < stored_bytes / 4


def test_export_overwrites_previous_rows(spark, tmp_path, rows):
    for row_id in (1, 2):
        export(rows((row_id, MONDAY, "a")), str(tmp_path), "audience")
    assert pq.read_table(tmp_path / "audience")["id"].to_pylist() == [2]


def test_skewed_partition_is_split_into_sorted_non_overlapping_files(spark, tmp_path):
    sales_df = spark.range(4000).select(
        "id", lit(MONDAY).alias("day"), pmod(F.hash("id"), lit(3)).alias("store")
    )
    Table(spark, str(tmp_path), BY_DAY).replace(sales_df)
    rows_per_file = [
        pq.ParquetFile(file).read().to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    keys_per_file = sorted(
        [(row["store"], row["id"]) for row in rows] for rows in rows_per_file
    )
    assert len(keys_per_file) > 1
    assert sum(keys_per_file, []) == sorted(sum(keys_per_file, []))


def test_small_table_writes_one_file_despite_high_shuffle_partition_count(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    sales_df = session.range(4000).select(
        "id", lit(MONDAY).alias("day"), lit("a").alias("store")
    )
    Table(session, str(tmp_path), BY_DAY).replace(sales_df)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_only_folders_without_current_rows_are_superseded(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), BY_DAY)
    table.replace(rows((0, MONDAY, "a")))
    (initial_folder,) = table.folders()
    table.replace(rows((1, MONDAY, "a"), (2, TUESDAY, "a")))
    monday_folder, _ = table.folders()
    table.replace_partitions(rows((3, MONDAY, "a")), {str(MONDAY)})
    assert sorted(table.superseded()) == sorted(
        [initial_folder.partition("/")[0], monday_folder]
    )


def test_scratch_paths_are_under_shared_folder(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    assert Path(scratch.new_scratch_path(spark, "trial")).parent == shared_folder
