"""Tests for the build log: releasing, holding, rolling back and expiring builds."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from tests.support import (
    SimulatedCrash,
    at,
    inject_crash_once,
    get_parquet_mtimes,
    values,
)
from tillhouse.models.builds import (
    HELD,
    RELEASED,
    BuildInputs,
    BuildExpiredError,
    ConcurrentBuildError,
)
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import jobs
from tillhouse.scratch import SHARED_FOLDER_SETTING, materialize
from tillhouse.session import create_local_dataframe
from tillhouse.sources import files
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.files import Location
from tillhouse.sources.snapshots import Snapshot

FACT = "fct_inventory"


@pytest.fixture
def warehouse(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path / "shared"))
    return Warehouse(session, str(tmp_path / "gold"))


def counts(spark, on_hand, *days):
    rows = ((date(2025, 1, day), "S1", "P1", on_hand) for day in days)
    return create_local_dataframe(
        spark,
        rows,
        "snapshot_date date, store_id string, product_id string, stock_on_hand long",
    )


def build(warehouse, run_day, *days, outcome=RELEASED):
    """Record a build that overwrites the given date partitions, using its December run day as the stock level."""
    with warehouse.builds.draft() as draft:
        draft.table(FACT).replace_partitions(
            counts(warehouse.spark, run_day, *days), {f"2025-01-0{d}" for d in days}
        )
        inputs = BuildInputs(Snapshot.of(Bronze(warehouse.spark, warehouse.root)))
        warehouse.builds.record(draft, outcome, december(run_day), inputs, ())


def december(day):
    return at(f"2025-12-{day:02d}")


def read_stock_levels(tables):
    return [
        level
        for (level,) in tables.read(FACT)
        .orderBy("snapshot_date")
        .select("stock_on_hand")
        .collect()
    ]


def get_build_statuses(warehouse):
    return [
        status
        for _, status in values(
            jobs.list_builds(warehouse.spark, warehouse.root), "number", "status"
        )
    ]


def run_expire_builds(warehouse, now, retention_days=7):
    return values(
        jobs.expire_builds(warehouse.spark, warehouse.root, now, retention_days),
        "kind",
        "removed",
    )


def test_stale_draft_cannot_overwrite_concurrent_commit(warehouse):
    build(warehouse, 1, 1)
    with warehouse.builds.draft() as stale_draft:
        stale_draft.table(FACT).replace(counts(warehouse.spark, 99, 1))
        build(warehouse, 2, 1)
        with pytest.raises(ConcurrentBuildError):
            warehouse.builds.amend(stale_draft)
    assert read_stock_levels(warehouse.gold()) == [2]


def test_expiry_deletes_only_unreferenced_files_and_resumes_after_crash(
    warehouse, monkeypatch
):
    build(warehouse, 1, 1, 2, 3, 4)
    first_dir, second_dir, third_dir, shared_dir = (
        Path(warehouse.path(FACT)) / name for name in warehouse.table(FACT).folders()
    )
    build(warehouse, 10, 1, 2, 3)
    build(warehouse, 11, 1)
    unmanaged_files = [
        third_dir / "part-00000.parquet",
        first_dir.parent / "notes.txt",
        first_dir.parents[1] / "notes.txt",
    ]
    for file in unmanaged_files:
        file.write_text("not the warehouse's")

    assert run_expire_builds(warehouse, december(17) - timedelta(microseconds=1)) == []
    inject_crash_once(monkeypatch, Location, "remove_if_own", at_call=2)
    with pytest.raises(SimulatedCrash):
        run_expire_builds(warehouse, december(17))
    assert (
        get_build_statuses(warehouse) == ["expired", "retained", "current"]
        and second_dir.exists()
    )
    assert run_expire_builds(warehouse, december(17)) == [
        ("superseded", False),
        ("superseded", True),
    ]

    assert (
        not first_dir.exists()
        and not second_dir.exists()
        and list(get_parquet_mtimes(third_dir)) == unmanaged_files[:1]
    )
    assert shared_dir.exists() and all(file.exists() for file in unmanaged_files)
    assert (
        read_stock_levels(warehouse.gold(december(10))),
        read_stock_levels(warehouse.gold()),
    ) == ([10, 10, 10, 1], [11, 10, 10, 1])
    with pytest.raises(BuildExpiredError):
        warehouse.gold(december(1))


def test_rollback_target_is_retained_and_expired_build_cannot_be_restored(warehouse):
    for run_day in (1, 2, 3):
        build(warehouse, run_day, 1)
    assert warehouse.builds.roll_back(december(4))
    build(warehouse, 5, 1, outcome=HELD)
    run_expire_builds(warehouse, december(31))
    assert get_build_statuses(warehouse) == [
        "expired",
        "current",
        "expired",
        "expired",
        "retained",
    ]
    assert not warehouse.builds.roll_back(december(31))
    assert (
        read_stock_levels(warehouse.gold()),
        read_stock_levels(warehouse.gold(december(5))),
    ) == ([2], [5])


def test_folders_from_previous_process_are_reported_but_not_deleted(
    warehouse, monkeypatch
):
    build(warehouse, 1, 1)
    build(warehouse, 2, 1)
    mtimes = get_parquet_mtimes(warehouse.root)
    monkeypatch.setattr(files, "_MADE", set())
    assert run_expire_builds(warehouse, december(31)) == [("superseded", False)]
    assert get_parquet_mtimes(warehouse.root) == mtimes and get_build_statuses(
        warehouse
    ) == ["expired", "current"]


def test_orphan_files_are_deleted_after_retention_unless_build_is_running(warehouse):
    now = datetime.now(timezone.utc)
    inventory_df = counts(warehouse.spark, 1, 1)
    materialize(inventory_df)
    with warehouse.builds.draft() as draft:
        draft.table(FACT).replace(inventory_df)
        assert run_expire_builds(warehouse, now + timedelta(30)) == []
    for _ in range(2):
        warehouse.export("audience", inventory_df)
    assert run_expire_builds(warehouse, now + timedelta(6)) == []
    assert run_expire_builds(warehouse, now + timedelta(8)) == [
        ("abandoned", True),
        ("scratch", True),
        ("superseded", True),
    ]
    assert {
        file.parent.name for file in get_parquet_mtimes(Path(warehouse.root).parent)
    } == {"audience"}
