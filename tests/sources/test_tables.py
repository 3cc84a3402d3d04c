from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quaywatch.session import run_in_parallel
from quaywatch.sources.housekeeping import compact, find_expired_folders
from quaywatch.sources.merging import (
    delete_matching,
    merge_aggregates,
    insert_missing,
    merge_into,
)
from quaywatch.sources.partitions import by_month
from quaywatch.sources.schemas import TableSpec
from quaywatch.sources.tables import (
    Batch,
    ConcurrentUpdateError,
    Snapshot,
    discover_tables,
)
from tests.support import Outage, assert_same_rows, inject_publish_failure, create_df

SPEC = TableSpec("tallies", "id INT, day DATE, amount BIGINT", by_month("day"))
JANUARY = (1, date(2026, 1, 31), 10)
FEBRUARY = (2, date(2026, 2, 1), 20)
UNDATED = (3, None, 30)


@pytest.fixture
def table(warehouse):
    return warehouse.table(SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SPEC.schema, values)


def get_partition_files(table, month):
    return {
        path for path in table.read().inputFiles() if f"event_month={month}" in path
    }


def test_missing_or_empty_table_reads_as_empty_df_with_schema(table, rows):
    assert not table.exists()
    assert table.read().dtypes == rows().dtypes
    table.create(rows())
    table.create(rows(JANUARY))
    assert table.exists() and table.read().isEmpty()


def test_reads_are_snapshot_isolated_from_new_versions(table, rows):
    table.publish(rows(JANUARY, UNDATED))
    snapshot_df = table.read()
    table.publish(rows(FEBRUARY))
    assert_same_rows(snapshot_df, [JANUARY, UNDATED])
    assert_same_rows(table.at(1).read(), [JANUARY, UNDATED])
    assert_same_rows(table.read(with_partitions=True), [(*FEBRUARY, "2026-02")])


def test_write_that_fails_before_commit_leaves_table_unchanged(table, rows):
    table.append(rows(JANUARY))
    batch = Batch("feed", 0)
    with inject_publish_failure(SPEC.name), pytest.raises(Outage):
        table.append_once(rows(FEBRUARY), batch)
    assert_same_rows(table.read(), [JANUARY])
    for _ in range(2):
        table.append_once(rows(FEBRUARY), batch)
    assert_same_rows(table.read(), [JANUARY, FEBRUARY])


def test_concurrent_appends_all_commit(spark, table, rows):
    run_in_parallel(
        spark,
        *(
            lambda row=row: table.append(rows(row))
            for row in (JANUARY, FEBRUARY, UNDATED)
        ),
    )
    assert_same_rows(table.read(), [JANUARY, FEBRUARY, UNDATED])


def test_rewrite_preserves_concurrent_append_but_conflicts_with_concurrent_rewrite(
    table, rows
):
    table.append(rows(JANUARY))
    stale_snapshot = table.current()
    table.append(rows(UNDATED))
    table.swap(stale_snapshot, rows(FEBRUARY))
    with pytest.raises(ConcurrentUpdateError):
        table.swap(stale_snapshot, rows())
    assert_same_rows(table.read(), [FEBRUARY, UNDATED])


def test_only_first_of_two_concurrent_runs_commits(table, rows):
    shared_snapshot = table.current()
    merge_into(shared_snapshot, rows(JANUARY), ["id"], marks={"run": 1})
    with pytest.raises(ConcurrentUpdateError):
        merge_into(shared_snapshot, rows(JANUARY), ["id"], marks={"run": 1})
    assert_same_rows(table.read(), [JANUARY])


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.append(rows(JANUARY, FEBRUARY, UNDATED))
    january_files = get_partition_files(table, "2026-01")
    updated_row = (*FEBRUARY[:2], 21)
    inserted_row = (4, date(2026, 3, 1), 40)
    merge_into(
        table.current(),
        rows(updated_row, inserted_row, (3, None, -1)),
        ["id"],
        deleted=expr("amount < 0"),
    )
    assert_same_rows(table.read(), [JANUARY, updated_row, inserted_row])
    assert get_partition_files(table, "2026-01") == january_files


def test_insert_missing_skips_existing_keys(table, rows):
    table.append(rows(JANUARY))
    for _ in range(2):
        insert_missing(table.current(), rows((*JANUARY[:2], 99), FEBRUARY), ["id"])
    assert_same_rows(table.read(), [JANUARY, FEBRUARY])
    assert table.current().version == 2


def test_merge_aggregates_applies_each_batch_once(table, rows):
    for batch_id in (0, 1, 1):
        merge_aggregates(
            table.current(), rows(JANUARY), _sum_amounts, Batch("feed", batch_id)
        )
    assert_same_rows(table.read(), [(*JANUARY[:2], 20)])


def test_attached_files_are_read_in_place_and_never_modified(
    spark, table, rows, tmp_path
):
    external_path = str(tmp_path / "outside")
    rows(JANUARY, FEBRUARY).drop("amount").write.parquet(external_path)
    table.attach(external_path)
    table.append(rows(UNDATED))
    assert_same_rows(
        table.read(True).select("id", "event_month"),
        [(1, "2026-01"), (2, "2026-02"), (3, None)],
    )
    delete_matching(table.current(), rows(JANUARY).select("id"))
    assert_same_rows(table.read(), [(*FEBRUARY[:2], None), UNDATED])
    assert spark.read.parquet(external_path).count() == 2
    assert find_expired_folders(table, keep_versions=1) == []


def test_compaction_merges_files_without_affecting_incremental_reads(table, rows):
    for row in (JANUARY, JANUARY, JANUARY, FEBRUARY):
        table.append(rows(row))
    compact(table, max_writes=2)
    assert len(get_partition_files(table, "2026-01")) == 1
    assert_same_rows(table.read(), [JANUARY] * 3 + [FEBRUARY])
    assert_same_rows(table.current().since(3).read(), [FEBRUARY])


def test_only_folders_unreferenced_by_retained_versions_expire(table, rows):
    table.append(rows(JANUARY, FEBRUARY))
    delete_matching(table.current(), rows(FEBRUARY).select("id"))
    assert find_expired_folders(table, keep_versions=2) == []
    assert (
        find_expired_folders(
            table, keep_versions=1, followers=[Snapshot(table, marks=table.at(1).mark)]
        )
        == []
    )
    assert [
        Path(folder).name for folder in find_expired_folders(table, keep_versions=1)
    ] == ["event_month=2026-02"]


def test_discover_tables_restores_specs_from_metadata(warehouse, table):
    table.create()
    discovered_tables = discover_tables(warehouse.spark, warehouse.location)
    assert {
        name: discovered.spec for name, discovered in discovered_tables.items()
    } == {SPEC.name: SPEC}


def _sum_amounts(tallies):
    return tallies.groupBy("id", "day").agg(F.sum("amount").alias("amount"))
