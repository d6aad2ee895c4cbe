"""Test atomic commits to warehouse tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rentloom.sources.folder import TableFolder
from rentloom.sources.warehouse import TableCatalog, Warehouse
from rentloom.tables import AREA_CODES, PRICES
from tests.builders import day
from tests.support import get_physical_plan, collect_sorted_rows


def append(warehouse, *rows):
    with warehouse.transaction():
        warehouse.append(PRICES, PRICES.literal(warehouse.spark, rows))


def published(warehouse):
    return collect_sorted_rows(
        Warehouse(warehouse.spark, warehouse.location).read(PRICES)
    )


def test_changes_are_visible_only_after_commit(spark, warehouse):
    with warehouse.transaction():
        warehouse.append(PRICES, PRICES.literal(spark, [(1, day(0), 10)]))
        assert published(warehouse) == []
    assert published(warehouse) == [(1, day(0), 10)]


def test_failed_transaction_rolls_back_leaving_only_orphaned_folders(spark, warehouse):
    append(warehouse, (1, day(0), 10))
    assert warehouse.unused_folders() == []
    with pytest.raises(KeyboardInterrupt), warehouse.transaction():
        warehouse.replace(PRICES, PRICES.literal(spark, [(2, day(0), 20)]))
        warehouse.marks["progress"] = 1
        raise KeyboardInterrupt
    assert (
        collect_sorted_rows(warehouse.read(PRICES))
        == published(warehouse)
        == [(1, day(0), 10)]
    )
    assert warehouse.marks == {} and len(warehouse.unused_folders()) == 1


def test_reads_are_snapshot_isolated_and_conflicting_writes_fail(spark, warehouse):
    append(warehouse, (1, day(0), 10))
    snapshot = Warehouse(spark, warehouse.location)
    append(warehouse, (2, day(0), 20))
    assert collect_sorted_rows(snapshot.read(PRICES)) == [(1, day(0), 10)]
    assert collect_sorted_rows(warehouse.read_changes(PRICES, snapshot)) == [
        (2, day(0), 20)
    ]
    with pytest.raises(FileExistsError):
        append(snapshot, (3, day(0), 30))
    assert published(warehouse) == [(1, day(0), 10), (2, day(0), 20)]


def test_upsert_rewrites_only_folders_with_matching_keys(spark, warehouse):
    append(warehouse, (1, day(0), 10), (1, day(1), 11), (2, day(1), 21))
    folders_before = set(warehouse.folders(PRICES))
    with warehouse.transaction():
        warehouse.upsert(
            PRICES, PRICES.literal(spark, [(1, day(1), None), (1, day(2), 12)])
        )
    assert published(warehouse) == [
        (1, day(0), 10),
        (1, day(1), None),
        (1, day(2), 12),
        (2, day(1), 21),
    ]
    assert [
        folder.split("/")[1]
        for folder in folders_before & set(warehouse.folders(PRICES))
    ] == ["price_date=2024-01-01"]


def test_upsert_can_delete_rows(spark, warehouse):
    append(warehouse, (1, day(0), 10), (1, day(1), 11), (2, day(1), 21))
    with warehouse.transaction():
        warehouse.upsert(
            PRICES, PRICES.empty(spark), replacing=spark.range(1, 2).toDF("prop_id")
        )
    assert published(warehouse) == [(2, day(1), 21)]


def test_compaction_merges_only_fragmented_partitions(warehouse):
    append(warehouse, (0, day(0), 10), (0, day(1), 10))
    for prop_id in (1, 2, 3):
        append(warehouse, (prop_id, day(1), 10))
    rows_before = published(warehouse)
    oldest_folders = warehouse.folders(PRICES)[:2]
    with warehouse.transaction():
        warehouse.compact(PRICES, max_folders=3)
    assert published(warehouse) == rows_before
    assert warehouse.folders(PRICES)[:-1] == oldest_folders


def test_compaction_skips_large_folders(spark, warehouse):
    append(warehouse, (-1, day(0), 10))
    large_df = spark.range(5000).selectExpr(
        "id AS prop_id", f"'{day(0)}' AS price_date", "1 AS price"
    )
    with warehouse.transaction():
        warehouse.append(PRICES, large_df)
    initial_folders = warehouse.folders(PRICES)
    for prop_id in (-2, -3):
        append(warehouse, (prop_id, day(0), 10))
    with warehouse.transaction():
        warehouse.compact(PRICES, max_folders=3)
    assert (
        warehouse.folders(PRICES)[:-1] == initial_folders
        and warehouse.read(PRICES).count() == 5003
    )


def test_finds_latest_version_after_old_versions_are_deleted(warehouse, tmp_path):
    append(warehouse, (1, day(0), 10))
    append(warehouse, (2, day(0), 20))
    next(tmp_path.glob("*/_versions/00000001.json")).unlink()
    assert published(warehouse) == [(1, day(0), 10), (2, day(0), 20)]


def test_linked_files_count_as_existing_rows_and_are_not_modified(
    spark, tables, warehouse
):
    source_dir = Path(TableFolder(spark, tables(prices=[(1, day(0), 10)])).path(PRICES))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    with warehouse.transaction():
        warehouse.link(PRICES, str(source_dir))
        inserted_df = warehouse.append_absent(
            PRICES, PRICES.literal(spark, [(1, day(0), 99), (2, day(0), 20)])
        )
    assert collect_sorted_rows(inserted_df) == [(2, day(0), 20)]
    assert published(warehouse) == [(1, day(0), 10), (2, day(0), 20)]
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_date_filter_prunes_partitions_across_writes(warehouse):
    append(warehouse, (1, day(0), 10), (1, day(1), 11))
    append(warehouse, (2, day(0), 20), (2, day(1), 21))
    filtered_df = warehouse.read(PRICES).where(col("price_date") == day(1))
    assert (
        "= 2024-01-02)]"
        in get_physical_plan(filtered_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert collect_sorted_rows(filtered_df) == [(1, day(1), 11), (2, day(1), 21)]


def test_catalog_reads_warehouse_and_plain_tables_from_same_location(spark, tables):
    location = tables(area_codes=[("A1", "Ash")], prices=[(1, day(0), 10)])
    append(Warehouse(spark, location), (2, day(0), 20))
    assert collect_sorted_rows(TableCatalog(spark, location).read(PRICES)) == [
        (2, day(0), 20)
    ]
    assert collect_sorted_rows(TableCatalog(spark, location).read(AREA_CODES)) == [
        ("A1", "Ash")
    ]
