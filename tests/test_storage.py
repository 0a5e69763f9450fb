"""Tests for published tables and the shared checkpoint directory."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from tests.support import collect_sorted_rows
from vouchermart.storage import (
    KeyedTable,
    Steps,
    Table,
    materialize,
    read_table,
    staged,
)
from vouchermart.storage.files import Folder, NewFolder
from vouchermart.storage.pruning import ValueRanges
from vouchermart.storage.scratch import get_checkpoint_dir

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, amount int")


@pytest.fixture
def keyed(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "shop int, item string, amount long"
    )


def test_table_does_not_exist_before_first_write(spark, target_dir):
    table = Table(spark, target_dir)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(spark, target_dir, dated):
    table = Table(spark, target_dir)
    table.replace(dated((MONDAY, 1)))
    snapshot_df = table.read()
    table.replace(dated((TUESDAY, 2)))
    assert collect_sorted_rows(snapshot_df) == [(MONDAY, 1)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_table(spark, target_dir))
        == [(TUESDAY, 2)]
    )
    assert table.unused_folders() == [f"{target_dir}/write=1"]


def test_failed_write_leaves_table_unchanged(spark, target_dir):
    table = Table(spark, target_dir)
    table.replace(spark.range(1))
    failing_expr = when(col("id") < 7, col("id")).otherwise(raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(spark.range(8).select(failing_expr.alias("id")))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert table.unused_folders() == []
    table.replace(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.unused_folders() == [f"{target_dir}/write=1", f"{target_dir}/write=2"]


def test_replace_dates_preserves_files_in_other_partitions(spark, target_dir, dated):
    table = Table(spark, target_dir, "day")
    table.replace(dated((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    monday_files = {file for file in table.read().inputFiles() if str(MONDAY) in file}
    table.replace_dates([TUESDAY, None], dated((None, 30)))
    assert collect_sorted_rows(table.read()) == [(None, 30), (MONDAY, 1)]
    assert monday_files < set(table.read().inputFiles())
    table.replace_dates([MONDAY, None], dated())
    assert collect_sorted_rows(table.read()) == []


def test_unused_folders_lists_only_replaced_partitions(spark, target_dir, dated):
    table = Table(spark, target_dir, "day")
    table.replace(dated((MONDAY, 1), (TUESDAY, 2)))
    table.replace_dates([TUESDAY], dated((TUESDAY, 20)))
    assert table.unused_folders() == [f"{target_dir}/write=1/day={TUESDAY}"]


def test_replace_dates_rejects_rows_outside_target_partitions(spark, target_dir, dated):
    table = Table(spark, target_dir, "day")
    table.replace(dated((MONDAY, 1)))
    with pytest.raises(ValueError, match="outside the dates"):
        table.replace_dates([TUESDAY], dated((MONDAY, 2)))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1)]


@pytest.mark.parametrize("compact_after", [1, 2, 16])
def test_upsert_applies_inserts_updates_and_deletes(
    spark, target_dir, keyed, compact_after
):
    table = KeyedTable(spark, target_dir, ["shop", "item"], compact_after)
    table.upsert(0, keyed((1, "a", 1), (None, None, 2), (2, "b", 3)))
    changes_df = keyed((None, None, 20), (1, "a", 0), (2, "b", 0))
    table.upsert(
        1, changes_df.withColumn("closed", col("shop") > 0), delete_if="closed"
    )
    table.upsert(2, keyed((2, "b", 300)))
    assert collect_sorted_rows(read_table(spark, target_dir)) == [
        (None, None, 20),
        (2, "b", 300),
    ]
    partition_dirs = {Path(file).parent for file in table.read().inputFiles()}
    assert max(Counter(path.name for path in partition_dirs).values()) <= compact_after


def test_batch_with_old_key_reads_and_compacts_only_affected_partitions(
    spark, target_dir
):
    table = KeyedTable(spark, target_dir, ["id"], compact_after=2, partition_rows=100)
    table.upsert(0, spark.range(2000).withColumn("amount", lit(0)))
    affected_partitions = {"key_range=0", "key_range=19"}
    files_before = set(table.read().inputFiles())
    keys_df = spark.createDataFrame([(3,), (1990,), (1999,)], "id long")
    for batch_id in (1, 2):
        assert {
            Path(file).parent.name for file in table.lookup(keys_df).inputFiles()
        } == affected_partitions
        table.upsert(batch_id, keys_df.withColumn("amount", lit(batch_id)))
    files_after = set(table.read().inputFiles())
    for files in (files_before - files_after, files_after - files_before):
        assert sorted(Path(file).parent.name for file in files) == sorted(
            affected_partitions
        )
    assert collect_sorted_rows(table.read().groupBy("amount").count()) == [
        (0, 1997),
        (2, 3),
    ]


def test_sparse_ids_use_wide_range_partitions(spark, target_dir):
    table = KeyedTable(spark, target_dir, ["id"])
    table.upsert(0, spark.range(500).select(xxhash64("id").alias("id")))
    assert len(table.contents.folders) <= 4 and table.read().count() == 500


def test_outliers_get_separate_value_ranges(spark):
    values = [-(2**63), 5, *range(10**9, 10**9 + 1000), 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "id long")
    ranges = ValueRanges.of(df, "id")
    assert df.filter(ranges.hold("id")).count() == len(values)
    assert sum(high - low + 1 for low, high in ranges.ranges) == len(values)


def test_merge_is_idempotent_for_replayed_batch(spark, target_dir, keyed):
    def sum_amounts(df):
        return df.groupBy("shop", "item").agg(F.sum("amount").alias("amount"))

    for batch_id in (0, 1, 1):
        table = KeyedTable(spark, target_dir, ["shop", "item"])
        table.merge(batch_id, keyed((1, "a", 1), (None, "a", 5)), sum_amounts)
    assert collect_sorted_rows(table.read()) == [(None, "a", 10), (1, "a", 2)]


def test_partial_key_lookup_is_null_safe(spark, target_dir, keyed):
    table = KeyedTable(spark, target_dir, ["shop", "item"])
    table.upsert(
        0, keyed((1, "a", 1), (1, "b", 2), (2, "a", 3), (3, "a", 4), (None, "a", 5))
    )
    keys_df = spark.createDataFrame([(1,), (3,), (None,)], "shop int")
    assert collect_sorted_rows(table.lookup(keys_df), "amount") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(table.lookup(keys_df.dropna()), "amount") == [
        (1,),
        (2,),
        (4,),
    ]


def test_create_does_not_overwrite_existing_file(spark, target_dir):
    folder = Folder(spark, target_dir)
    folder.create("note", "first")
    with pytest.raises(FileExistsError):
        folder.create("note", "second")
    assert (folder.names(), folder.read("note")) == (["note"], "first")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_staged_data_is_deleted_on_context_exit(spark):
    with staged(spark.range(0, 3, 1, 1), spark) as staged_df:
        (file,) = staged_df.inputFiles()
        staging_dir = Path(urlparse(file).path).parent
        assert staged_df.count() == 3 and staging_dir.exists()
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_previous_step_is_deleted_after_next_write(spark):
    steps = Steps()
    first_step_df = steps.store(spark.range(0, 3, 1, 1))
    (file,) = first_step_df.inputFiles()
    assert collect_sorted_rows(steps.store(first_step_df.filter("id > 1"))) == [(2,)]
    assert not Path(urlparse(file).path).exists()


def test_new_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
