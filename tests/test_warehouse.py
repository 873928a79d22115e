"""Tests for atomic warehouse transactions, scratch directories and publishing."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from tallyhouse.files import (
    CHECKPOINT_DIR_SETTING,
    Folder,
    create_scratch_dir,
    scratch_scope,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import swap
from tallyhouse.sources.publishing import publish
from tallyhouse.sources.warehouse import NotStoredError, Warehouse
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    with_failing_task,
    collect_sorted_rows,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "a warehouse")
    with warehouse.transaction() as tx:
        tx.replace("numbers", spark.range(2))
    return warehouse


def test_failed_transaction_rolls_back(spark, warehouse):
    with pytest.raises(Exception, match="made-up fault"), warehouse.transaction() as tx:
        tx.notes["done"] = True
        tx.append("numbers", spark.range(5, 6))
        assert collect_sorted_rows(tx.read("numbers")) == [(0,), (1,), (5,)]
        tx.replace("others", with_failing_task(spark.range(3)))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]
    assert warehouse.snapshot().notes == {}
    with pytest.raises(NotStoredError):
        warehouse.read("others")


def test_next_reader_completes_swap_interrupted_at_any_rename(spark, warehouse):
    original_move = Folder.move
    for rename_count in range(6):
        remaining_renames = iter(range(rename_count))

        def failing_move(folder, name, new_name):
            if next(remaining_renames, None) is None:
                raise InterruptedError("made-up stop")
            original_move(folder, name, new_name)

        with mock.patch.object(Folder, "move", failing_move), pytest.raises(
            InterruptedError
        ):
            with warehouse.transaction() as tx:
                tx.replace_all(
                    dict.fromkeys(["numbers", "twin"], spark.range(rename_count, 7))
                )
                tx.notes["renames"] = rename_count
        snapshot = warehouse.snapshot()
        assert snapshot.notes == {"renames": rename_count}
        assert (
            snapshot.read("numbers").count()
            == snapshot.read("twin").count()
            == 7 - rename_count
        )


def test_cleanup_removes_only_data_written_by_current_run(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(swap, "_own_writes", set())
    for number in (7, 8, 9):
        with warehouse.transaction() as tx:
            tx.replace("numbers", spark.range(number, number + 1))
        assert collect_sorted_rows(
            spark.read.parquet(warehouse.location("numbers"))
        ) == [(number,)]
    (stale_dir,) = warehouse.stale_folders()
    assert collect_sorted_rows(
        spark.read.parquet(f"{stale_dir}/old/tables-numbers")
    ) == [(0,), (1,)]


def test_random_updates_match_reference_model_as_partition_count_grows(strained_spark):
    spark = strained_spark
    warehouse = Warehouse(strained_spark)
    rng, schema, expected = random.Random(2), "key string, step int", []
    with warehouse.transaction() as tx:
        tx.create("items", schema)
    for step, action in enumerate(
        ["upsert", "append", *["upsert", "replace_keys"] * 4]
    ):
        keys = rng.sample(
            [None, "", " ", *map(str, range(5000))], 1500 if step < 7 else 3
        )
        rows = [
            (key, step) for key in (keys[1:] * 2 if action == "replace_keys" else keys)
        ]
        updates_df = spark.createDataFrame(rows, schema).coalesce(1)
        with warehouse.transaction() as tx:
            if action == "append":
                tx.append("items", updates_df)
            elif action == "upsert":
                tx.upsert("items", updates_df, ["key"])
            else:
                tx.replace_keys(
                    "items", spark.createDataFrame(zip(keys), "key string"), updates_df
                )
        expected = [
            row for row in expected if action == "append" or row[0] not in keys
        ] + rows
        assert_same_rows(
            collect_sorted_rows(spark.read.parquet(warehouse.location("items"))),
            expected,
        )
    assert warehouse.snapshot().table("items").partitions > 2
    assert warehouse.stale_folders() == []


def test_table_is_readable_after_all_rows_are_deleted(strained_spark):
    warehouse = Warehouse(strained_spark)
    numbers_df = strained_spark.range(5_000)
    with warehouse.transaction() as tx:
        tx.replace("numbers", numbers_df)
        tx.replace_keys("numbers", numbers_df, numbers_df.filter(lit(False)))
    assert (
        strained_spark.read.parquet(warehouse.location("numbers"))
        .select("id")
        .isEmpty()
    )


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.path)
    with warehouse.transaction() as tx, other_warehouse.transaction() as other_tx:
        tx.create("ours", "id int")
        other_tx.create("theirs", "id int")
    assert set(warehouse.snapshot().tables) == {"numbers", "ours", "theirs"}


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("note", "først")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert (folder.children(), folder.read_text("note")) == (["note"], "først")


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(scratch_dir).parent == Path(Folder(spark, checkpoint_dir).path)


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    unscoped_dir = create_scratch_dir(spark, "test")
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark, *[lambda: create_scratch_dir(spark, "test")] * 2
        )
        assert all(Folder(spark, path).exists("") for path in scoped_dirs)
    assert [
        Folder(spark, path).exists("") for path in (unscoped_dir, *scoped_dirs)
    ] == [True, False, False]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_dir(session, "test")


def test_publish_replaces_and_backs_up_plain_parquet(spark, tmp_path):
    target = str(tmp_path / "report")
    rows = [("",), (" a ",), (None,)]
    spark.range(3).write.parquet(target)
    for _ in range(3):
        assert (
            collect_sorted_rows(
                publish(spark.createDataFrame(rows, "text string"), target)
            )
            == rows
        )
    with pytest.raises(Exception, match="made-up fault"):
        publish(with_failing_task(spark.range(3)), target)
    assert collect_sorted_rows(spark.read.parquet(target, mergeSchema=True)) == rows
    (backup_dir,) = tmp_path.glob(".report.work/*")
    assert spark.read.parquet(f"{backup_dir}/old/report").count() == 3


def test_publish_rejects_local_default_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.publishing.is_local", lambda _: False)
    with pytest.raises(ValueError, match="all executors share"):
        publish(spark.range(1), name="somewhere")


def test_publish_replaces_existing_catalog_table(spark):
    spark.range(3).write.saveAsTable("report")
    publish(spark.range(1).toDF("first"), name="report")
    assert publish(spark.range(2).toDF("second"), name="report").columns == ["second"]
    with pytest.raises(Exception, match="made-up fault"):
        publish(with_failing_task(spark.range(3)), name="report")
    assert collect_sorted_rows(spark.sql("SELECT second FROM report")) == [(0,), (1,)]


def test_partitioned_publish_preserves_schema_and_supports_partition_pruning(
    spark, tmp_path
):
    df = spark.range(4).selectExpr("id % 2 AS part", "id")
    named_df = publish(df, tmp_path / "named", "partitioned", partition_by=["part"])
    for published_df in (
        named_df,
        publish(df, tmp_path / "unnamed", partition_by=["part"]),
    ):
        assert (published_df.dtypes, collect_sorted_rows(published_df)) == (
            df.dtypes,
            collect_sorted_rows(df),
        )
        assert "PartitionFilters: [isnotnull(part" in get_executed_plan(
            published_df.filter("part = 1")
        )


def test_exposed_tables_reflect_updates_and_rebuilds(spark, warehouse):
    warehouse.expose("exposed")
    assert collect_sorted_rows(spark.table("exposed.numbers")) == [(0,), (1,)]
    with warehouse.transaction() as tx:
        tx.replace_keys("numbers", spark.range(1, 3), spark.range(2, 3))
    assert collect_sorted_rows(spark.table("exposed.numbers")) == [(0,), (2,)]
    with warehouse.transaction() as tx:
        tx.replace("numbers", spark.range(1).select(lit("one").alias("word")))
    assert collect_sorted_rows(spark.table("exposed.numbers"), "word") == [("one",)]
    assert [table.name for table in spark.catalog.listTables("exposed")] == ["numbers"]
