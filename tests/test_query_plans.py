"""Test the physical plan properties that determine whether a job scales."""

import re
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import col, udf

from tallyhouse.defaults import RUN_DATE
from tallyhouse.incremental.state import insert_if_absent
from tallyhouse.jobs import JOBS
from tallyhouse.plans.build import BuildError, build
from tallyhouse.plans.catalog import STAGING, TableSelection, compute_table
from tallyhouse.sources.warehouse import PARTITION_BYTES_SETTING, Warehouse
from tests.support import get_executed_plan, only_scalable_writes, collect_sorted_rows


@pytest.fixture(scope="module")
def unabridged(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "table", [table.name for table in TableSelection(tags=[STAGING]).resolve()]
)
def test_staging_pushes_down_filters_and_avoids_shuffles(unabridged, messy_dir, table):
    plan = get_executed_plan(compute_table(unabridged, messy_dir, table))
    assert re.search(r"PushedFilters: \[.*Not\(EqualNullSafe\(_deleted,true\)\)", plan)
    assert "Exchange" not in plan
    assert "jwt:" not in plan


def test_customer_mart_joins_reuse_aggregation_partitioning(unabridged, messy_dir):
    plan = get_executed_plan(compute_table(unabridged, messy_dir, "customer_360"))
    # One shuffle per input, and one more for the distinct count of products.
    assert plan.count("Exchange hashpartitioning") == 4
    assert "Broadcast" not in plan


def test_report_prunes_unused_columns(unabridged, messy_dir):
    plan = get_executed_plan(JOBS["health_by_segment"](unabridged, messy_dir))
    assert "ReadSchema: struct<customer_id:string,rating:int,_deleted:boolean>" in plan


def test_worklist_applies_window_group_limit_before_shuffle(unabridged, messy_dir):
    plan = get_executed_plan(JOBS["owner_risk_worklist"](unabridged, messy_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_small_batch_reads_and_rewrites_only_affected_partitions(spark):
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES_SETTING, "20000")
    warehouse = Warehouse(session)
    batch_df = session.range(99_999, 100_001)
    with warehouse.transaction() as tx:
        tx.replace("stored", session.range(100_000))
        tx.partition("stored", ["id"])
    original_files = set(warehouse.read("stored").inputFiles())
    matched_df = warehouse.snapshot().read("stored", matching=batch_df)
    assert collect_sorted_rows(matched_df) == [(99_999,)]
    assert len(matched_df.inputFiles()) <= 2 and len(original_files) >= 16
    with warehouse.transaction() as tx:
        tx.upsert("stored", batch_df, ["id"])
    assert original_files - set(warehouse.read("stored").inputFiles()) == set(
        matched_df.inputFiles()
    )
    assert warehouse.read("stored").count() == 100_001


def test_insert_if_absent_pushes_down_key_range_and_only_appends(unabridged):
    warehouse = Warehouse(unabridged)
    batch_df = unabridged.range(99_998, 100_001)
    with warehouse.transaction() as tx:
        tx.replace("log", unabridged.range(100_000))
    original_files = set(warehouse.read("log").inputFiles())
    with warehouse.transaction() as tx:
        with mock.patch.object(tx, "append", lambda _, df: df):
            new_rows_df = insert_if_absent(tx, "log", batch_df, ["id"])
        assert "GreaterThanOrEqual(id,99998)" in get_executed_plan(new_rows_df)
        assert collect_sorted_rows(
            insert_if_absent(tx, "log", batch_df.union(batch_df), ["id"])
        ) == [(100_000,)]
    assert original_files < set(warehouse.read("log").inputFiles())


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.crossJoin(df.select(col("product_id").alias("other"))),
        lambda df: df.withColumn("product_id", udf(str)("product_id")),
    ],
)
def test_unscalable_plan_in_materialised_mart_is_detected(spark, messy_dir, spoil):
    staging_table, mart = TableSelection(
        ["product_feedback"], with_inputs=True
    ).resolve()
    unscalable_mart = replace(
        mart, transform=lambda feedback: spoil(mart.transform(feedback))
    )
    with only_scalable_writes(), pytest.raises(BuildError) as exc_info:
        build(
            spark, messy_dir, None, RUN_DATE, catalog=[staging_table, unscalable_mart]
        )
    assert isinstance(exc_info.value.__cause__, AssertionError)
