"""Validate marts before publishing them, and audit what consumers see afterwards."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct

from tallyhouse.defaults import RUN_DATE
from tallyhouse.incremental.marts import incremental_product_feedback
from tallyhouse.operators.checks import profile_key, find_key_violations
from tallyhouse.operators.frames import with_literal_columns, union_all
from tallyhouse.plans.build import build
from tallyhouse.plans.catalog import MARTS, TableSelection, Table
from tallyhouse.plans.runs import CONTROL_COLUMNS, control_total
from tallyhouse.session import run_concurrently
from tallyhouse.sources.feeds import read_with_changes
from tallyhouse.sources.schemas import FEEDBACK, FEEDBACK_CHANGES
from tallyhouse.sources.warehouse import Snapshot, Warehouse


def gated_publish(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the marts in a temporary warehouse and publish those with a unique, non-null key.

    If a mart fails validation, its previous release stays in place and the offending rows are
    stored as `<mart>_rejected`. Returns one row per mart with its validation results and whether
    it was published.
    """
    released = Warehouse(spark, target)
    candidates = build(spark, source_dir, None, run_date).snapshot()
    marts = TableSelection(tags=[MARTS]).resolve()
    return union_all(
        run_concurrently(
            spark, *(partial(release, candidates, released, m) for m in marts)
        )
    )


def release(candidates: Snapshot, released: Warehouse, mart: Table) -> DataFrame:
    """Publish a candidate mart if valid, or store its key violations. Returns one summary row."""
    candidate_df = candidates.read(mart.name)
    key_profile = profile_key(candidate_df, [mart.key]).first()
    rejected_table = f"{mart.name}_rejected"
    with released.transaction() as tx:
        if key_profile.passed:
            tx.replace(mart.name, candidate_df)
            tx.drop(rejected_table)
        else:
            tx.replace(rejected_table, find_key_violations(candidate_df, mart.key))
    published_df = (
        released.read(mart.name)
        if released.has(mart.name)
        else candidate_df.filter(lit(False))
    )
    return with_literal_columns(
        published_df.agg(count("*").alias("visible_rows")),
        table_name=mart.name,
        key_column=mart.key,
        candidate_rows=lit(key_profile.total_rows).cast("bigint"),
        null_keys=lit(key_profile.null_rows).cast("bigint"),
        repeated_keys=lit(key_profile.repeated_values).cast("bigint"),
        published=key_profile.passed,
    )


def open_mart_release(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    database: str | None = None,
) -> DataFrame:
    """Build, refresh and rebuild the marts under stable names; report what external consumers see.

    The marts are registered as tables in `database`, which defaults to a new one. The refresh
    applies the feedback change feed to the product mart, and the rebuild applies it to all marts.
    """
    warehouse = Warehouse(spark, target)
    database = database or f"marts_{uuid4().hex[:12]}"
    warehouse.expose(database)
    updated_sources = {
        FEEDBACK.name: read_with_changes(spark, source_dir, FEEDBACK, FEEDBACK_CHANGES)
    }
    stages = {
        "built": partial(build, spark, source_dir, warehouse, run_date),
        "refreshed": partial(
            incremental_product_feedback, spark, source_dir, warehouse.path
        ),
        "rebuilt": partial(
            build, spark, source_dir, warehouse, run_date, sources=updated_sources
        ),
    }
    reports = []
    for stage, run_stage in stages.items():
        run_stage()
        reports.append(
            with_literal_columns(
                read_as_external_consumer(warehouse, database), stage=stage
            )
        )
    return union_all(reports)


def read_as_external_consumer(warehouse: Warehouse, database: str) -> DataFrame:
    """Collect each mart's current row count and control total, read by table name and by path."""
    session = warehouse.spark.newSession()

    def compute_totals(name: str) -> DataFrame:
        measures = count("*").alias("row_count"), control_total(name)
        folder_totals = (
            session.read.parquet(warehouse.location(name))
            .agg(struct(*measures))
            .scalar()
        )
        return with_literal_columns(
            session.table(f"{database}.{name}").agg(*measures), table_name=name
        ).select(
            "*",
            *(
                folder_totals[metric].alias(f"folder_{metric}")
                for metric in ("row_count", "control_total")
            ),
        )

    report = union_all(map(compute_totals, CONTROL_COLUMNS))
    return warehouse.spark.createDataFrame(report.toArrow(), report.schema)
