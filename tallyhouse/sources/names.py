"""Register Parquet folders as external tables in the Spark catalog."""

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register `name` as an external table at `path` and refresh this session's file listing.

    A matching unpartitioned table is refreshed in place; any other external table at `path` is
    recreated. Other tables or views with that name are renamed and kept, since dropping a managed
    table would delete its files.
    """
    database = name.rpartition(".")[0]
    table = _quote_table_name(name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_table_name(database)}")
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")

    def create_table(table_name: str) -> None:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION '{location}'"
        )
        if partition_by:
            spark.sql(f"REPAIR TABLE {table_name}")

    if not spark.catalog.tableExists(table):
        create_table(table)
        return
    details = describe_table(spark, table)
    is_external_at_path = details["Type"] == "EXTERNAL" and _is_same_location(
        details["Location"], path
    )
    schema_matches = spark.table(table).schema.simpleString() == schema.simpleString()
    if (
        is_external_at_path
        and schema_matches
        and not partition_by
        and "# Partition Information" not in details
    ):
        spark.catalog.refreshTable(table)
        return
    # Fully create the new table first, then swap it in with two quick renames.
    new_table, old_table = (
        _quote_table_name(f"{name}_{suffix}_{uuid4().hex[:8]}")
        for suffix in ("new", "replaced")
    )
    create_table(new_table)
    spark.sql(
        f"ALTER {'VIEW' if details['Type'] == 'VIEW' else 'TABLE'} {table} RENAME TO {old_table}"
    )
    spark.sql(f"ALTER TABLE {new_table} RENAME TO {table}")
    if is_external_at_path:
        spark.sql(f"DROP TABLE {old_table}")


def describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its `Type`, `Provider` and `Location`."""
    rows = spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", args=[table]).collect()
    return {row.col_name: row.data_type for row in rows}


def _is_same_location(catalog_location: str, path: str) -> bool:
    return urlsplit(path) in (
        urlsplit(catalog_location),
        urlsplit(unquote(catalog_location)),
    )


def _quote_table_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
