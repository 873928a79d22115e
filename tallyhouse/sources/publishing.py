"""Publish a result as a plain Parquet folder, optionally registered as a catalog table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder, is_local
from tallyhouse.sources.names import register_external_table
from tallyhouse.sources.swap import Swap

WAREHOUSE_DIR_SETTING = "spark.sql.warehouse.dir"


def publish(
    df: DataFrame,
    folder: str | None = None,
    name: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a folder or catalog table with `df` and return the published data.

    Existing data stays readable until the write completes and is left intact if it fails.
    Replaced data that this run didn't write is kept in the sibling directory `.<folder>.work`.
    If `folder` is omitted, the table's files are written under `spark.sql.warehouse.dir`. Spark
    stores empty strings in `partition_by` columns as null.
    """
    spark = df.sparkSession
    if not folder and not name:
        raise ValueError("give a folder, a name or both")
    path = Folder(spark, folder or _default_folder(spark, name)).path
    parent, _, basename = path.rpartition("/")
    with Swap(Folder(spark, f"{parent}/"), f".{basename}.work") as swap:
        swap.commit([(swap.write(df, partition_by), basename)])
    if not name:
        return spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())
    register_external_table(spark, name, path, df.schema, partition_by)
    return spark.table(name).to(df.schema.toNullable())


def _default_folder(spark: SparkSession, name: str) -> str:
    root = Folder(spark, spark.conf.get(WAREHOUSE_DIR_SETTING))
    if root.path.startswith("file:") and not is_local(spark):
        raise ValueError(
            f"give a folder that all executors share; {root.path} may be local"
        )
    return root / f"published/{name}"
