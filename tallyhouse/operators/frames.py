"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count_if, lit

from tallyhouse.files import create_scratch_dir


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_literal_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column to `df` for each keyword argument."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back.

    This truncates the lineage, and the result survives executor loss. Downstream plans also get
    accurate size statistics and column pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(df.observe(observation, *aliased_metrics))
    return materialized, observation.get


def materialize_with_counts(
    df: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `df` and count the rows matching each condition in the same pass."""
    return materialize_with_metrics(
        df, **{name: count_if(c) for name, c in conditions.items()}
    )
