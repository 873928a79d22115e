"""Definitions of the ten warehouse tables, their dependencies, and table selection."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_DATE
from tallyhouse.marts.customers import profile_customers
from tallyhouse.marts.engineering import assess_engineering
from tallyhouse.marts.finance import compare_revenue_with_sentiment, summarise_finances
from tallyhouse.marts.products import summarise_products
from tallyhouse.sources.reader import read_sources
from tallyhouse.sources.schemas import (
    ACCOUNTS,
    FEEDBACK,
    FINANCIAL_LINES,
    ISSUES,
    SESSIONS,
    SOURCES,
)
from tallyhouse.sources.settings import Settings
from tallyhouse.staging.accounts import stage_accounts
from tallyhouse.staging.feedback import stage_feedback
from tallyhouse.staging.financials import stage_financials
from tallyhouse.staging.issues import stage_issues
from tallyhouse.staging.sessions import stage_sessions

STAGING, MARTS = "staging", "marts"


@dataclass(frozen=True)
class Table:
    """A stored table: `transform` applied to `inputs`, which name raw sources or upstream tables.

    `layer` and `area` serve as selection tags. `key` is a mart's documented primary key column.
    If `dated` is set, the transform also takes the run date.
    """

    name: str
    layer: str
    area: str
    inputs: Sequence[str]
    transform: Callable[..., DataFrame]
    key: str | None = None
    dated: bool = False

    def compute(self, dfs: Mapping[str, DataFrame], run_date: date) -> DataFrame:
        """Apply the table's transform to its inputs, looked up by name in `dfs`."""
        inputs = [dfs[name] for name in self.inputs]
        return (
            self.transform(*inputs, run_date) if self.dated else self.transform(*inputs)
        )


# In topological order: every table is listed after its dependencies.
TABLES = (
    Table(
        "clean_accounts",
        STAGING,
        "accounts",
        [ACCOUNTS.name],
        stage_accounts,
        dated=True,
    ),
    Table("clean_feedback", STAGING, "feedback", [FEEDBACK.name], stage_feedback),
    Table("clean_sessions", STAGING, "sessions", [SESSIONS.name], stage_sessions),
    Table("clean_issues", STAGING, "issues", [ISSUES.name], stage_issues, dated=True),
    Table(
        "clean_financials",
        STAGING,
        "spreadsheets",
        [FINANCIAL_LINES.name],
        stage_financials,
    ),
    Table(
        "customer_360",
        MARTS,
        "customer",
        ["clean_accounts", "clean_feedback", "clean_sessions"],
        profile_customers,
        key="account_id",
    ),
    Table(
        "product_feedback",
        MARTS,
        "product",
        ["clean_feedback"],
        summarise_products,
        key="product_id",
    ),
    Table(
        "financial_overview",
        MARTS,
        "finance",
        ["clean_financials"],
        summarise_finances,
        key="report_date",
    ),
    Table(
        "revenue_vs_sentiment",
        MARTS,
        "finance",
        ["financial_overview", "clean_feedback"],
        compare_revenue_with_sentiment,
        key="fiscal_month",
    ),
    Table(
        "engineering_health",
        MARTS,
        "engineering",
        ["clean_issues"],
        assess_engineering,
        key="assignee",
    ),
)


def configure_tables(catalog: Sequence[Table], settings: Settings) -> list[Table]:
    """Return the catalog with the `approximate_median` setting applied to the engineering mart."""
    engineering_transform = partial(
        assess_engineering, approximate=settings.approximate_median
    )
    return [
        (
            replace(table, transform=engineering_transform)
            if table.transform is assess_engineering
            else table
        )
        for table in catalog
    ]


@dataclass(frozen=True)
class TableSelection:
    """A selection of tables by name or tag. Selects all tables if neither is given.

    `with_inputs` adds all upstream tables and `with_dependants` adds all downstream tables, both
    transitively.
    """

    tables: Sequence[str] = ()
    tags: Sequence[str] = ()
    with_inputs: bool = False
    with_dependants: bool = False

    def resolve(self, catalog: Sequence[Table] = TABLES) -> list[Table]:
        """Return the selected tables in catalog order, raising on an unknown name or tag."""
        unknown = set(self.tables) - {table.name for table in catalog}
        unknown |= set(self.tags) - {
            tag for table in catalog for tag in (table.layer, table.area)
        }
        if unknown:
            raise ValueError(f"unknown tables or tags: {', '.join(sorted(unknown))}")
        if not self.tables and not self.tags:
            return list(catalog)
        tagged = {
            table.name
            for table in catalog
            if {table.layer, table.area} & set(self.tags)
        }
        downstream = tagged | set(self.tables)
        upstream = tagged | set(self.tables)
        for table in catalog:
            if self.with_dependants and downstream & set(table.inputs):
                downstream.add(table.name)
        for table in reversed(catalog):
            if self.with_inputs and table.name in upstream:
                upstream.update(table.inputs)
        return [table for table in catalog if table.name in downstream | upstream]


def read_raw_inputs(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[Table],
    overrides: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Return `overrides` plus the other raw sources that `tables` need, read from `source_dir`."""
    overrides = dict(overrides or {})
    source_names = sorted(
        {name for table in tables for name in table.inputs}
        & (SOURCES.keys() - overrides)
    )
    dfs = read_sources(spark, source_dir, *(SOURCES[name] for name in source_names))
    return overrides | dict(zip(source_names, dfs))


def compute_tables(
    spark: SparkSession,
    source_dir: str,
    *names: str,
    run_date: date = RUN_DATE,
    sources: Mapping[str, DataFrame] | None = None,
) -> list[DataFrame]:
    """Compute the named tables directly from raw sources, without storing intermediate tables.

    Column pruning then lets a report read only the columns it uses. `sources` overrides raw
    tables in `source_dir` by name.
    """
    tables = TableSelection(names, with_inputs=True).resolve()
    dfs = read_raw_inputs(spark, source_dir, tables, sources)
    for table in tables:
        dfs[table.name] = table.compute(dfs, run_date)
    return [dfs[name] for name in names]


def compute_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    run_date: date = RUN_DATE,
    sources: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Compute a single table. See `compute_tables`."""
    return compute_tables(spark, source_dir, name, run_date=run_date, sources=sources)[
        0
    ]
