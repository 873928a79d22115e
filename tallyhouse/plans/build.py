"""Build and store selected tables, record their outcomes, and restart incomplete builds."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import scratch_scope
from tallyhouse.plans.catalog import (
    TABLES,
    TableSelection,
    Table,
    configure_tables,
    read_raw_inputs,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.settings import Settings
from tallyhouse.sources.warehouse import NotStoredError, Transaction, Warehouse

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"
BUILD_METADATA_KEY = "build"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOutcome:
    """The status of one build attempt for one table, with the reason if it didn't succeed."""

    attempt: int
    status: str
    reason: str | None = None


@dataclass(frozen=True)
class BuildRecord:
    """A warehouse's latest build: its run date and each selected table's outcome history."""

    run_date: date
    attempts: int
    outcomes: Mapping[str, Sequence[BuildOutcome]]

    @classmethod
    def of(cls, warehouse: Warehouse) -> "BuildRecord":
        """Load the latest build record from the warehouse metadata."""
        metadata = warehouse.snapshot().notes
        if BUILD_METADATA_KEY not in metadata:
            raise NotStoredError(f"no build has run in {warehouse.path}")
        build_metadata = metadata[BUILD_METADATA_KEY]
        outcomes = {
            name: [
                BuildOutcome(**outcome)
                for outcome in metadata[_outcome_metadata_key(name)]
            ]
            for name in build_metadata["tables"]
        }
        return cls(
            date.fromisoformat(build_metadata["run_date"]),
            build_metadata["attempts"],
            outcomes,
        )

    def unfinished(self) -> list[str]:
        """Return the names of tables that failed, were skipped, or have no recorded outcome."""
        return [
            name
            for name, outcomes in self.outcomes.items()
            if not outcomes or outcomes[-1].status != SUCCESS
        ]


class BuildError(RuntimeError):
    """Some tables were not built. The others are stored, and `restart` can finish the build."""


def build(
    spark: SparkSession,
    source_dir: str,
    target: str | Warehouse | None,
    run_date: date,
    selection: TableSelection = TableSelection(),
    sources: Mapping[str, DataFrame] | None = None,
    catalog: Sequence[Table] = TABLES,
) -> Warehouse:
    """Build the selected tables in `target`, fully overwriting their previous versions.

    Each table reads the stored versions of its inputs, and unselected tables are left unchanged.
    `sources` overrides raw tables in `source_dir` by name. An unknown selection, a missing input
    or a missing source column fails before anything is written. After that, a failure skips only
    the tables downstream of the failed one.
    """
    warehouse = target if isinstance(target, Warehouse) else Warehouse(spark, target)
    tables = selection.resolve(
        configure_tables(catalog, Settings.of(spark, source_dir))
    )
    raw_inputs = _check_inputs(warehouse, source_dir, tables, sources)
    names = [table.name for table in tables]
    with warehouse.transaction() as tx:
        tx.notes[BUILD_METADATA_KEY] = {
            "run_date": run_date.isoformat(),
            "attempts": 1,
            "tables": names,
        }
        tx.notes.update({_outcome_metadata_key(name): [] for name in names})
    _run_build_attempt(warehouse, tables, raw_inputs, run_date, attempt=1)
    return warehouse


def build_missing(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    run_date: date,
    selection: TableSelection,
) -> Warehouse:
    """Build the selected tables that don't yet exist in `target`."""
    warehouse = Warehouse(spark, target)
    existing_tables = warehouse.snapshot().tables
    if missing := [
        table.name for table in selection.resolve() if table.name not in existing_tables
    ]:
        build(spark, source_dir, warehouse, run_date, TableSelection(missing))
    return warehouse


def restart(
    spark: SparkSession,
    source_dir: str,
    target: str | Warehouse,
    sources: Mapping[str, DataFrame] | None = None,
    catalog: Sequence[Table] = TABLES,
) -> Warehouse:
    """Resume the latest build in `target` with its original run date, skipping completed tables."""
    warehouse = target if isinstance(target, Warehouse) else Warehouse(spark, target)
    record = BuildRecord.of(warehouse)
    if record.unfinished():
        catalog = configure_tables(catalog, Settings.of(spark, source_dir))
        tables = TableSelection(record.unfinished()).resolve(catalog)
        raw_inputs = _check_inputs(warehouse, source_dir, tables, sources)
        with warehouse.transaction() as tx:
            tx.notes[BUILD_METADATA_KEY] = {
                **tx.notes[BUILD_METADATA_KEY],
                "attempts": record.attempts + 1,
            }
        _run_build_attempt(
            warehouse, tables, raw_inputs, record.run_date, record.attempts + 1
        )
    return warehouse


def _check_inputs(
    warehouse: Warehouse,
    source_dir: str,
    tables: Sequence[Table],
    sources: Mapping[str, DataFrame] | None,
) -> dict[str, DataFrame]:
    """Return the raw inputs of `tables`, checking that all other inputs are stored or selected."""
    raw_inputs = read_raw_inputs(warehouse.spark, source_dir, tables, sources)
    available = {
        *raw_inputs,
        *warehouse.snapshot().tables,
        *(table.name for table in tables),
    }
    missing = sorted({name for table in tables for name in table.inputs} - available)
    if missing:
        raise NotStoredError(f"neither stored nor selected: {', '.join(missing)}")
    return raw_inputs


def _run_build_attempt(
    warehouse: Warehouse,
    tables: Sequence[Table],
    raw_inputs: Mapping[str, DataFrame],
    run_date: date,
    attempt: int,
) -> None:
    """Build `tables` concurrently, starting each as soon as its upstream builds have finished."""
    errors: dict[str, Exception] = {}
    done_events = {table.name: Event() for table in tables}
    not_built = set(done_events)

    def record_outcome(
        tx: Transaction, table: Table, status: str, reason: str | None = None
    ) -> None:
        log.info("%s: %s%s", table.name, status, f" ({reason})" if reason else "")
        metadata_key = _outcome_metadata_key(table.name)
        tx.notes[metadata_key] = [
            *tx.notes[metadata_key],
            asdict(BuildOutcome(attempt, status, reason)),
        ]

    def commit_outcome(table: Table, status: str, reason: str) -> None:
        with warehouse.transaction() as tx:
            record_outcome(tx, table, status, reason)

    def build_table(table: Table) -> None:
        if missing_inputs := [name for name in table.inputs if name in not_built]:
            commit_outcome(table, SKIPPED, f"needs {', '.join(missing_inputs)}")
            return
        try:
            # Commit the table and its outcome atomically, so a partial write never counts as built.
            with scratch_scope(), warehouse.transaction() as tx:
                stored_inputs = {
                    name: tx.read(name)
                    for name in table.inputs
                    if name not in raw_inputs
                }
                tx.replace(
                    table.name, table.compute({**raw_inputs, **stored_inputs}, run_date)
                )
                record_outcome(tx, table, SUCCESS)
            not_built.remove(table.name)
        except Exception as error:
            errors[table.name] = error
            commit_outcome(
                table, ERROR, f"{type(error).__name__}: {error}".splitlines()[0]
            )

    def build_when_ready(table: Table) -> None:
        try:
            for name in done_events.keys() & table.inputs:
                done_events[name].wait()
            build_table(table)
        finally:
            done_events[table.name].set()

    run_concurrently(
        warehouse.spark, *(partial(build_when_ready, table) for table in tables)
    )
    if errors:
        raise BuildError(f"not built: {', '.join(sorted(not_built))}") from errors[
            min(errors)
        ]


def _outcome_metadata_key(table_name: str) -> str:
    return f"{BUILD_METADATA_KEY}/{table_name}"
