"""Build, check and report on a warehouse from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from tallyhouse.jobs import JOBS
from tallyhouse.operators.checks import run_checks
from tallyhouse.plans.build import BuildError, BuildRecord, build, restart
from tallyhouse.plans.catalog import TABLES, TableSelection
from tallyhouse.quality.marts import MART_CHECKS
from tallyhouse.session import create_session
from tallyhouse.sources.publishing import publish
from tallyhouse.sources.warehouse import NotStoredError, Warehouse

OPTIONS = {
    "--source": {
        "required": True,
        "help": "a folder, catalog:<database> or a settings.json",
    },
    "--target": {"required": True, "help": "folder of the warehouse"},
    "--database": {
        "help": "from now on, keep the tables readable in this catalog database"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a failed table or check, 2 for bad input."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ValueError, NotStoredError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    now = datetime.now(timezone.utc)

    def add_command(
        name: str, handler: Callable, *shared_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for flag in shared_flags:
            subparser.add_argument(flag, **OPTIONS[flag])
        return subparser

    subparser = add_command("build", _build, "--source", "--target", "--database")
    subparser.add_argument("--run-date", type=date.fromisoformat, default=now.date())
    subparser.add_argument(
        "--table", nargs="+", default=(), help="select tables by name"
    )
    subparser.add_argument(
        "--tag", nargs="+", default=(), help="select tables by layer or area"
    )
    subparser.add_argument(
        "--with-inputs", action="store_true", help="add all that they read"
    )
    subparser.add_argument(
        "--with-dependants", action="store_true", help="add all that reads them"
    )
    add_command("restart", _restart, "--source", "--target", "--database")
    add_command("check", _check, "--target")
    add_command("stale", _stale, "--target")
    add_command("list", _list)

    job_parsers = add_command("run", _run).add_subparsers(
        required=True, dest="job", metavar="JOB"
    )
    for name, job in JOBS.items():
        subparser = job_parsers.add_parser(name, description=inspect.getdoc(job))
        subparser.add_argument("--source", **OPTIONS["--source"])
        subparser.add_argument(
            "--publish-to", metavar="FOLDER", help="store the result in a folder"
        )
        subparser.add_argument(
            "--publish-as", metavar="NAME", help="give the result a catalog name"
        )
        for parameter, default in _get_job_parameters(job).items():
            default = {"run_date": now.date(), "checked_at": now}.get(
                parameter, default
            )
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                flag,
                default=default,
                help="default: %(default)s",
                **_infer_argument_options(default),
            )
    return parser


def _get_job_parameters(job: Callable) -> dict[str, object]:
    """Map a job's optional parameters to their defaults. Keyword-only ones are Python API only."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: param.default
        for param in parameters
        if param.kind != param.KEYWORD_ONLY
    }


def _infer_argument_options(default: object) -> dict:
    """Infer `add_argument` options from the type of a default value."""
    if isinstance(default, date):
        return {"type": type(default).fromisoformat}
    if isinstance(default, tuple):
        return {"nargs": "+"}
    return {"type": int if isinstance(default, int) else str}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _build(options: argparse.Namespace) -> int:
    """Build and store all tables, or the selected ones."""
    selection = TableSelection(
        options.table, options.tag, options.with_inputs, options.with_dependants
    )
    return _execute_build(options, build, options.run_date, selection)


def _restart(options: argparse.Namespace) -> int:
    """Resume the latest build, skipping tables it has already written."""
    return _execute_build(options, restart)


def _execute_build(
    options: argparse.Namespace, build_fn: Callable, *args: object
) -> int:
    warehouse = Warehouse(_get_spark_session(), options.target)
    try:
        build_fn(warehouse.spark, options.source, warehouse, *args)
    except BuildError as error:
        print(f"{error}\n{error.__cause__}", file=sys.stderr)
    record = BuildRecord.of(warehouse)
    for name, outcomes in record.outcomes.items():
        print(f"{name:24}{outcomes[-1].status:10}{outcomes[-1].reason or ''}".rstrip())
    if options.database:
        warehouse.expose(options.database)
    return 1 if record.unfinished() else 0


def _check(options: argparse.Namespace) -> int:
    """Run the data quality checks on the stored marts."""
    snapshot = Warehouse(_get_spark_session(), options.target).snapshot()
    results = run_checks(snapshot.read, MART_CHECKS).collect()
    for table, column, check, failures, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'}  {check} on {table}.{column}: {failures} failures"
        )
    return 0 if all(result.passed for result in results) else 1


def _stale(options: argparse.Namespace) -> None:
    """List directories containing superseded files from earlier runs. Nothing is deleted."""
    for folder in Warehouse(_get_spark_session(), options.target).stale_folders():
        print(folder)


def _list(_: argparse.Namespace) -> None:
    """List all tables with their tags and inputs, followed by all jobs."""
    for table in TABLES:
        print(
            f"{table.name:24}{table.layer:9}{table.area:14}reads {', '.join(table.inputs)}"
        )
    print()
    for name, job in JOBS.items():
        print(f"{name:33}{job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a single job and show the first rows of its result."""
    job = JOBS[options.job]
    job_kwargs = {name: getattr(options, name) for name in _get_job_parameters(job)}
    result = job(_get_spark_session(), options.source, **job_kwargs)
    if options.publish_to or options.publish_as:
        result = publish(result, options.publish_to, options.publish_as)
    result.show(truncate=40)
