"""Ingest, archive, clean, serve and analyse post events on Spark."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from typing import Any

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from postflow.deployment import LIVE_VIEWS, Deployment, SettingsError
from postflow.plans.catalog import discover_plans
from postflow.session import build_session
from postflow.workspace import work_scope


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure raises, so that a scheduler sees it in the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(arguments))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("postflow").setLevel(logging.INFO)
    # PySpark would log each store that the sql command has yet to open as an error.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    try:
        command(**options)
    except SettingsError as error:
        parser.error(str(error))


def list_plans() -> None:
    """Name every plan and say what it does."""
    for name, plan in discover_plans().items():
        print(f"{name:34}{_get_docstring_summary(plan)}")


def describe_plan(plan: str) -> None:
    """Explain a plan's result and name its parameters."""
    function = discover_plans()[plan]
    print(inspect.getdoc(function))
    for name, default in _get_parameter_defaults(function).items():
        print(f"  --set {name}=...  (default: {default})")


def run_plan(
    plan: str,
    data: str,
    parameters: list[tuple[str, Any]],
    output: str | None,
    rows: int,
) -> None:
    """Run a plan on a folder of input tables."""
    function = discover_plans()[plan]
    values = dict(parameters)
    known = list(_get_parameter_defaults(function))
    if unknown := values.keys() - known:
        raise SettingsError(
            f"{plan} takes the parameters {known}, not {sorted(unknown)}"
        )
    with _spark_session(plan) as spark:
        _write_or_show(function(spark, data, **values), output, rows)


def run_statement(
    text: str,
    config: str,
    parameters: list[tuple[str, Any]],
    output: str | None,
    rows: int,
) -> None:
    """Run SQL, with named parameters, over the stores and live results of an installation."""
    with _spark_session("sql") as spark:
        _write_or_show(
            Deployment.from_file(spark, config).sql(text, dict(parameters)),
            output,
            rows,
        )


def list_old_versions(config: str) -> None:
    """Print the folders of replaced table versions, for a retention job to remove."""
    with _spark_session("old-versions") as spark:
        for path in Deployment.from_file(spark, config).old_versions():
            print(path)


def erase(config: str) -> None:
    """Erase the posts of profiles that ask for it, and print the old versions left to remove."""
    with _spark_session("erase") as spark:
        for path in Deployment.from_file(spark, config).erase():
            print(path)


def _run_job(job: Callable[..., None], config: str, **options: Any) -> None:
    with _spark_session(job.__name__) as spark:
        job(Deployment.from_file(spark, config), **options)


@contextmanager
def _spark_session(purpose: str) -> Iterator[SparkSession]:
    spark = build_session(f"postflow {purpose}")
    with work_scope(spark):
        yield spark


def _write_or_show(result: DataFrame, output: str | None, rows: int) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    installed = argparse.ArgumentParser(add_help=False)
    installed.add_argument(
        "--config", required=True, help="the TOML file that names the stores"
    )
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--interval", help="go on at this interval, such as '30 seconds'"
    )
    planned = argparse.ArgumentParser(add_help=False)
    planned.add_argument(
        "plan", choices=discover_plans(), metavar="PLAN", help="see 'postflow list'"
    )
    queried = argparse.ArgumentParser(add_help=False)
    queried.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="a parameter; numbers, dates and times are written as in TOML, and times are UTC",
    )
    queried.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    queried.add_argument(
        "--rows", type=int, default=20, help="otherwise, print this many rows"
    )

    parser = argparse.ArgumentParser(prog="postflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, function: Callable, *parents: argparse.ArgumentParser):
        summary = _get_docstring_summary(function)
        command = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(command=function)
        return command

    def add_job(job: Callable, *parents: argparse.ArgumentParser):
        command = add(job.__name__.replace("_", "-"), job, installed, *parents)
        command.set_defaults(command=_run_job, job=job)
        return command

    add_job(Deployment.ingest, streamed)
    add_job(Deployment.recover_rejected)
    add_job(Deployment.resend).add_argument(
        "since",
        type=date.fromisoformat,
        help="a day within the topic's retention, as YYYY-MM-DD",
    )
    add_job(Deployment.replay)
    source = add_job(Deployment.publish_source)
    source.add_argument("--draws", type=int, help="publish a sample of this many rows")
    source.add_argument(
        "--seed", type=int, default=100, help="the same seed gives the same sample"
    )
    add_job(Deployment.archive_records, streamed)
    add_job(Deployment.load_documents)
    add_job(Deployment.load_live, streamed).add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="earliest",
        help="for the first run",
    )
    add_job(Deployment.daily)
    add_job(Deployment.daily_documents)
    warehouse = add_job(Deployment.load_warehouse)
    warehouse.add_argument(
        "--load-id", type=int, required=True, help="marks the facts of this load"
    )
    warehouse.add_argument("--source", choices=("topic", "archive"), default="topic")
    backfill = add_job(Deployment.backfill)
    backfill.add_argument("first", type=_month, help="the first month, as YYYY-MM")
    backfill.add_argument("last", type=_month, help="the last month, as YYYY-MM")
    backfill.add_argument(
        "--run-id", type=int, required=True, help="marks the rows of this run"
    )
    add_job(Deployment.follow, streamed).add_argument("view", choices=LIVE_VIEWS)
    add("sql", run_statement, installed, queried).add_argument(
        "text", help="one statement"
    )
    add("erase", erase, installed)
    add("old-versions", list_old_versions, installed)
    add("list", list_plans)
    add("describe", describe_plan, planned)
    run = add("run", run_plan, planned, queried)
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    return parser


def _assignment(text: str) -> tuple[str, Any]:
    name, equals, written = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        value = tomllib.loads(f"value = {written}")["value"]
    except tomllib.TOMLDecodeError:
        return name, written
    if isinstance(value, datetime) and not value.tzinfo:
        value = value.replace(tzinfo=UTC)
    return name, value


def _month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise argparse.ArgumentTypeError(f"expected YYYY-MM, not {text!r}") from None


def _get_parameter_defaults(plan: Callable) -> dict[str, Any]:
    _, _, *optional = inspect.signature(plan).parameters.values()
    return {parameter.name: parameter.default for parameter in optional}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
