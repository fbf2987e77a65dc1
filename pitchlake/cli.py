"""Load, clean and analyse football data on Spark."""

import argparse
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pitchlake.plans import refresh, user_sql
from pitchlake.registry import JOBS, get_job_description, writes_tables
from pitchlake.scratch import tidying_up
from pitchlake.session import get_session
from pitchlake.sources.lake import LAYERS, Lake
from pitchlake.sources.raw import read_as_stored

_RAW_LOAD_MODES = {
    "declared": refresh.raw_steps,
    "detected": refresh.detecting_raw_steps,
    "header": refresh.raw_steps_by_header,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except refresh.RefreshError as error:
        raise SystemExit(str(error)) from error


@contextmanager
def _open_lake(root: str) -> Iterator[Lake]:
    spark = get_session()
    with tidying_up(spark):
        yield Lake(spark, root)


def _run_refresh(arguments: argparse.Namespace) -> None:
    """Refresh all layers in order, or only the selected layers or tables."""
    with _open_lake(arguments.output_dir) as lake:
        if arguments.raw_tables:
            read_raw = partial(read_as_stored, lake.spark, arguments.data_dir)
            steps = refresh.build_stage_steps(lake, read_raw)
        else:
            steps = _RAW_LOAD_MODES[arguments.columns](
                lake, arguments.data_dir
            ) + refresh.build_stage_steps(lake)
        steps += refresh.build_analytics_steps(lake)
        try:
            steps = refresh.select_steps(
                steps, arguments.layer or LAYERS, arguments.table
            )
        except ValueError as error:
            raise SystemExit(str(error)) from error
        run = refresh.RefreshRun(lake, arguments.refresh_id)
        run.attempt(steps)
        run.report(steps).show(len(steps), truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    """Run one job. If it writes no tables itself, save its result as an analytics table."""
    with _open_lake(arguments.output_dir) as lake:
        job = partial(JOBS[arguments.job], lake.spark, arguments.data_dir)
        if writes_tables(arguments.job):
            job(lake.root).show()
        else:
            table = lake.analytics(arguments.job)
            table.replace(job())
            table.read().show()


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL file against the stage tables and publish the result as an analytics table."""
    statement = arguments.file.read_text(encoding="utf-8")
    with _open_lake(arguments.output_dir) as lake:
        user_sql.publish_statement(lake, arguments.table, statement)
        lake.analytics(arguments.table).read().show()


def _register_tables(arguments: argparse.Namespace) -> None:
    """Give the tables catalog names, such as analytics.clubs_stats, that follow every write."""
    with _open_lake(arguments.output_dir) as lake:
        for view in lake.register(arguments.prefix):
            print(view)


def _list_superseded_versions(arguments: argparse.Namespace) -> None:
    """List the directories of superseded table versions, for a retention job to expire."""
    with _open_lake(arguments.output_dir) as lake:
        for version_dir in lake.superseded():
            print(version_dir)


def _list_jobs(_: argparse.Namespace) -> None:
    """List all jobs."""
    for name in JOBS:
        print(f"{name:34}{get_job_description(name)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command("refresh", _run_refresh)
    refresh_parser.add_argument("data_dir", help="the input folder")
    refresh_parser.add_argument("output_dir", help="the root of the lake")
    refresh_parser.add_argument(
        "--layer", action="append", choices=LAYERS, help="only this layer"
    )
    refresh_parser.add_argument(
        "--table", action="append", help="only this table, such as games"
    )
    refresh_parser.add_argument(
        "--refresh-id", help="skip what earlier attempts with this id finished"
    )
    refresh_parser.add_argument(
        "--columns",
        choices=_RAW_LOAD_MODES,
        default="declared",
        help="take CSV columns as declared, as detected from the text, or by each file's header",
    )
    refresh_parser.add_argument(
        "--raw-tables",
        action="store_true",
        help="the input holds raw tables and no CSV",
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument(
        "data_dir", help="the input folder, which may be the lake itself"
    )
    run_parser.add_argument("output_dir", help="the root of the lake")

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("output_dir", help="the root of the lake")
    sql_parser.add_argument("table", help="the name of the analytics table")
    sql_parser.add_argument("file", type=Path, help="a file with one SELECT statement")

    register_parser = add_command("register", _register_tables)
    register_parser.add_argument("output_dir", help="the root of the lake")
    register_parser.add_argument(
        "--prefix", default="", help="goes in front of the database names"
    )

    add_command("superseded", _list_superseded_versions).add_argument(
        "output_dir", help="the root of the lake"
    )
    add_command("jobs", _list_jobs)
    return parser
