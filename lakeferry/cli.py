"""Run a job on a folder of tables, or load CSV files from storage."""

from __future__ import annotations

import argparse
import datetime
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeferry.catalog import calls
from lakeferry.catalog.messages import (
    read_messages,
    register_messages,
    get_registered_tables,
)
from lakeferry.catalog.model import Catalog
from lakeferry.jobs import JOBS
from lakeferry.lake import landing
from lakeferry.lake.layouts import WEATHER_LAYOUT, InferredLayout
from lakeferry.lake.loader import Lake, LayoutError, UnknownTableError
from lakeferry.lake.runs import RunParameters
from lakeferry.lake.single_table import SingleTable
from lakeferry.operators.conform import MissingColumnsError
from lakeferry.operators.merge import AmbiguousMatchError
from lakeferry.session import build_session
from lakeferry.sources.store import TableStore
from lakeferry.streaming.landing import watch_landing_area

# User errors, reported as a one-line message without a traceback.
_USER_ERRORS = (
    AmbiguousMatchError,
    LayoutError,
    MissingColumnsError,
    UnknownTableError,
    landing.RejectedFileError,
)


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )


def _open_existing_lake(options: argparse.Namespace) -> Lake:
    return Lake(TableStore(_get_session(options), options.lake))


def _open_lake_for_load(options: argparse.Namespace) -> Lake:
    store = TableStore(_get_session(options), options.lake)
    if options.weather:
        layout = WEATHER_LAYOUT
    elif options.key or store.version == 0:
        layout = InferredLayout(options.key or "time")
    else:
        layout = None
    return Lake(store, layout)


def _build_run_parameters(options: argparse.Namespace) -> RunParameters:
    return RunParameters(
        options.input_path_prefix, options.file_name, options.storage_account
    )


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.result_dir:
        result.write.parquet(options.result_dir)
    else:
        result.show(truncate=60)


def _parse_parameter_value(default: object, text: str) -> object:
    """Parse ``text`` into the same type as the parameter's ``default``."""
    if isinstance(default, datetime.date):
        return datetime.date.fromisoformat(text)
    if isinstance(default, bool):
        return text.lower() == "true"
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return text if default is None else type(default)(text)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:27} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job, and show its result or save it."""
    job = JOBS[options.job]
    overrides = dict(options.set)
    parameters = inspect.signature(job).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if options.output_dir:
        if "output_dir" not in defaults:
            sys.exit(
                f"{options.job} keeps no tables; save its result with --result-dir"
            )
        overrides["output_dir"] = options.output_dir
    if unknown := overrides.keys() - defaults.keys():
        sys.exit(
            f"{options.job} has the parameters {list(defaults)}, not {sorted(unknown)}"
        )
    job_kwargs = {
        name: _parse_parameter_value(defaults[name], text)
        for name, text in overrides.items()
    }
    _write_or_show(job(_get_session(options), options.data_dir, **job_kwargs), options)


def _load_table(options: argparse.Namespace) -> None:
    """Load CSV files as one batch into a single table, and print the result message."""
    store = TableStore(_get_session(options), options.folder)
    table = SingleTable(
        store, options.dataset, options.table_name, options.key or ["time"]
    )
    print(table.load(options.csv_path, options.schema, options.delimiter))


def _load_file(options: argparse.Namespace) -> None:
    """Load one landed file into a lake, and print the result message."""
    lake = _open_lake_for_load(options)
    print(
        landing.load_landed_file(
            lake, options.container_path, _build_run_parameters(options)
        )
    )


def _load_landing_area(options: argparse.Namespace) -> None:
    """Load all new files from a landing area into a lake, and show file counts by outcome."""
    lake = _open_lake_for_load(options)
    if landing.load_landing_area(lake, options.root):
        outcomes = lake.latest_runs().groupBy("reason").count()
        outcomes.fillna("loaded").toDF("outcome", "files").show()
    else:
        print("no new files")


def _stream_landing_area(options: argparse.Namespace) -> None:
    """Stream new files from a landing area into a lake."""
    lake = _open_lake_for_load(options)
    query = watch_landing_area(
        lake, options.root, options.files_per_batch, options.every
    )
    query.awaitTermination()


def _show_table(options: argparse.Namespace) -> None:
    """Show or export one table of a lake, and count its rows."""
    table = _open_existing_lake(options).table(options.dataset, options.table_name)
    _write_or_show(table, options)
    print(f"{table.count()} rows")


def _register(messages: DataFrame, options: argparse.Namespace) -> None:
    store = TableStore(_get_session(options), options.catalog)
    register_messages(store, messages)
    _write_or_show(get_registered_tables(Catalog.stored(store)), options)


def _register_lake_tables(options: argparse.Namespace) -> None:
    """Register tables from a lake's result messages in a catalog, and show the catalog."""
    _register(_open_existing_lake(options).messages(), options)


def _register_files(options: argparse.Namespace) -> None:
    """Register tables from result messages saved as JSON files, and show the catalog."""
    _register(read_messages(_get_session(options), options.messages), options)


def _call_procedure(options: argparse.Namespace) -> None:
    """Create, drop or recreate a catalog schema, or create a table in it."""
    store = TableStore(_get_session(options), options.catalog)
    arguments = options.schema_name, options.table_name, options.creation_query
    reason = calls.call(store, options.procedure, *arguments)
    # Dropping a nonexistent schema is not an error: the catalog is already in the desired state.
    if reason and (options.procedure, reason) != (calls.DROP_SCHEMA, "no_schema"):
        sys.exit(f"{options.procedure} failed: {reason}")


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    setting_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_setting,
        "metavar": "KEY=VALUE",
    }
    session, result, lake, run = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument("--master", help="Spark master, unless spark-submit gives one")
    session.add_argument("--conf", help="Spark setting", **setting_kwargs)
    result.add_argument(
        "--result-dir", help="new folder to save the result in, as Parquet"
    )
    lake.add_argument("lake", help="folder of the lake")
    lake.add_argument("--key", help="column that a new lake merges on; default: time")
    lake.add_argument(
        "--weather", action="store_true", help="give a new lake the weather columns"
    )
    run.add_argument("container_path", help="such as 's3a://{account}/{container}'")
    for flag in ("--input-path-prefix", "--file-name", "--storage-account"):
        run.add_argument(flag)

    parser = argparse.ArgumentParser(prog="lakeferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_command("jobs", _list_jobs)

    add_argument = add_command("run", _run, session, result)
    add_argument("job", choices=JOBS, metavar="job")
    add_argument("data_dir", help="folder of the input tables")
    add_argument(
        "--output-dir", help="where the job keeps its tables; default: scratch space"
    )
    add_argument("--set", help="parameter of the job", **setting_kwargs)

    add_argument = add_command("load-table", _load_table, session)
    add_argument("folder", help="where the table is kept")
    add_argument("dataset")
    add_argument("table_name")
    add_argument("csv_path", help="a file, a folder or a pattern")
    add_argument(
        "--schema", help="columns of a new table, such as 'time date, level double'"
    )
    add_argument("--delimiter", default=",")
    add_argument(
        "--key", action="append", help="a column that rows merge on; default: time"
    )

    add_command("load-file", _load_file, session, lake, run)

    add_argument = add_command("load-area", _load_landing_area, session, lake)
    add_argument("root", help="folder of the containers")

    add_argument = add_command("watch-area", _stream_landing_area, session, lake)
    add_argument("root", help="folder of the containers")
    add_argument("--every", help="such as '1 minute'; without it, stop on catching up")
    add_argument("--files-per-batch", type=int)

    add_argument = add_command("show-table", _show_table, session, result)
    add_argument("lake", help="folder of the lake")
    add_argument("dataset")
    add_argument("table_name")

    add_argument = add_command("announce", _register_lake_tables, session, result)
    add_argument("lake", help="folder of the lake")
    add_argument("catalog", help="folder of the catalog")

    add_argument = add_command("register", _register_files, session, result)
    add_argument(
        "messages", help="a JSON file, or a folder with such files at any depth"
    )
    add_argument("catalog", help="folder of the catalog")

    add_argument = add_command("call", _call_procedure, session)
    add_argument("catalog", help="folder of the catalog")
    add_argument("procedure", choices=calls.PROCEDURES)
    add_argument("schema_name")
    add_argument("table_name", nargs="?")
    add_argument("creation_query", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except _USER_ERRORS as error:
        sys.exit(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sys.exit(f"there is nothing to read at {error.getMessageParameters()['path']}")
