"""Load cycle-hire extracts, forecast demand and run reports on Spark."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pedalflow import commands
from pedalflow.forecasting.spec import CUTOFF, HORIZON
from pedalflow.registry import QUERIES, STREAMS
from pedalflow.session import build_session
from pedalflow.sources.extracts import MissingColumnsError

TABLE_HELP = (
    "a path, table:<name> in the catalog, or connector:<format>?<option>=<value>&..."
)

OPTIONS = {
    "--input": {"required": True, "help": "file, folder or glob of CSV trip extracts"},
    "--in-parts": {
        "action": "store_true",
        "help": "each extract is a folder source_file=<name> of parts",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quoted fields",
    },
    "--mixed-layouts": {
        "action": "store_true",
        "help": "allow headers to differ from file to file",
    },
    "--stations": {"required": True, "help": "CSV station list"},
    "--weather": {"required": True, "help": "CSV daily weather"},
    "--trip-table": {"required": True, "help": TABLE_HELP},
    "--daily-table": {"required": True, "help": TABLE_HELP},
    "--rejects": {
        "required": True,
        "help": f"where records without a rental id go: {TABLE_HELP}",
    },
    "--keep-dropped": {
        "help": "folder for the rows that a null or unlisted station id keeps out"
    },
    "--dropped-rows": {
        "required": True,
        "help": "the folder that the loads were given as --keep-dropped",
    },
    "--outcomes": {
        "help": "folder that records what became of each file (default: in the checkpoint)"
    },
    "--load-id": {
        "help": "name of this load; running it again does not double its rows"
    },
    "--after-load": {
        "help": "merge only the days that the load of this name touched (default: all)"
    },
    "--shards": {
        "type": int,
        "default": 256,
        "help": "folders of the table, fixed for good (%(default)s)",
    },
    "--checkpoint": {"required": True, "help": "shared folder for progress and state"},
    "--interval": {
        "help": "time between batches, such as '1 minute' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int, "help": "most files to load at once (10000)"},
    "--bytes-per-batch": {
        "type": int,
        "help": "limit batches by size; further files wait for the next",
    },
    "--holidays": {
        "help": f"calendar with a holiday_date column (default: England's): {TABLE_HELP}"
    },
    "--per-station": {
        "action": "store_true",
        "help": "one model per start station instead of one in all",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": CUTOFF,
        "help": "first day held out (%(default)s)",
    },
    "--horizon": {
        "type": int,
        "default": HORIZON,
        "help": "days to predict (%(default)s)",
    },
    "--models": {"required": True, "help": "folder of the model table"},
    "--archive": {"required": True, "help": "folder with the raw Parquet tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--save": {
        "help": f"replace this table with the result instead of showing it: {TABLE_HELP}"
    },
    "--format": {
        "choices": ["parquet", "orc"],
        "default": "parquet",
        "help": "file format of the tables",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by the job's docstring."""
    parser = argparse.ArgumentParser("pedalflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable, *options: str, named: dict[str, Callable] | None = None
    ) -> None:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=_get_docstring_summary(job)
        )
        command.description = _get_docstring_summary(job)
        command.set_defaults(job=job, mixed_layouts=False, keep_dropped=None)
        for option in (*options, "--format"):
            command.add_argument(option, **OPTIONS[option])
        if named:
            command.add_argument(
                "name", choices=named, metavar="name", help="one of the names below"
            )
            command.formatter_class = argparse.RawDescriptionHelpFormatter
            command.epilog = "\n".join(
                f"{name}: {_get_docstring_summary(named[name])}" for name in named
            )

    files = ("--input", "--in-parts", "--multiline")
    extracts = (*files, "--mixed-layouts")
    tables = ("--weather", "--trip-table", "--daily-table")
    loading = ("--stations", *tables, "--keep-dropped")
    following = ("--checkpoint", "--interval", "--bytes-per-batch")
    regressors = ("--weather", "--holidays")
    add(commands.load, *extracts, *loading, "--load-id")
    add(commands.watch, *files, *loading, *following, "--files-per-batch", "--outcomes")
    add(commands.rebuild, *extracts, *loading)
    add(commands.recover, "--dropped-rows", "--stations", *tables, "--output")
    add(commands.catch_up_weather, *tables)
    add(commands.backfill, *extracts, "--stations", "--trip-table", "--rejects")
    add(commands.merge_daily, "--daily-table", "--output", "--after-load")
    add(commands.merge_months, *extracts, "--stations", "--output")
    add(commands.merge_rentals, *extracts, "--output", "--shards")
    add(commands.merge_uploads, "--archive", "--output", "--shards")
    add(
        commands.backtest,
        "--daily-table",
        *regressors,
        "--output",
        "--per-station",
        "--cutoff",
        "--horizon",
    )
    add(commands.train, "--daily-table", *regressors, "--models")
    add(commands.predict, "--models", *regressors, "--horizon", "--save")
    add(commands.train_city, "--daily-table", *regressors, "--cutoff", "--models")
    add(commands.predict_city, "--models", *regressors, "--horizon", "--save")
    add(commands.query, "--archive", "--save", named=QUERIES)
    add(commands.stream, "--archive", "--output", *following, named=STREAMS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, or by the process's arguments."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.job(build_session(f"pedalflow {args.job.__name__}"), args)
    except MissingColumnsError as error:
        parser.exit(1, f"pedalflow: {error}\n")


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
