"""Apply a corpus operator, with its production settings, to the tables of a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pedalflow.llm import queries
from pedalflow.session import build_session
from pedalflow.sources.tables import Table

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser("python -m pedalflow.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder with the Parquet tables")
    parser.add_argument(
        "--save",
        help="replace this Parquet table with the result instead of showing it",
    )
    args = parser.parse_args(argv)
    spark = build_session(f"pedalflow {args.name}")
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        Table(spark, args.save).replace(result)
    else:
        result.show()


if __name__ == "__main__":
    main()
