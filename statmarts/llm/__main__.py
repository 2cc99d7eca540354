"""Run one corpus query over a folder of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from statmarts.llm import queries
from statmarts.runtime.scratch import released_afterwards
from statmarts.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("statmarts.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("source", help="a folder with documents.parquet")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = build_session()
    with released_afterwards(spark):
        arguments.query(spark, arguments.source).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
