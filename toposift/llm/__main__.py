"""Run one corpus query and write its result: `python -m toposift.llm <query> <tables> <output>`."""

import argparse
import inspect

from toposift.llm import queries
from toposift.session import build_session


def main() -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser("toposift.llm", description=queries.__doc__)
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="%(choices)s"
    )
    parser.add_argument("tables", help="a folder with the tables as Parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
