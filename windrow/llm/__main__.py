"""Run a predefined corpus query: ``python -m windrow.llm QUERY CORPUS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from windrow.llm import queries
from windrow.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="windrow.llm", description=queries.__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("corpus", help="the folder with the corpus tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"windrow {args.query}")
    QUERIES[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
