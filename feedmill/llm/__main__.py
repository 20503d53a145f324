"""Run one corpus query on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from feedmill.llm import queries
from feedmill.session import build_session
from feedmill.storage import scratch_scope

QUERIES = {
    name.replace("_", "-"): function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedmill.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--tables", required=True, help="folder of documents, labels and pages"
    )
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"feedmill {args.query}")
    with scratch_scope():
        QUERIES[args.query](spark, args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
