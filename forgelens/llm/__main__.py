"""CLI entry point: python -m forgelens.llm QUERY --data FOLDER [--output FOLDER]."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from forgelens.llm.queries import QUERIES
from forgelens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ready-made corpus queries, and print or store its result."""
    parser = ArgumentParser("forgelens.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
