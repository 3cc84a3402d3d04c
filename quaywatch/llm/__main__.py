"""Apply one corpus operator to a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from quaywatch.llm import queries
from quaywatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m quaywatch.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument("data_dir", help="folder with the tables, as <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, where spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    getattr(queries, args.query)(
        build_session(args.master), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
