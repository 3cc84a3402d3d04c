"""Command-line interface with one subcommand per job, for interactive and scheduled use."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from quaywatch.cli.arguments import build_parser
from quaywatch.session import build_session
from quaywatch.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Write any result in full to ``--output`` if set, otherwise show its first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quaywatch").setLevel(logging.INFO)
    result = args.command(Warehouse(build_session(args.master), args.location), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
