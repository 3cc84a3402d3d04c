"""Argument parsing for the CLI subcommands."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date, datetime, timedelta

from quaywatch.catalogue import QUERIES
from quaywatch.cli import commands
from quaywatch.functions.times import as_utc, utc_now
from quaywatch.rules import REVISED_FENCES


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def parse_seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments hold the subcommand's handler in ``command``."""
    as_of_args = ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of",
        type=parse_timestamp,
        default=utc_now(),
        help="the time that counts as now",
    )

    site_args = ArgumentParser(add_help=False)
    site_args.add_argument(
        "--site", help="data folder with the site tables, if not the warehouse itself"
    )

    validation_args = ArgumentParser(add_help=False, parents=[site_args])
    validation_args.add_argument(
        "--zero-is-position",
        action="store_true",
        help="accept a latitude or longitude of exactly 0",
    )

    feed_args = ArgumentParser(add_help=False, parents=[validation_args])
    feed_args.add_argument(
        "--source", required=True, help="folder of recordings or of message files"
    )
    feed_args.add_argument("--format", choices=["jsonl", "parquet"], default="jsonl")

    stream_args = ArgumentParser(add_help=False, parents=[feed_args])
    stream_args.add_argument(
        "--checkpoint", help="folder for the restart state, if not inside the warehouse"
    )
    stream_args.add_argument(
        "--every",
        type=parse_seconds,
        help="seconds between batches; without it, stop once caught up",
    )

    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder to which the whole result is written as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )

    parser = ArgumentParser(
        prog="quaywatch", description="Port-call analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, where spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., object], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.add_argument("location", help="the warehouse folder")
        subparser.set_defaults(command=handler)
        return subparser

    load_site = add_command("load-site", commands.run_load_site)
    load_site.add_argument(
        "--csv",
        help="folder with the four CSV files; without it, Genoa and Vado Ligure",
    )

    bootstrap = add_command("bootstrap", commands.run_bootstrap, site_args, output_args)
    bootstrap.add_argument("--delivery", help="folder of Parquet tables to start from")

    add_command("ingest", commands.run_ingest, stream_args)
    add_command("backfill", commands.run_backfill, feed_args)
    add_command(
        "process-feed", commands.run_process_feed, feed_args, as_of_args, output_args
    )
    add_command("replay-quarantine", commands.run_replay_quarantine, validation_args)

    refresh = add_command("refresh", commands.run_refresh, as_of_args)
    refresh.add_argument(
        "--no-cleanup", action="store_true", help="leave staging to a separate 'clean'"
    )
    refresh.add_argument(
        "--no-renames",
        action="store_true",
        help="leave the names on closed stays to a later run",
    )
    refresh.add_argument(
        "--visits",
        action="store_true",
        help="also keep the visits, which late pings correct",
    )

    replay = add_command("replay-cycles", commands.run_replay_cycles)
    replay.add_argument("--source", required=True, help="Parquet pings")
    replay.add_argument(
        "--cutoffs",
        type=parse_timestamp,
        nargs="+",
        required=True,
        help="landing times that end a run",
    )
    replay.add_argument(
        "--as-of",
        type=parse_timestamp,
        required=True,
        help="time of the last run; repeat it to resume",
    )

    clean = add_command("clean", commands.run_clean)
    clean.add_argument(
        "--keep-anonymous",
        action="store_true",
        help="spare positions without a vessel id",
    )
    clean.add_argument(
        "--bounces",
        action="store_true",
        help="also publish the tracks without false positions",
    )

    archive = add_command("archive", commands.run_archive, as_of_args, output_args)
    archive.add_argument(
        "--first-month",
        type=date.fromisoformat,
        required=True,
        help="a date in the first month",
    )

    add_command("dashboard", commands.run_dashboard, as_of_args, output_args)
    add_command("monitor", commands.run_monitor, feed_args)
    add_command("stream", commands.run_stream, stream_args).add_argument(
        "job", choices=commands.PING_STREAMS
    )
    add_command("report-losses", commands.run_report_losses, as_of_args, output_args)
    add_command("import-calls", commands.run_import_calls, output_args).add_argument(
        "--source", required=True, help="Parquet calls"
    )
    add_command("purge", commands.run_purge, site_args, output_args)

    relabel = add_command("relabel", commands.run_relabel, site_args, output_args)
    relabel.add_argument("--fence-set", default=REVISED_FENCES)
    relabel.add_argument(
        "--dry-run", action="store_true", help="only show what would shift"
    )

    adopt = add_command(
        "adopt-geofences", commands.run_adopt_geofences, site_args, as_of_args
    )
    adopt.add_argument("--fence-set", default=REVISED_FENCES)
    adopt.add_argument(
        "--valid-from",
        type=parse_timestamp,
        required=True,
        help="calls that arrived earlier stay as they are",
    )

    add_command("roll-over", commands.run_roll_over, as_of_args)
    add_command("audit", commands.run_audit, output_args)
    add_command("count-vessels", commands.run_count_vessels, output_args)
    add_command("train", commands.run_train, as_of_args).add_argument(
        "model", choices=commands.MODELS
    )

    predict = add_command("predict", commands.run_predict, output_args)
    predict.add_argument("model", choices=commands.MODELS)
    predict.add_argument("--since", type=parse_timestamp, required=True)

    add_command("query", commands.run_query, as_of_args, output_args).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    add_command("sql", commands.run_sql, as_of_args, output_args).add_argument(
        "statement"
    )
    add_command("retired", commands.run_list_retired).add_argument(
        "--keep-versions", type=int, required=True
    )
    return parser
