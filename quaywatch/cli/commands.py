"""CLI command handlers. The first line of each docstring is used as the command's help text."""

from __future__ import annotations

import inspect
import signal
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame

from quaywatch.catalogue import QUERIES
from quaywatch.models import durations
from quaywatch.plans import (
    archive,
    audit,
    backfill,
    bootstrap,
    imports,
    publishing,
    refresh,
    staging,
    views,
)
from quaywatch.plans.indicators import update_dashboard
from quaywatch.plans.purge import purge_vessels
from quaywatch.plans.relabel import relabel_staging, compute_revision_impact
from quaywatch.plans.restatement import adopt_geofences
from quaywatch.plans.rollover import roll_over
from quaywatch.plans.vessel_sketches import estimate_vessels, refresh_sketches
from quaywatch.plans.visits import update_visits
from quaywatch.reports.visits import read_zone_segments
from quaywatch.sources.housekeeping import find_expired_folders
from quaywatch.sources.inputs import read_table, stream_parquet
from quaywatch.sources.recordings import read_recordings, stream_recordings
from quaywatch.sources.schemas import (
    CALL_IMPORTS,
    GEOFENCES,
    MESSAGES,
    PINGS,
    SERVICE_VESSELS,
    TableSpec,
)
from quaywatch.sources.sites import Site, read_ligurian_table, read_csv_table, read_site
from quaywatch.sources.tables import discover_tables
from quaywatch.sources.warehouse import STAGING, ZONE_PIECES, Warehouse
from quaywatch.streaming import alerts, counts, events, pings
from quaywatch.streaming.ingest import feed_ingestion_job, build_ping_stream
from quaywatch.streaming.monitoring import Monitor
from quaywatch.streaming.tracking import vessel_tracking_job

# Job factories. Each receives the data directory used for terminal lookups.
PING_STREAMS = {
    "unique-pings": lambda data_dir: pings.ping_deduplication_job(),
    "live-fleet": pings.live_fleet_job,
    "call-events": lambda data_dir: events.call_events_job(),
    "terminal-occupancy": lambda data_dir: events.terminal_occupancy_job(),
    "overstay-alerts": lambda data_dir: alerts.overstay_alert_job(),
    "signal-losses": lambda data_dir: alerts.signal_loss_alert_job(),
    "vessel-tracking": lambda data_dir: vessel_tracking_job(),
    "hourly-zone-counts": counts.hourly_zone_counts_job,
    "rolling-ping-counts": lambda data_dir: counts.rolling_ping_counts_job(),
}

# Model name -> (table spec, training function, prediction function).
MODELS = {
    "stay": (
        durations.STAY_MODEL,
        durations.train_duration,
        durations.with_predicted_hours,
    ),
    "overstay": (
        durations.OVERSTAY_MODEL,
        durations.train_exceedance,
        durations.with_exceedance_risk,
    ),
    "wait": (
        durations.WAIT_MODEL,
        durations.train_duration,
        durations.with_predicted_hours,
    ),
}


def run_bootstrap(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create missing tables, either empty or seeded from a delivery."""
    has_site = warehouse.table(GEOFENCES).exists() or not args.delivery
    geofences = read_table(
        warehouse.spark,
        args.site or (warehouse.location if has_site else args.delivery),
        GEOFENCES,
    )
    bootstrap.bootstrap(warehouse, geofences, args.delivery)
    return bootstrap.describe_tables(warehouse)


def run_load_site(warehouse: Warehouse, args: Namespace) -> None:
    """Load the subscribed areas, terminal geofences, terminal names and exclusion list."""
    spark = warehouse.spark
    reader = (
        partial(read_csv_table, spark, args.csv)
        if args.csv
        else partial(read_ligurian_table, spark)
    )
    bootstrap.load_site(warehouse, reader)


def run_ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stream the feed into staging and quarantine."""
    job = feed_ingestion_job(args.site or warehouse.location, args.zero_is_position)
    job.start(
        _read_live_feed(warehouse, args), warehouse, args.checkpoint, args.every
    ).awaitTermination()


def run_backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill saved messages that have not been ingested yet."""
    backfill.backfill(
        warehouse, _read_saved_feed(warehouse, args), _load_site(warehouse, args)
    )


def run_process_feed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Process saved messages end to end into per-terminal metrics."""
    refresh.process_feed(
        warehouse,
        _read_saved_feed(warehouse, args),
        _load_site(warehouse, args),
        args.as_of,
    )
    return warehouse.table(publishing.TERMINAL_FIGURES).read()


def run_replay_quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Revalidate quarantined messages and stage those that now pass the site's rules."""
    backfill.revalidate_quarantine(warehouse, _load_site(warehouse, args))


def run_refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh dimensions, calls and indicators from staging; schedule this every five minutes."""
    refresh.refresh(
        warehouse, args.as_of, cleanup=not args.no_cleanup, renames=not args.no_renames
    )
    if args.visits:
        update_visits(warehouse)


def run_replay_cycles(warehouse: Warehouse, args: Namespace) -> None:
    """Replay saved pings over multiple refresh cycles."""
    refresh.replay_cycles(
        warehouse, _read_source(warehouse, args, PINGS), args.cutoffs, args.as_of
    )


def run_clean(warehouse: Warehouse, args: Namespace) -> None:
    """Delete incomplete and superseded pings from staging."""
    staging.clean_staging(warehouse, args.keep_anonymous)
    if args.bounces:
        staging.remove_false_positions(warehouse, warehouse.staging.read())


def run_archive(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Copy staging into provisioned monthly partitions."""
    archive.provision_months(warehouse, args.first_month, args.as_of)
    archive.archive_pings(warehouse, warehouse.staging.read())
    return archive.describe_archive(warehouse)


def run_dashboard(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Publish the dashboard metrics."""
    update_dashboard(warehouse, args.as_of)
    return warehouse.table(publishing.DASHBOARD).read()


def run_monitor(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest, refresh and publish until stopped."""
    site_dir = args.site or warehouse.location
    monitor = Monitor(
        warehouse,
        _read_live_feed(warehouse, args),
        feed_ingestion_job(site_dir, args.zero_is_position),
    )
    signal.signal(signal.SIGTERM, lambda *_: monitor.stop())
    monitor.run()


def run_stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates one live table from the feed."""
    stream = build_ping_stream(
        _read_live_feed(warehouse, args), _load_site(warehouse, args)
    )
    job = PING_STREAMS[args.job](warehouse.location)
    job.start(stream, warehouse, args.checkpoint, args.every).awaitTermination()


def run_report_losses(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Bring the signal losses up to now although no ping has come, and list the vessels still unheard."""
    alerts.update_signal_losses(warehouse, args.as_of)
    return warehouse.table(alerts.SIGNAL_LOSSES).read().filter("recovered_at IS NULL")


def run_import_calls(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Import external calls that pass validation, and list the rejected ones."""
    imports.import_calls(warehouse, _read_source(warehouse, args, CALL_IMPORTS))
    return imports.read_quarantined_imports(warehouse)


def run_purge(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Delete the vessels on the exclusion list."""
    return purge_vessels(
        warehouse,
        read_table(warehouse.spark, args.site or warehouse.location, SERVICE_VESSELS),
    )


def run_relabel(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Relabel staging with another geofence set, and show the changes."""
    geofences = read_table(warehouse.spark, args.site or warehouse.location, GEOFENCES)
    if args.dry_run:
        return compute_revision_impact(
            warehouse.staging.read(), geofences, args.fence_set
        )
    return relabel_staging(warehouse, geofences, args.fence_set)


def run_adopt_geofences(warehouse: Warehouse, args: Namespace) -> None:
    """Relabel staging with another geofence set, restate calls from a given time onward and republish."""
    geofences = read_table(warehouse.spark, args.site or warehouse.location, GEOFENCES)
    adopt_geofences(warehouse, geofences, args.fence_set, args.valid_from, args.as_of)


def run_roll_over(warehouse: Warehouse, args: Namespace) -> None:
    """Switch staging to clock-driven monthly partitions, routing out-of-range pings to the default partition."""
    roll_over(warehouse, args.as_of)


def run_audit(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Check keys, referential integrity and intervals, and store the findings."""
    return audit.audit(warehouse, warehouse.location)


def run_count_vessels(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Refresh sketches for the days that changed in staging, and estimate distinct vessels per zone and period."""
    refresh_sketches(warehouse)
    return estimate_vessels(warehouse)


def run_train(warehouse: Warehouse, args: Namespace) -> None:
    """Train a model on the calls or waits completed by the given time, and save it."""
    spec, train, _ = MODELS[args.model]
    train(warehouse.table(spec), _read_call_periods(warehouse, args), args.as_of)


def run_predict(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Apply a saved model to the calls or waits that started since the given time."""
    spec, _, predict = MODELS[args.model]
    return predict(
        warehouse.table(spec),
        durations.filter_starting_from(_read_call_periods(warehouse, args), args.since),
    )


def run_query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a report or model on a warehouse or delivery, or trial-run a job on a delivery."""
    query = QUERIES[args.name]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    return query(warehouse.spark, warehouse.location, **query_kwargs)


def run_sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL over the indicator views and the stored tables."""
    views.register_views(warehouse.spark, warehouse.location, args.as_of)
    views.register_tables(warehouse)
    return warehouse.spark.sql(args.statement)


def run_list_retired(warehouse: Warehouse, args: Namespace) -> None:
    """Print the folders referenced only by expired table versions, for a retention job to delete."""
    tables = list(discover_tables(warehouse.spark, warehouse.location).values())
    current_versions = [table.current() for table in tables]
    for table in tables:
        state_tables = discover_tables(
            warehouse.spark, warehouse.state_of(table.spec).location
        ).values()
        for candidate_table in (table, *state_tables):
            # Downstream consumers of staging and zone pieces read only the latest version.
            consumer_versions = (
                []
                if candidate_table.spec in (STAGING, ZONE_PIECES)
                else current_versions
            )
            for folder in find_expired_folders(
                candidate_table, args.keep_versions, consumer_versions
            ):
                print(folder)


def _load_site(warehouse: Warehouse, args: Namespace) -> Site:
    return read_site(
        warehouse.spark, args.site or warehouse.location, args.zero_is_position
    )


def _read_source(warehouse: Warehouse, args: Namespace, spec: TableSpec) -> DataFrame:
    return warehouse.spark.read.schema(spec.schema).parquet(args.source)


def _read_saved_feed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return _read_source(warehouse, args, MESSAGES)
    return read_recordings(warehouse.spark, args.source)


def _read_live_feed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return stream_parquet(warehouse.spark, args.source, MESSAGES)
    return stream_recordings(warehouse.spark, args.source)


def _read_call_periods(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.model == "wait":
        return durations.wait_periods(
            read_zone_segments(warehouse.spark, warehouse.location)
        )
    return durations.call_periods(warehouse.calls.read())
