"""Scheduled pipeline from staging to the published KPIs::

    staging --+-- vessels ---------------------+-- calls -- KPIs
              +-- zone segments -- terminals --+
              +-- cleanup

Every step is incremental and commits its table atomically, so an interrupted run is completed by
the next one. The steps filter out incomplete pings and superseded duplicates on read, so KPI
freshness does not depend on the cleanup that deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quaywatch.functions.times import timestamp_literal
from quaywatch.plans.backfill import backfill
from quaywatch.plans.calls import merge_calls
from quaywatch.plans.delivery import create_missing_tables, create_scratch_warehouse
from quaywatch.plans.dimensions import sync_terminals, sync_vessels
from quaywatch.plans.indicators import ARRIVALS_TREND, VESSEL_MAP, update_indicators
from quaywatch.plans.publishing import TERMINAL_FIGURES, publish_terminal_figures
from quaywatch.plans.rollover import roll_over
from quaywatch.plans.staging import (
    clean_staging,
    condense_staging,
    split_by_ingest_time,
)
from quaywatch.plans.views import register_views, summarise_views
from quaywatch.session import run_in_parallel, create_isolated_session
from quaywatch.sources.inputs import (
    CALLS_AS_OF,
    MESSAGES_AS_OF,
    PINGS_AS_OF,
    read_table,
)
from quaywatch.sources.partitions import OPEN_MONTHS_KEY
from quaywatch.sources.schemas import CALLS, MESSAGES, PINGS, TERMINALS
from quaywatch.sources.sites import Site, read_site
from quaywatch.sources.tables import Batch, CommitMetadata
from quaywatch.sources.warehouse import CALL_FACTS, VESSEL_DIMENSION, Warehouse

DEFAULT_CUTOFFS = (datetime(2026, 2, 15), datetime(2026, 3, 1), datetime(2026, 3, 15))
DEFAULT_REFRESHES = (datetime(2026, 3, 26, 12), PINGS_AS_OF)


def refresh(
    warehouse: Warehouse, as_of: datetime, cleanup: bool = True, renames: bool = True
) -> None:
    """Run the full pipeline once. A scheduler calls this every five minutes.

    Two steps rewrite historical rows and can be deferred to less frequent runs: staging ``cleanup``, which
    no other table depends on, and propagating vessel and terminal ``renames`` to closed stays.
    """
    if OPEN_MONTHS_KEY in warehouse.staging.current().marks:
        roll_over(warehouse, as_of)

    def update_and_publish() -> None:
        update_facts(warehouse, as_of)
        update_indicators(warehouse, as_of, renames)

    if cleanup:
        run_in_parallel(
            warehouse.spark, update_and_publish, partial(clean_staging, warehouse)
        )
    else:
        update_and_publish()


def update_facts(
    warehouse: Warehouse, as_of: datetime, metadata: CommitMetadata | None = None
) -> None:
    """Update both dimensions from staging and, once they succeed, merge into the calls fact table."""
    update_dimensions(warehouse, as_of)
    merge_calls(warehouse, as_of, metadata)


def update_dimensions(warehouse: Warehouse, as_of: datetime) -> None:
    """Update the vessels, zone segments and terminals from the current staging snapshot."""
    create_missing_tables(warehouse)
    staging_snapshot = warehouse.staging.current()
    run_in_parallel(
        warehouse.spark,
        lambda: sync_vessels(warehouse, staging_snapshot, as_of),
        lambda: condense_staging(
            warehouse,
            staging_snapshot,
            partial(sync_terminals, warehouse, staging_snapshot),
        ),
    )


def replay_cycles(
    warehouse: Warehouse, pings: DataFrame, cutoffs: Sequence[datetime], as_of: datetime
) -> None:
    """Replay historical pings as scheduled batches: one per ingest-time cutoff, then one for the remainder.

    The departure rule depends on run frequency, so replaying a backlog in batches gives more accurate
    stays than a single run. An interrupted replay resumes at the first uncommitted batch.
    Staging cleanup is deferred to the next refresh to avoid rewriting a day partition repeatedly.
    """
    runs = zip([*sorted(cutoffs), as_of], split_by_ingest_time(pings, cutoffs))
    for run_no, (run_time, batch_pings) in enumerate(runs, start=1):
        batch = Batch(f"replay until {as_of.isoformat()}", run_no)
        if not batch.is_in(warehouse.calls.current()):
            warehouse.staging.append_once(batch_pings, batch)
            update_facts(warehouse, run_time, batch.mark)
    update_indicators(warehouse, as_of)


def process_feed(
    warehouse: Warehouse, messages: DataFrame, site: Site, as_of: datetime
) -> None:
    """Backfill raw messages, update the facts and publish the terminal metrics. The warehouse may be empty."""
    backfill(warehouse, messages, site)
    update_facts(warehouse, as_of)
    publish_terminal_figures(warehouse, warehouse.location, as_of)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = PINGS_AS_OF
) -> DataFrame:
    """Refresh a scratch warehouse once and return its calls with an ``is_new`` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    refresh(warehouse, as_of)
    return warehouse.calls.read().selectExpr(
        *CALLS.columns, "added_in_run IS NOT NULL AS is_new"
    )


def warehouse_refresh_cycles(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
    as_of: datetime = PINGS_AS_OF,
) -> DataFrame:
    """Replay the input pings in batches and return the calls with the runs that added and closed them."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, VESSEL_DIMENSION, TERMINALS, CALL_FACTS
    )
    replay_cycles(warehouse, read_table(spark, data_dir, PINGS), cutoffs, as_of)
    return warehouse.calls.read().selectExpr(
        "vessel_id",
        "zone_code",
        "arrival",
        "departure",
        "coalesce(added_in_run, 0) AS added_in_run",
        "closed_in_run",
    )


def feed_to_terminal_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = MESSAGES_AS_OF
) -> DataFrame:
    """Run the pipeline from raw messages on an empty warehouse and return the published terminal metrics."""
    warehouse = Warehouse.scratch(spark)
    process_feed(
        warehouse,
        read_table(spark, data_dir, MESSAGES),
        read_site(spark, data_dir),
        as_of,
    )
    return warehouse.table(TERMINAL_FIGURES).read()


def publish_map_and_trend(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[datetime] = DEFAULT_REFRESHES,
) -> DataFrame:
    """Refresh a scratch warehouse at each time and return each map and trend. The last refresh covers all pings."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, VESSEL_DIMENSION, TERMINALS, CALL_FACTS
    )
    panels = []
    sorted_times = sorted(refresh_times)
    for as_of, batch_pings in zip(
        sorted_times,
        split_by_ingest_time(read_table(spark, data_dir, PINGS), sorted_times[:-1]),
    ):
        warehouse.staging.append(batch_pings)
        refresh(warehouse, as_of, cleanup=False)
        map_df = warehouse.table(VESSEL_MAP).read()
        trend_df = warehouse.table(ARRIVALS_TREND).read()
        map_df = map_df.selectExpr(
            "'map' AS panel",
            "zone_code",
            "event_time AS shown_time",
            "vessel_id",
            "lat",
            "lon",
        )
        trend_df = trend_df.selectExpr(
            "'trend' AS panel", "zone_code", "hour_start AS shown_time", "arrivals"
        )
        panels.append(
            map_df.unionByName(trend_df, allowMissingColumns=True).select(
                timestamp_literal(as_of).alias("as_of"), "*"
            )
        )
    return reduce(DataFrame.union, panels)


def live_kpi_views(
    spark: SparkSession,
    data_dir: str,
    delivered_at: datetime = CALLS_AS_OF,
    as_of: datetime = PINGS_AS_OF,
) -> DataFrame:
    """Register the views of a scratch warehouse once, and summarise them 'before' and 'after' a refresh.

    Temp views are session-scoped, so an isolated session is used to avoid replacing the caller's views.
    """
    session = create_isolated_session(spark)
    warehouse = Warehouse(session, create_scratch_warehouse(spark, data_dir).location)
    register_views(session, warehouse.location, delivered_at)
    before_df = summarise_views(session).selectExpr("'before' AS phase", "*")
    refresh(warehouse, as_of)
    return before_df.union(summarise_views(session).selectExpr("'after' AS phase", "*"))
