"""Batch jobs that modify stored tables. Each is safe to interrupt and rerun.

The jobs themselves take a :class:`~quaywatch.sources.warehouse.Warehouse`. The functions exported
here are wrappers that run a job on a scratch warehouse built from an input dataset and return the result.
"""

from quaywatch.plans.archive import month_partition_layout
from quaywatch.plans.audit import warehouse_integrity_audit
from quaywatch.plans.backfill import (
    ingest_feed_backfill,
    message_quarantine,
    replay_quarantine,
)
from quaywatch.plans.bootstrap import warehouse_bootstrap
from quaywatch.plans.calendar import calendar_daily_calls
from quaywatch.plans.calls import close_open_calls
from quaywatch.plans.corrections import late_ping_corrections
from quaywatch.plans.dimensions import (
    terminal_insert_missing,
    vessel_insert_first_seen,
    vessel_upsert,
)
from quaywatch.plans.imports import load_calls_checked
from quaywatch.plans.publishing import dashboard_snapshot, kpi_snapshot_refresh
from quaywatch.plans.purge import purge_service_vessels
from quaywatch.plans.refresh import (
    feed_to_terminal_kpis,
    live_kpi_views,
    publish_map_and_trend,
    warehouse_refresh,
    warehouse_refresh_cycles,
)
from quaywatch.plans.relabel import geofence_revision_impact
from quaywatch.plans.restatement import adopt_revised_geofences
from quaywatch.plans.rollover import staging_month_rollover
from quaywatch.plans.staging import (
    gps_bounce_removal,
    staging_cleanup,
    staging_period_extract,
)
from quaywatch.plans.vessel_sketches import approx_distinct_vessels
from quaywatch.plans.visits import refresh_visits

__all__ = [
    "adopt_revised_geofences",
    "approx_distinct_vessels",
    "calendar_daily_calls",
    "close_open_calls",
    "dashboard_snapshot",
    "feed_to_terminal_kpis",
    "geofence_revision_impact",
    "gps_bounce_removal",
    "ingest_feed_backfill",
    "kpi_snapshot_refresh",
    "late_ping_corrections",
    "live_kpi_views",
    "load_calls_checked",
    "message_quarantine",
    "month_partition_layout",
    "publish_map_and_trend",
    "purge_service_vessels",
    "refresh_visits",
    "replay_quarantine",
    "staging_cleanup",
    "staging_month_rollover",
    "staging_period_extract",
    "terminal_insert_missing",
    "vessel_insert_first_seen",
    "vessel_upsert",
    "warehouse_bootstrap",
    "warehouse_integrity_audit",
    "warehouse_refresh",
    "warehouse_refresh_cycles",
]
