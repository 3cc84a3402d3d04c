"""Structured Streaming jobs that keep warehouse tables up to date.

Each exported function does a trial run: it replays an input dataset through a job and returns the final table.
"""

from quaywatch.streaming.alerts import stream_overstay_alerts, stream_signal_loss
from quaywatch.streaming.counts import (
    stream_hourly_zone_counts,
    stream_rolling_ping_counts,
)
from quaywatch.streaming.events import stream_call_events, stream_terminal_occupancy
from quaywatch.streaming.ingest import ingest_feed_stream
from quaywatch.streaming.monitoring import live_monitoring_service
from quaywatch.streaming.pings import stream_dedup_pings, stream_live_fleet

__all__ = [
    "ingest_feed_stream",
    "live_monitoring_service",
    "stream_call_events",
    "stream_dedup_pings",
    "stream_hourly_zone_counts",
    "stream_live_fleet",
    "stream_overstay_alerts",
    "stream_rolling_ping_counts",
    "stream_signal_loss",
    "stream_terminal_occupancy",
]
