"""Combine the vessel tracking streams into one job so that they share a single ping log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from quaywatch.functions.times import utc_now
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.alerts import (
    SIGNAL_LOSSES,
    update_signal_losses,
    update_overstays,
)
from quaywatch.streaming.events import update_call_events, update_occupancy
from quaywatch.streaming.ping_log import build_tracking_job
from quaywatch.streaming.runner import StreamJob


def vessel_tracking_job(clock: Callable[[], datetime] = utc_now) -> StreamJob:
    """The stream that keeps the call events, the occupancy, the overstay alerts and the signal losses.

    Run it instead of those four, from the start. Its log and checkpoint lie with the signal losses.
    """

    def update_events_and_occupancy(warehouse: Warehouse, state: Warehouse) -> None:
        update_occupancy(warehouse, update_call_events(warehouse, state))

    def update_losses(warehouse: Warehouse, state: Warehouse) -> None:
        update_signal_losses(warehouse, clock())

    return build_tracking_job(
        SIGNAL_LOSSES, update_events_and_occupancy, update_overstays, update_losses
    )
