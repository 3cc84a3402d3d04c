"""Long-running service that combines continuous ingestion with periodic warehouse and dashboard refreshes."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaywatch.functions.times import utc_now
from quaywatch.plans.delivery import create_scratch_warehouse
from quaywatch.plans.indicators import update_dashboard
from quaywatch.plans.publishing import DASHBOARD
from quaywatch.plans.refresh import refresh
from quaywatch.rules import REFRESH_INTERVAL
from quaywatch.sources.inputs import MESSAGES_AS_OF, stream_table
from quaywatch.sources.schemas import MESSAGES
from quaywatch.sources.warehouse import Warehouse
from quaywatch.streaming.ingest import feed_ingestion_job
from quaywatch.streaming.runner import StreamJob

log = logging.getLogger(__name__)


@dataclass
class Monitor:
    """Keeps a warehouse and its dashboard within about one ``cycle`` of the streaming DataFrame ``feed``.

    Name changes apply to open stays immediately, and to closed stays in the first cycle and then
    once per ``rename_every``.
    """

    warehouse: Warehouse
    feed: DataFrame
    ingestion: StreamJob
    clock: Callable[[], datetime] = utc_now
    cycle: timedelta = REFRESH_INTERVAL
    ingest_every: timedelta = timedelta(seconds=30)
    retry_after: timedelta = timedelta(seconds=10)
    max_failures_in_a_row: int = 10
    rename_every: timedelta = timedelta(days=1)
    _renamed_at: datetime | None = field(default=None, init=False)
    _stopping: threading.Event = field(default_factory=threading.Event, init=False)
    _query: StreamingQuery | None = field(default=None, init=False)

    def run(self) -> None:
        """Ingest continuously and refresh once per cycle until :meth:`stop` is called.

        The first refresh waits up to one cycle for ingestion to process the backlog.
        A failed stream is restarted from its checkpoint. Refreshes continue while it is down, so stay
        durations and alerts remain current; likewise, ingestion continues after a failed refresh.
        """
        is_first_refresh = True
        next_refresh = time.monotonic() + self.cycle.total_seconds()
        try:
            while not self._stopping.is_set():
                self._retrying(self._keep_ingesting)
                if (
                    is_first_refresh and self._query.lastProgress is not None
                ) or time.monotonic() >= next_refresh:
                    is_first_refresh, next_refresh = (
                        False,
                        time.monotonic() + self.cycle.total_seconds(),
                    )
                    self._retrying(self._refresh)
                self._stopping.wait(
                    min(
                        self.retry_after.total_seconds(),
                        max(next_refresh - time.monotonic(), 0),
                    )
                )
        finally:
            if self._query is not None:
                self._query.stop()

    def catch_up(self) -> None:
        """Ingest all currently available feed data, refresh once and return."""
        self._retrying(
            lambda: self.ingestion.start(self.feed, self.warehouse).awaitTermination()
        )
        self._retrying(self._refresh)

    def stop(self) -> None:
        """Signal :meth:`run` to return after its current step. Safe to call from any thread."""
        self._stopping.set()

    def _keep_ingesting(self) -> None:
        if self._query is not None:
            if self._query.isActive:
                return
            log.error("ingestion stopped and is restarted: %s", self._query.exception())
        self._query = self.ingestion.start(
            self.feed, self.warehouse, every=self.ingest_every
        )

    def _refresh(self) -> None:
        as_of, start_time = self.clock(), time.monotonic()
        apply_renames = (
            self._renamed_at is None or as_of - self._renamed_at >= self.rename_every
        )
        refresh(self.warehouse, as_of, renames=apply_renames)
        if apply_renames:
            self._renamed_at = as_of
        update_dashboard(self.warehouse, as_of)
        elapsed = timedelta(seconds=time.monotonic() - start_time)
        log.log(
            logging.WARNING if elapsed > self.cycle else logging.INFO,
            "published figures for %s in %s",
            as_of,
            elapsed,
        )

    def _retrying(self, step: Callable[[], object]) -> None:
        """Retry an idempotent step until it succeeds or reaches the attempt limit."""
        for attempt in range(1, self.max_failures_in_a_row + 1):
            try:
                step()
                return
            except Exception:
                log.exception(
                    "attempt %d of %d failed", attempt, self.max_failures_in_a_row
                )
                if attempt == self.max_failures_in_a_row or self._stopping.wait(
                    self.retry_after.total_seconds()
                ):
                    raise


def live_monitoring_service(
    spark: SparkSession, data_dir: str, as_of: datetime = MESSAGES_AS_OF
) -> DataFrame:
    """Run the monitor once over the available feed data in a scratch warehouse and return the dashboard."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    feed = stream_table(spark, data_dir, MESSAGES)
    Monitor(
        warehouse, feed, feed_ingestion_job(data_dir), clock=lambda: as_of
    ).catch_up()
    return warehouse.table(DASHBOARD).read()
