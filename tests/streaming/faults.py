"""Fault injection for streaming tests."""

from dataclasses import replace

from quaywatch.streaming.runner import StreamJob
from tests.support import Outage


def inject_failure_after_batch(job: StreamJob, batch_id: int) -> StreamJob:
    """Wrap the job to fail once after writing the given batch but before Spark commits it, forcing a replay."""
    pending_failures = [Outage()]

    def update(warehouse, batch_df, batch):
        job.update(warehouse, batch_df, batch)
        if batch.number == batch_id and pending_failures:
            raise pending_failures.pop()

    return replace(job, update=update)
