"""Run the Structured Streaming jobs that maintain warehouse tables.

These jobs do not use watermarks: pings can arrive weeks late and must still be processed, and a
single clock set to 2045 would advance the watermark past all valid data. Long-lived state is stored
in tables instead. Spark replays an incomplete micro-batch after a restart, so each table records its
last committed batch to guarantee exactly-once updates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quaywatch.sources.inputs import stream_table
from quaywatch.sources.schemas import PINGS, TableSpec
from quaywatch.sources.tables import Batch
from quaywatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates the ``result`` table.

    ``prepare`` transforms the streaming DataFrame, and ``update`` writes each micro-batch.
    """

    result: TableSpec
    prepare: Callable[[DataFrame], DataFrame]
    update: Callable[[Warehouse, DataFrame, Batch], None]
    source: TableSpec = PINGS
    output_mode: str = "append"

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        checkpoint: str | None = None,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop if it is omitted.

        ``stream_df`` may come from any streaming source that has the columns of ``source``.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so scope them by the query ID, which also changes.
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.update(warehouse, batch_df, Batch(f"stream {query_id}", batch_id))

        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", checkpoint or warehouse.checkpoint_of(self.result)
            )
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )

    def replay(
        self, spark: SparkSession, data_dir: str, with_partitions: bool = False
    ) -> DataFrame:
        """Stream an input table into a temporary warehouse and return the final result table."""
        warehouse = Warehouse.scratch(spark)
        self.start(
            stream_table(spark, data_dir, self.source), warehouse
        ).awaitTermination()
        return warehouse.table(self.result).read(with_partitions)
