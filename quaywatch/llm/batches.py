"""Helpers for running NumPy code on size-limited Arrow batches, with Spark handling partitioning and shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.llm.arrays import find_run_bounds

# Intermediate arrays use about 20x the memory of a text batch, so Spark's default batch size is too large.
BATCH_BYTES = 4 * 1024**2
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array | list]


def with_batch_column(
    rows: DataFrame,
    name: str,
    data_type: str,
    compute: Callable[..., pa.Array],
    *inputs: Column,
) -> DataFrame:
    """Add or replace the column ``name`` by applying ``compute`` to Arrow batches of the input columns."""
    _limit_batch_bytes(rows.sparkSession)
    # Marked non-deterministic so the optimizer does not duplicate the UDF call wherever its result is used.
    batch_udf = arrow_udf(
        lambda *arrays: compute(*arrays), data_type
    ).asNondeterministic()
    return rows.withColumn(name, batch_udf(*inputs))


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's non-empty batches. It must yield columns in ``schema`` order."""
    _limit_batch_bytes(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``transform`` to one batch at a time."""
    return map_partitions(
        rows,
        lambda batches: (out for batch in batches for out in transform(batch)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and call ``transform`` with batches of complete groups and their offsets.

    Each call handles many small groups. The caller must split large groups beforehand to bound their size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            group_offsets = find_run_bounds(*(batch[key].to_numpy() for key in keys))[
                :-1
            ]
            if len(group_offsets) > 1:
                yield from transform(batch.slice(0, group_offsets[-1]), group_offsets)
            pending = [batch.slice(group_offsets[-1])]
        for batch in pending:
            yield from transform(batch, np.array([0, batch.num_rows]))

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def rows_to_columns(rows: Sequence[tuple]) -> Columns:
    """Transpose a non-empty sequence of rows into columns."""
    return [list(column) for column in zip(*rows)]


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
