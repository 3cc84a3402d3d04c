"""Intermediate tables in the shared checkpoint directory, which truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quaywatch.session import new_scratch_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. It is retained until the shared directory expires."""
    return _write_and_read(df, new_scratch_folder(df.sparkSession))


class ScratchTables:
    """Context manager for temporary tables. Deletes their directories on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for location in self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new Parquet table and read it back."""
        location = new_scratch_folder(self._spark)
        table = _write_and_read(df, location)
        self._made.append(location)
        return table


def _write_and_read(df: DataFrame, location: str) -> DataFrame:
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(location, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, since the files are never reused once the table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
