"""Readers for a receiver's raw feed recordings: text files with one JSON message per line.

The receiver rotates files about once a minute and names each one after its close time in Unix
seconds: ``1774670700.jsonl`` or ``1774670700.jsonl.gz``. An in-progress file must end in ``.part``
or ``.tmp``, or begin with a dot or an underscore. Any other name is an error, since its messages
could not be numbered. The file name and line number give each message a deterministic sequence
number, so a backfill can identify messages that the stream has already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quaywatch.operators.joins import skew_join
from quaywatch.sources.files import Folder
from quaywatch.sources.inputs import create_file_stream_reader, read_table
from quaywatch.sources.schemas import MESSAGES

MAX_LINES_PER_RECORDING = 10**9

_FINISHED_FILE_FILTER = r"NOT _metadata.file_name RLIKE '[.](part|tmp)$'"
_CLOSED_AT_SQL = (
    "if(_metadata.file_name RLIKE '^[0-9]{10}[.]jsonl([.]gz)?$', bigint(left(_metadata.file_name, 10)),"
    " raise_error('a recording must be named <ten-digit Unix time>.jsonl: ' || _metadata.file_path)) AS closed_at"
)


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all recordings in ``folder`` into the message table schema.

    Files may be of any size. Lines are numbered within each file split, then offset by the line count
    of the preceding splits.
    """
    split_cols = ["file", "split_start"]
    lines = (
        spark.read.text(folder)
        .filter(_FINISHED_FILE_FILTER)
        .selectExpr(
            _CLOSED_AT_SQL,
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "value AS payload",
        )
    )
    split_offsets = (
        lines.groupBy(split_cols)
        .count()
        .selectExpr(
            *split_cols,
            "sum(count) OVER (PARTITION BY file ORDER BY split_start) - count AS earlier",
        )
    )
    numbered_lines = lines.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY file, split_start ORDER BY read_order) - 1 AS place",
    )
    return _lines_to_messages(
        skew_join(numbered_lines, split_offsets, split_cols, "inner").withColumn(
            "line", expr("earlier + place")
        )
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw messages from a data folder's message table and the recordings in its ``feed`` subfolder."""
    folder = Folder(spark, data_dir)
    if not folder.exists("feed"):
        return read_table(spark, data_dir, MESSAGES)
    feed_messages = read_recordings(spark, folder.path("feed"))
    has_table = folder.exists(MESSAGES.name) or folder.exists(
        f"{MESSAGES.name}.parquet"
    )
    return (
        feed_messages.union(read_table(spark, data_dir, MESSAGES))
        if has_table
        else feed_messages
    )


def stream_recordings(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from recordings as they arrive in ``folder``.

    A stream cannot number lines across file splits, so it reads each recording whole. This suits a
    receiver's small files; use :func:`read_recordings` for large archived files.
    """
    recordings = (
        create_file_stream_reader(spark, max_files)
        .text(folder, wholetext=True)
        .filter(_FINISHED_FILE_FILTER)
    )
    return _lines_to_messages(
        recordings.selectExpr(
            _CLOSED_AT_SQL, r"posexplode(split(value, '\r\n?|\n')) AS (line, payload)"
        )
    )


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    """Convert non-empty numbered lines to message rows.

    The ``closed_at`` filter forces file name validation even if a query uses neither ``msg_seq`` nor ``received_at``.
    """
    return lines.filter("closed_at >= 0 AND payload != ''").selectExpr(
        f"closed_at * {MAX_LINES_PER_RECORDING}"
        f" + if(line < {MAX_LINES_PER_RECORDING}, line, raise_error('a recording has too many lines')) AS msg_seq",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * closed_at AS received_at",
        "payload",
    )
