"""Test helpers for building small tables, running the SQL definitions and comparing rows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quaywatch.definitions import load_sql_definitions
from quaywatch.sources.files import Folder
from quaywatch.sources.schemas import INPUT_TABLES
from quaywatch.sources.warehouse import STAGING, Warehouse

Rows = DataFrame | pa.Table | Iterable[Sequence]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "DECIMAL(9,6)": pa.decimal128(9, 6),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
SQL_DEFINITIONS = load_sql_definitions()


class Outage(Exception):
    """A simulated failure injected by a test."""


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_input_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet files. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(spec.schema, tables.get(spec.name, ())),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def append_to_staging(warehouse: Warehouse, pings: Iterable[Sequence]) -> None:
    """Append pings to staging, as ingestion would."""
    warehouse.staging.append(
        create_df(warehouse.spark, STAGING.schema, [(*row, False) for row in pings])
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the input tables in ``data_dir``."""
    return run_sql(data_dir, SQL_DEFINITIONS[name])


def to_sorted_rows(rows: Rows) -> list[tuple]:
    """Return the rows as tuples, sorted so that small floating-point errors do not affect the order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def create_skew_join_session(spark: SparkSession) -> SparkSession:
    """Create a session with automatic broadcast joins disabled and the AQE skew threshold lowered to 10 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, omitting the initial plan that AQE replaced."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[0]


@contextmanager
def inject_publish_failure(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` more commits to the table, then fail later commits once their data files are written."""
    original_create_text = Folder.create_text
    allowed_commits = iter(range(after))

    def create_or_fail(folder: Folder, name: str, text: str) -> bool:
        if (
            folder.location.endswith(f"/{table_name}/versions")
            and next(allowed_commits, None) is None
        ):
            raise Outage(table_name)
        return original_create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_or_fail):
        yield


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return non_float_key, tuple(
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
