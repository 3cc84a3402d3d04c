"""Check that query results match their SQL definitions on real, edge-case and empty datasets."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaywatch.catalogue import QUERIES
from tests.support import SQL_DEFINITIONS, assert_same_rows, run_sql_definition

CONCURRENT_QUERIES = 6
RESULT_SHAPES = tomllib.loads(
    Path(__file__).with_name("result_shapes.toml").read_text()
)

# The Arrow type DuckDB returns for a sum of integers.
INTEGER_SUM_TYPE = pa.decimal128(38, 0)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Yield result futures for the selected tests. Queries run concurrently, as one alone leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["delivery"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {
        (name, dataset): pool.submit(run_query, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("delivery", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL_DEFINITIONS.keys()))
def test_query_matches_sql_definition(request, results, name, delivery):
    actual = results[name, delivery].result()
    expected = run_sql_definition(request.getfixturevalue(delivery), name)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == [
        pa.int64() if t == INTEGER_SUM_TYPE else t for t in expected.schema.types
    ]
    assert_same_rows(actual, expected)
    assert (
        actual.num_rows or delivery != "awkward"
    ), "the awkward tables should exercise every query"


@pytest.mark.parametrize("delivery", ["awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_DEFINITIONS.keys()))
def test_query_without_sql_definition_handles_edge_case_and_empty_tables(
    results, name, delivery
):
    assert bool(results[name, delivery].result().num_rows) == (delivery == "awkward")


@pytest.mark.parametrize("delivery", ["awkward"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_has_expected_schema_and_unique_key(results, name, delivery):
    actual = results[name, delivery].result()
    shape = RESULT_SHAPES[name]
    expected_schema = to_arrow_schema(StructType.fromDDL(shape["columns"]))
    assert (actual.schema.names, actual.schema.types) == (
        expected_schema.names,
        expected_schema.types,
    )
    assert actual.group_by(shape["key"]).aggregate([]).num_rows == actual.num_rows
