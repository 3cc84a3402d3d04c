"""Synthetic text generators and small DataFrame builders for tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "ne", "sur", "tä", "vo", "rin", "ed", "ul", "pré", "za")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "\x00\x1f\x85 a\xa0b",
    "日本語。🙂 ÉCOLE ǅ İ",
    "...\n\n!",
)


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    *extra_rows: tuple[int | None, str | None],
) -> DataFrame:
    """Create a three-partition DataFrame of ``texts`` with IDs from 0, plus ``extra_rows`` with explicit IDs."""
    return table(
        spark, "doc_id BIGINT, text STRING", [*enumerate(texts), *extra_rows]
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a column with the literal 'clash' for each whitespace-separated name in ``column_names``."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})
