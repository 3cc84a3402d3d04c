"""Corpus table readers and preprocessing helpers shared by most operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A broadcast table takes several times its measured size in memory, on every executor.
BROADCAST_BYTES = 16 * 1024**2
BROADCAST_IDS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def text_as_utf8(text_col: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string and invalid sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def text_bytes(text_col: str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``order_col`` for each key.

    The duplicate check shuffles only the key column, which keeps the common case of unique keys cheap.
    """
    non_null_df = df.filter(col(key_col).isNotNull())
    if (
        not non_null_df.groupBy(key_col)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .count()
    ):
        return non_null_df
    tiebreakers = [col(name) for name in df.columns if name not in (key_col, order_col)]
    row_num = row_number().over(
        Window.partitionBy(key_col).orderBy(
            col(order_col).desc_nulls_last(), *tiebreakers
        )
    )
    return (
        non_null_df.select(struct("*").alias("row"), row_num.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def join_texts(df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized DataFrame by ``doc_id``.

    If there are few enough ids to broadcast, a semi join filters the texts first; otherwise all are shuffled.
    """
    texts_df = docs_df.select("doc_id", "text")
    if df.count() <= BROADCAST_IDS:
        texts_df = texts_df.join(broadcast(df.select("doc_id")), "doc_id", "left_semi")
    return texts_df.join(df.hint("shuffle_hash"), "doc_id")


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by the hash of ``key_col``. Inputs within the limit are returned in full."""
    hash_bucket = pmod(xxhash64(key_col), lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows + 64)
        .orderBy(hash_bucket, key_col)
        .limit(max_rows)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
