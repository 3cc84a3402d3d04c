"""Pipeline from raw documents to training token ids: filter, deduplicate (two passes), mix sources and encode.

Each stage takes a session, the previous stage's output and the data directory. All but the last return only
the ``documents`` columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quaywatch.llm import bpe, jaccard, mixing, quality, repeats
from quaywatch.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, text_as_utf8
from quaywatch.llm.scratch import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter each row independently by the current quality policy. Null and empty texts fail as too short."""
    metrics_df = quality.with_quality_metrics(docs.select(*DOCUMENT_COLUMNS))
    return metrics_df.filter(quality.CURRENT_POLICY.keeps()).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts without words are kept unclustered. Rows with a null id are dropped, and duplicate ids are kept once.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, and drop the documents left blank as a result.

    Other texts, including null and empty ones, are unchanged. Null ids are dropped, and duplicate ids are kept once.
    """
    cleaned_df = repeats.remove_repeats(
        docs.select(*DOCUMENT_COLUMNS), whole_characters=True
    )
    is_unchanged = col("n_removed") == 0
    remaining_text = col("kept").cast("string")
    updates = {"text": remaining_text, "n_chars": length(remaining_text)}
    return (
        cleaned_df.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .withColumns(
            {
                name: when(is_unchanged, col(name)).otherwise(value)
                for name, value in updates.items()
            }
        )
        .select(*DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same text volume, in schedule order, weighting each source by the square root of its size.

    Dominant sources are downsampled and small ones are upsampled. A null source is treated as its own source.
    Rows with a null id are dropped, and duplicate ids count once.
    """
    documents = docs.select(*DOCUMENT_COLUMNS)
    return mixing.apply_mixture_plan(documents, mixing.plan_mixture(documents))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip check. A null text has no tokens."""
    encoded_df = bpe.round_trip(docs.select(*DOCUMENT_COLUMNS), bpe.Vocabulary.load())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_as_utf8().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixture", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
