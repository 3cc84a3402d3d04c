"""Queries that run each corpus operator with its production parameters on a full table in a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from quaywatch.llm import bpe, neighbours, quality, toxicity, warc
from quaywatch.llm.corpus import read_corpus_table
from quaywatch.llm.jaccard import jaccard_components
from quaywatch.llm.licences import scan_licences
from quaywatch.llm.mixing import plan_mixture
from quaywatch.llm.repeats import remove_repeats
from quaywatch.llm.urls import apply_url_rules, build_rule_table
from quaywatch.session import new_scratch_folder

__all__ = [
    "bpe_round_trip",
    "licence_findings",
    "near_duplicate_components",
    "nearest_neighbours",
    "quality_ledger",
    "repeat_removal",
    "source_mixture",
    "toxicity_scores",
    "url_verdicts",
    "warc_round_trip",
]

NEIGHBOURS = 20
QUERY_ID_STEP = 20

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        _read_texts(spark, data_dir), bpe.Vocabulary.load(ranks_file), packed=True
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences. Training omits the ``held_out`` third of labels."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = _read_texts(spark, data_dir)
    model = toxicity.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "offending"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to shared scratch storage, fetch each URL via the index and return record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = new_scratch_folder(spark)
    warc.write_archive(pages, archive_dir)
    return warc.fetch_urls(pages, archive_dir).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, NEIGHBOURS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.9."""
    return jaccard_components(_read_texts(spark, data_dir), width=3, threshold=0.9)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document counts and a digest of the remaining bytes."""
    return remove_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all passages that match a licence."""
    return scan_licences(_read_texts(spark, data_dir)).select(
        "doc_id", "licence", "category", "dice", "matches"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and current policies."""
    evaluated = quality.apply_policy(
        quality.with_quality_metrics(_read_texts(spark, data_dir))
    )
    base_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    extra_metrics = [
        name for name in quality.QUALITY_METRICS if name not in base_metrics
    ]
    base_failed = ~quality.BASE_POLICY.keeps()
    return evaluated.select(
        "doc_id",
        *base_metrics,
        base_failed.alias("base_failed"),
        "kept",
        *extra_metrics,
        "failure_bits",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, build_rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions in a corpus-sized mixture, weighting sources by the square root of their size."""
    return plan_mixture(read_corpus_table(spark, data_dir, "documents"))


def load_sql_definition(name: str) -> str:
    """Load the DuckDB reference SQL for query ``name``, used to cross-check results on small datasets."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
