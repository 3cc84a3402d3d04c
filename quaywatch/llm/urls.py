"""Allow and block rules for URLs, matched by an equi-join on hash prefixes.

Each URL is expanded into the (host suffix, path prefix) lookup keys that a rule could match. The join key is
the first four bytes of their SHA-256, the full digest confirms each match, and the most specific rule takes
precedence. This avoids a cross join of URLs and rules, so the rule list can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from quaywatch.llm.corpus import BROADCAST_BYTES
from quaywatch.operators.joins import skew_join, broadcast_if_small

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Convert a short list of (``verdict``, ``host``, ``path``) tuples to a DataFrame for :func:`apply_url_rules`."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(
            entries.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url_col: str = "url",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if the URL's path starts
    with the rule's path. The longest rule takes precedence; ties go to the longer host, then to block over
    allow. Rules without a host are ignored, and a rule without a path matches every path.

    The host follows the first ``://`` and is lower-cased (ASCII only). A URL that is null or has no ``://``
    has an empty host and path. If no rule matches, ``rule`` is null and the verdict is ``default``. All rows
    are preserved, including duplicates, and existing columns with the four output names are overwritten.
    """
    normalised_rules = rules.filter("host != ''").select(
        "verdict",
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    host_depths, path_lengths, verdicts_valid = normalised_rules.select(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        bool_and(coalesce(col("verdict").isin(*VERDICTS), lit(False))),
    ).first()
    if verdicts_valid is False or default not in VERDICTS:
        raise ValueError("a verdict must be 'allow' or 'block'")

    url = coalesce(col(url_col).cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    precedence = expr(
        "struct(length(host || path) AS length, length(host) AS host_length, verdict, host || path AS rule)"
    )
    hashed_rules = normalised_rules.select(
        precedence.alias("decision"), *_hash_lookup_key("host", "path", prefix_bytes)
    )
    decisions = (
        _expand_lookup_keys(
            parsed_pages.select("host", "path").distinct(), host_depths, path_lengths
        )
        .select("host", "path", *_hash_lookup_key("suffix", "prefix", prefix_bytes))
        .join(
            broadcast_if_small(
                hashed_rules.withColumnRenamed("digest", "listed"), BROADCAST_BYTES
            ),
            "short_hash",
        )
        .groupBy("host", "path")
        .agg(expr("max(decision) FILTER (WHERE digest = listed) AS decision"))
    )
    keyed_pages = parsed_pages.drop("rule", "verdict").select(
        "host", "path", struct("*").alias("page")
    )
    return skew_join(keyed_pages, decisions, ["host", "path"]).select(
        "page.*",
        "decision.rule",
        coalesce("decision.verdict", lit(default)).alias("verdict"),
    )


def _expand_lookup_keys(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode URLs into (host ``suffix``, path ``prefix``) pairs for the label counts and path lengths rules use."""
    label_count = size(split("host", r"\."))
    depth = explode(
        F.filter(
            lit(sorted(host_depths)).cast("array<int>"), lambda n: n <= label_count
        )
    )
    length = explode(
        F.filter(
            lit(sorted(path_lengths)).cast("array<int>"),
            lambda n: n <= F.length("path"),
        )
    )
    return (
        urls.withColumn("depth", depth)
        .withColumn("length", length)
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -depth) AS suffix",
            "left(path, length) AS prefix",
        )
    )


def _hash_lookup_key(
    host_col: str, path_col: str, prefix_bytes: int
) -> tuple[Column, Column]:
    digest = unhex(sha2(concat_ws("?", host_col, path_col), 256))
    return substring(digest, 1, prefix_bytes).alias("short_hash"), digest.alias(
        "digest"
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
