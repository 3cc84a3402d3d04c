"""Evaluate document quality rules and record failures in a bitmask.

Texts are scanned once: :func:`with_quality_metrics` computes their metrics and sets one bit per failed
rule. A policy is a mask over those bits, so applying another policy version or measuring a rule's
impact only takes bitwise operations on the stored results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from quaywatch.llm.arrays import distinct
from quaywatch.llm.batches import with_batch_column
from quaywatch.llm.corpus import text_as_utf8
from quaywatch.llm.words import Words, split_words

QUALITY_METRICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_lines": "lines with a word",
    "n_letter_words": "words with a letter",
    "n_shouted_words": "words with two capitals in a row and no small letter",
    "n_damaged_words": "words with a replacement or control character",
}
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the quality metrics. Stored bitmasks depend on ``bit``, so assign a new one when a rule changes."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(5, "few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule(6, "shouting", "100 * n_shouted_words > 50 * n_words"),
    Rule(7, "damaged_encoding", "100 * n_damaged_words > 5 * n_words"),
)


def build_rule_mask(*names: str, rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bits = {rule.name: rule.bit for rule in rules}
    return sum({1 << bits[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """A versioned filter that rejects documents failing any rule in ``mask``."""

    version: str
    mask: int

    def keeps(self) -> Column:
        """Return a predicate that is true for rows passing every rule in this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", build_rule_mask("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    BASE_POLICY.mask
    | build_rule_mask(
        "symbol_heavy", "odd_word_length", "few_letters", "shouting", "damaged_encoding"
    ),
)
STRICT_POLICY = Policy(
    "v2-strict", CURRENT_POLICY.mask | build_rule_mask("repeated_lines")
)
POLICIES = (BASE_POLICY, CURRENT_POLICY, STRICT_POLICY)


def with_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Add the :data:`QUALITY_METRICS` columns and ``failure_bits`` for each full text, without a shuffle.

    Null and empty texts get zero for every metric and fail ``too_short``. All rows are preserved, including
    duplicates and rows with a null id. Existing columns with these names are overwritten.
    """
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    metrics_schema = ", ".join(f"{name} BIGINT" for name in QUALITY_METRICS)
    with_metrics = with_batch_column(
        docs, "failure_bits", metrics_schema, _compute_metrics, text_as_utf8(text)
    )
    bitmask_expr = " | ".join(
        ["0L", *(f"if({rule.fails_when}, {1 << rule.bit}L, 0L)" for rule in rules)]
    )
    unpacked = with_metrics.withColumns(
        {name: col("failure_bits")[name] for name in QUALITY_METRICS}
    )
    return unpacked.withColumn("failure_bits", expr(bitmask_expr))


def apply_policy(
    quality_results: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add or overwrite ``kept``, ``policy`` (the version) and ``rejected_by`` (the names of the policy's failed rules)."""
    failed_rules = [
        when(
            col("failure_bits").bitwiseAND(policy.mask & 1 << rule.bit) != 0, rule.name
        )
        for rule in rules
    ]
    return quality_results.withColumns(
        {
            "kept": policy.keeps(),
            "policy": lit(policy.version),
            "rejected_by": array_compact(array(*failed_rules)),
        }
    )


def compute_rule_ablations(
    quality_results: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count, per policy and rule, the documents that fail the rule and those kept as is, without it and with it.

    The input is first aggregated to one row per distinct bitmask. Empty input returns no rows.
    """
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("bigint").alias("mask"),
            lit(1 << rule.bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for rule in rules
    ]
    conditions = {
        "failing": "failure_bits & bit != 0",
        "kept": "failure_bits & mask = 0",
        "kept_without_rule": "failure_bits & mask & ~bit = 0",
        "kept_with_rule": "failure_bits & (mask | bit) = 0",
    }
    return (
        quality_results.groupBy("failure_bits")
        .agg(count("*").alias("documents"))
        .select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy", "rule", expr("mask & bit != 0").alias("enforced"))
        .agg(
            *(
                expr(f"sum(if({condition}, documents, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    vocabulary = words.vocabulary
    n_lines, n_distinct_lines = _count_lines(texts)
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(pc.utf8_length(vocabulary)),
        "n_symbols": words.total(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_letter_words": words.total(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_shouted_words": words.total(
            pc.match_substring_regex(vocabulary, r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")
        ),
        "n_damaged_words": words.total(
            pc.match_substring_regex(vocabulary, r"[\p{Cc}\x{FFFD}]")
        ),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in QUALITY_METRICS], list(QUALITY_METRICS)
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    rows = lines.value_parent_indices().filter(has_word).to_numpy().astype(np.int64)
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_line_rows = distinct(rows << 32 | codes) >> 32
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count each text's words in repeated n-grams. N-gram ids are factorised by row, then word by word, so never collide."""
    rows = words.rows()
    starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
    ngram_ids = rows[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(ngram_ids << 32 | words.codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeated_positions = distinct(starts[:, None] + np.arange(REPEAT_WINDOW))
    return np.diff(repeated_positions.searchsorted(words.offsets))
