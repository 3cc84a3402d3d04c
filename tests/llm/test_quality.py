from random import Random

import pytest

from quaywatch.llm.quality import (
    BASE_POLICY,
    QUALITY_METRICS,
    STRICT_POLICY,
    Rule,
    compute_rule_ablations,
    apply_policy,
    with_quality_metrics,
)
from tests.llm.made_up import documents, generate_text, add_conflicting_columns

CLEAN_TEXT = generate_text(Random(5), 12)
EXPECTED_FAILURES = {
    CLEAN_TEXT: [],
    " ".join(f"word{number}" for number in range(50)): [],
    " ".join(f"word{number}" for number in range(49)): ["too_short"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}": ["repeated_phrases"],
    CLEAN_TEXT.replace(".", "##"): ["symbol_heavy"],
    f"{CLEAN_TEXT}\nHome\nHome\nHome": ["repeated_lines"],
    CLEAN_TEXT.replace(" ", "overlongending "): ["odd_word_length"],
    " ".join(map(str, range(1000, 1100))): ["few_letters"],
    CLEAN_TEXT.upper(): ["shouting"],
    CLEAN_TEXT.upper().replace(".", "##"): ["symbol_heavy", "shouting"],
    # Simulate text decoded with the wrong character encoding.
    CLEAN_TEXT.replace("ä", "\ufffd"): ["damaged_encoding"],
}


def test_edge_case_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0, 0, 0, 0, 0),
        " \n \n\x0b\x0c": (0, 0, 0, 0, 0, 0, 0, 0, 0),
        "é🙂\xa0x <|> \x00": (3, 8, 3, 0, 0, 1, 1, 0, 1),
        "a a a a": (4, 4, 0, 0, 4, 1, 4, 0, 0),
        "a a a": (3, 3, 0, 0, 0, 1, 3, 0, 0),
        "a b\nc OK a b c A b c": (10, 11, 0, 0, 6, 2, 10, 1, 0),
        "x\n\nx\nx \ny\r\ny\nx": (6, 6, 0, 2, 0, 6, 6, 0, 0),
        "ab " * 500_000 + "end": (500_001, 1_000_003, 0, 0, 500_000, 1, 500_001, 0, 0),
    }
    docs_df = add_conflicting_columns(
        documents(spark, expected, (5, "a a a"), (None, "")),
        "n_words failure_bits kept other",
    )
    rows = apply_policy(with_quality_metrics(docs_df)).collect()
    assert len(rows) == len(expected) + 2
    assert {
        row.text: tuple(row[name] for name in QUALITY_METRICS) for row in rows
    } == expected
    assert {(row.kept, row.other) for row in rows} == {(False, "clash")}


def test_policies_and_ablations_require_only_persisted_failure_bits(spark, tmp_path):
    with_quality_metrics(documents(spark, EXPECTED_FAILURES)).select(
        "doc_id", "failure_bits"
    ).write.parquet(str(tmp_path / "ledger"))
    failures_df = spark.read.parquet(str(tmp_path / "ledger")).orderBy("doc_id")
    assert [
        row.rejected_by for row in apply_policy(failures_df, STRICT_POLICY).collect()
    ] == list(EXPECTED_FAILURES.values())
    assert [
        row.doc_id
        for row in apply_policy(failures_df, BASE_POLICY).collect()
        if not row.kept
    ] == [2, 3]
    ablation_stats = {
        row[:2]: row[2:] for row in compute_rule_ablations(failures_df).collect()
    }
    assert ablation_stats["v2", "shouting"] == (True, 2, 3, 4, 3)
    assert ablation_stats["v2", "repeated_lines"] == (False, 1, 3, 3, 2)
    assert ablation_stats["v1", "symbol_heavy"] == (False, 2, 9, 9, 7)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_rule_ablations(with_quality_metrics(documents(spark, []))).collect()
        == []
    )


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit"):
        with_quality_metrics(
            documents(spark, []), [Rule(1, "one", "true"), Rule(1, "other", "false")]
        )
