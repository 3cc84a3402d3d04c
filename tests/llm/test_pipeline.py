from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from quaywatch.llm.corpus import DOCUMENT_COLUMNS
from quaywatch.llm.mixing import BLOCK_SIZE
from quaywatch.llm.scratch import stored
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    add_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture(scope="module")
def texts():
    rng = Random(15)
    clean_texts = [generate_text(rng, 30) for _ in range(80)]
    passage = generate_text(rng, 10)
    return {
        **dict(enumerate(clean_texts)),
        80: generate_text(rng, 1000),
        100: clean_texts[0],
        101: clean_texts[1] + " One more.",
        102: f"{generate_text(rng, 12)} [{passage}] {generate_text(rng, 12)}",
        103: passage,
        104: generate_text(rng, 30).upper(),
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }


@pytest.fixture(scope="module")
def outputs(spark, texts):
    rows = [
        (doc_id, text, None, "web" if doc_id % 8 else None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = table(spark, SCHEMA, [*rows, rows[5], (None, *rows[6][1:])])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(
            stage(
                spark,
                add_conflicting_columns(docs_df, "kept n_words spans slot token_ids"),
                "unused",
            )
        )
        results[name] = docs_df.collect()
    return results


def test_intermediate_stages_return_document_columns(outputs):
    assert [tuple(rows[0].asDict()) for rows in outputs.values()][:-1] == [
        DOCUMENT_COLUMNS
    ] * 4


def test_filters_remove_only_low_quality_and_duplicate_content(outputs, texts):
    assert {row.doc_id for row in outputs["quality_rules"]} == {
        *range(81),
        100,
        101,
        102,
        103,
        None,
    }
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == [
        *range(81),
        102,
        103,
    ]
    expected = {
        **{doc_id: texts[doc_id] for doc_id in range(81)},
        102: texts[102].replace(texts[103], ""),
    }
    assert {row.doc_id: row.text for row in outputs["repeated_passages"]} == expected
    assert all(row.n_chars == len(row.text) for row in outputs["repeated_passages"])


def test_mixture_matches_temperature_scaled_shares_and_is_fully_encoded(outputs):
    def count_chars(rows):
        return [
            sum(row.n_chars for row in rows if row.source == source)
            for source in ("web", None)
        ]

    (web_size, other_size), (mixed_web_size, mixed_other_size) = count_chars(
        outputs["repeated_passages"]
    ), count_chars(outputs["source_mixture"])
    for source, size, mixed_size in (
        ("web", web_size, mixed_web_size),
        (None, other_size, mixed_other_size),
    ):
        target_size = (
            (web_size + other_size) * size**0.5 / (web_size**0.5 + other_size**0.5)
        )
        max_doc_size = max(
            row.n_chars for row in outputs["source_mixture"] if row.source == source
        )
        # The last document of each source is not truncated, so the total can exceed the target.
        assert (
            target_size - BLOCK_SIZE
            < mixed_size
            < target_size + 2 * BLOCK_SIZE + max_doc_size
        )
    assert Counter(row.doc_id for row in outputs["bpe_encoding"]) == Counter(
        row.doc_id for row in outputs["source_mixture"]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in outputs["bpe_encoding"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
