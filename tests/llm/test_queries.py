"""Check the operators on the input tables against SQL, the standard library or held-out labels."""

import hashlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from quaywatch.llm import queries
from quaywatch.llm.__main__ import main
from quaywatch.llm.bpe import DEFAULT_RANKS_FILE
from tests.llm.test_bpe import load_encoders
from tests.llm.test_repeats import find_repeated_byte_positions
from tests.support import assert_same_rows


def column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "quality_ledger", "url_verdicts"]
)
def test_query_matches_sql_definition(spark, medium, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{medium}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.load_sql_definition(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, medium)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_token_digests_match_reference_library(spark, medium):
    _, reference_encoder = load_encoders(DEFAULT_RANKS_FILE)
    texts = column_by_id(medium, "documents", "text")
    token_ids = {
        doc_id: np.array(reference_encoder.encode_ordinary(text), "<u4")
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(token_ids[doc_id]),
            sha256(text.encode()),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, medium), expected)


def test_repeat_removal_matches_brute_force(spark, small):
    texts = column_by_id(small, "documents", "text")
    expected = []
    for (doc_id, text), removed in zip(
        texts.items(), find_repeated_byte_positions(texts.values(), 200)
    ):
        kept_bytes = bytes(
            byte for pos, byte in enumerate(text.encode()) if pos not in removed
        )
        span_count = sum(pos - 1 not in removed for pos in removed)
        expected.append(
            (doc_id, len(text.encode()), len(removed), span_count, sha256(kept_bytes))
        )
    assert_same_rows(queries.repeat_removal(spark, small), expected)


def test_warc_round_trip_preserves_page_digests(spark, small):
    pages = column_by_id(small, "pages", "html").items()
    expected = [
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        for page_id, html in pages
    ]
    assert_same_rows(
        queries.warc_round_trip(spark, small).drop("record_type", "refers_to"), expected
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large):
    labels = column_by_id(large, "labels", "toxic")
    rows = [
        row
        for row in queries.toxicity_scores(spark, large).collect()
        if row.held_out and row.doc_id in labels
    ]
    predicted = {row.doc_id for row in rows if row.predicted}
    toxic = {row.doc_id for row in rows if labels[row.doc_id]}
    assert len(predicted & toxic) >= 0.9 * max(len(predicted), len(toxic))


def test_quality_policy_agrees_with_labels(spark, large):
    labels = column_by_id(large, "labels", "quality")
    rows = [
        row
        for row in queries.quality_ledger(spark, large).collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept for row in rows if labels[row.doc_id]]) >= 0.99
    assert np.mean([row.kept for row in rows if not labels[row.doc_id]]) <= 0.1


def test_licence_is_detected_exactly_when_document_has_notice(spark, medium):
    texts = column_by_id(medium, "documents", "text")
    detected = {
        row.doc_id: row.licence is not None
        for row in queries.licence_findings(spark, medium).collect()
    }
    assert detected == {
        doc_id: "License" in text or "All rights reserved" in text
        for doc_id, text in texts.items()
    }


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large):
    vectors = column_by_id(large, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = set()
    for query_id in ids[ids % 20 == 0]:
        ranked_ids = ids[np.argsort(-matrix @ vectors[query_id])]
        expected |= {
            (query_id, neighbour_id)
            for neighbour_id in ranked_ids[ranked_ids != query_id][:20]
        }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, large).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_cli_writes_source_mixture_covering_all_documents(spark, small, tmp_path):
    main(["source_mixture", small, str(tmp_path / "plan")])
    planned_ids = pq.read_table(tmp_path / "plan")["doc_id"].to_pylist()
    assert set(planned_ids) == set(column_by_id(small, "documents", "source"))
