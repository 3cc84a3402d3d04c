from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywatch.llm.jaccard import jaccard_components
from quaywatch.llm.shingles import Bundle, probe_posting_lists
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, add_conflicting_columns, words

THRESHOLDS = st.fractions(Fraction(1, 10), 1, max_denominator=10)
SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=6)


def compare_all_pairs(texts, width, threshold):
    """Return (doc ID, shingle count, component ID, link count) rows from a brute-force Jaccard comparison."""
    tokenized_docs = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(doc[start : start + width])
            for start in range(max(len(doc) - width + 1, bool(doc)))
        }
        for doc in tokenized_docs
    ]
    components, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and (overlap := len(a & b)) >= Fraction(str(threshold)) * (
            len(a) + len(b) - overlap
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return list(zip(range(len(texts)), map(len, shingle_sets), components, link_counts))


@pytest.fixture(scope="module")
def texts():
    rng = Random(4)

    def mutate(tokens, num_edits):
        tokens = list(tokens)
        for _ in range(num_edits):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randint(0, 2)] = words(
                rng, rng.randint(0, 2)
            )
        return tokens

    frequent_text = words(rng, 90)
    long_text = words(rng, 30_000)
    boilerplate = words(rng, 40)
    edit_chain = [words(rng, 100)]
    for _ in range(25):
        edit_chain.append(mutate(edit_chain[-1], 1))
    numeric_tokens = [str(number) for number in range(14)]
    generated_docs = [
        *edit_chain,
        *[frequent_text] * 10,
        *(mutate(frequent_text, rng.randint(1, 4)) for _ in range(80)),
        *(
            mutate(base, num_edits)
            for base in (words(rng, size) for size in range(10, 90, 4))
            for num_edits in (0, 1, 2)
        ),
        *(boilerplate + words(rng, rng.randint(0, 12)) for _ in range(30)),
        *(numeric_tokens[:size] for size in (10, 11, 12, 14)),
        long_text,
        mutate(long_text, 200),
    ]
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords ",
        "école",
        "ÉCOLE",
        "a a a a a a",
        "a a a a a",
        *map(" ".join, generated_docs),
    ]
    return rng.sample(corpus, len(corpus))


@settings(deadline=None)
@given(SETS, SETS, THRESHOLDS)
def test_bundle_links_and_sets_are_exact_for_any_pivot(left, right, threshold):
    def build_bundle(sets):
        pivot, *members = (np.array(sorted(shingles)) for shingles in sets)
        return Bundle.around(
            pivot, members, np.arange(len(members)), np.ones(len(members))
        )

    expected = [
        [len(a & b) >= threshold * len(a | b) for b in right[1:]] for a in left[1:]
    ]
    assert build_bundle(left).links(build_bundle(right), threshold).tolist() == expected
    assert list(map(set, build_bundle(left).sets())) == left[1:]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(6, 14), st.integers(0, 5)), max_size=30
    ),
    THRESHOLDS,
)
def test_block_skipping_keeps_all_pairs_passing_positional_filter(postings, threshold):
    postings, expected = sorted(postings), []
    for (i, (token_a, size_a, position_a)), (
        j,
        (token_b, size_b, position_b),
    ) in combinations(enumerate(postings), 2):
        max_overlap = min(size_a - position_a, size_b - position_b)
        if token_a == token_b and max_overlap >= threshold * (
            size_a + size_b - max_overlap
        ):
            expected.append((j, i))
    candidate_batches = probe_posting_lists(
        *np.array(postings, np.int64).reshape(-1, 3).T, threshold
    )
    assert sorted(
        pair for columns in candidate_batches for pair in zip(*columns)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"), [(3, 0.9, False), (5, 0.8, True)]
)
def test_similarity_join_matches_brute_force_with_small_bundles_and_tiles(
    spark, texts, width, threshold, count_links
):
    docs_df = documents(spark, texts, (None, "two words"), (7, texts[7]), (8, None))
    conflicting_df = add_conflicting_columns(docs_df, "size unit component_id digest")
    result_df = jaccard_components(
        conflicting_df, width, threshold, count_links, bundle_sets=8, tile_entries=12
    )
    expected = [
        row[: 3 + count_links] for row in compare_all_pairs(texts, width, threshold)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)
