from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywatch.llm.arrays import flatten_bytes
from quaywatch.llm.repeats import remove_repeats, find_repeat_groups
from quaywatch.llm.suffix_array import maximal_repeats
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

WINDOW = 40


def find_repeated_byte_positions(texts, window):
    """Return, for each text, the byte positions covered by a window that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [text[start : start + window] for start in range(len(text) - window + 1)]
        for text in encoded
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    return [
        {
            pos
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(start, start + window)
        }
        for ngrams in windows
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(3)
    passage = generate_text(rng, 6)
    long_text = generate_text(rng, 3000)
    digits = "".join(map(str, range(100, 140)))
    return [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, 2)
            + passage[rng.randrange(30) : -rng.randint(1, 30)]
            + generate_text(rng, 2)
            for _ in range(30)
        ),
        *(generate_text(rng, 1) + passage + generate_text(rng, 1) for _ in range(20)),
        *[generate_text(rng, 3)] * 5,
        *("".join(rng.choices(["ab", "aab", "a" * 9], k=60)) for _ in range(6)),
        *(
            f"{marker}{digits[:WINDOW]}{marker}{digits[60 : 59 + WINDOW]}{marker}"
            for marker in "<>"
        ),
        long_text + long_text[70_000:70_300],
        "x" * WINDOW,
        "y" * (WINDOW + 1),
        "z" * 3000,
        passage[:25],
        passage[25:50],
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("a\x00b", max_size=12).map(str.encode), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_maximal_repeats_match_brute_force(strings, min_length):
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    occurrences_by_substring = defaultdict(list)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                left = string[start - 1 : start] or index
                right = string[end : end + 1] or index
                occurrences_by_substring[string[start:end]].append(
                    (offsets[index] + start, left, right)
                )
    expected = []
    for substring, occurrences in occurrences_by_substring.items():
        positions, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(positions)))
    actual = [
        (length, sorted(positions))
        for length, positions in maximal_repeats(data, offsets, min_length)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(("window", "max_variants"), [(200, 4096), (WINDOW, 3)])
def test_remove_repeats_matches_brute_force(spark, texts, window, max_variants):
    docs = documents(
        spark, texts, (None, texts[-5]), (len(texts) - 6, texts[-6]), (10, "")
    )
    docs_with_conflicts = add_conflicting_columns(
        docs, "spans kept n_bytes start anchor document row place"
    )
    rows = (
        remove_repeats(docs_with_conflicts, window, max_variants=max_variants)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed in zip(
        rows, texts, find_repeated_byte_positions(texts, window), strict=True
    ):
        content = (text or "").encode()
        assert (row.n_bytes, row.n_removed, row.document) == (
            len(content),
            len(removed),
            "clash",
        )
        assert row.kept == bytes(
            byte for pos, byte in enumerate(content) if pos not in removed
        )
        assert [span.start for span in row.spans] == sorted(
            pos for pos in removed if pos - 1 not in removed
        )


def test_repeat_groups_list_all_occurrences_and_cover_removed_bytes(spark, texts):
    encoded = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    covered = [set() for _ in texts]
    for row in find_repeat_groups(
        documents(spark, texts), WINDOW, max_variants=12
    ).collect():
        groups[row[:4]].append((row.doc_id, row.start))
        covered[row.doc_id].update(range(row.start, row.start + row.length))
    assert covered == find_repeated_byte_positions(texts, WINDOW)
    for (doc_id, start, length, count), occurrences in groups.items():
        substring = encoded[doc_id][start : start + length]
        expected = []
        for index, text in enumerate(encoded):
            pos = -1
            while (pos := text.find(substring, pos + 1)) >= 0:
                expected.append((index, pos))
        assert (sorted(occurrences), count) == (expected, len(expected))
    assert (
        max(length for doc_id, _, length, _ in groups if doc_id == len(texts) - 6)
        >= 300
    )


def test_whole_characters_option_does_not_split_multibyte_characters(spark):
    docs = documents(spark, ["a0123456789é", "b0123456789è"])
    assert sorted(
        row.kept for row in remove_repeats(docs, 10, whole_characters=True).collect()
    ) == [b"a", b"b"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
