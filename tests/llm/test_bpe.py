import base64
import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quaywatch.llm.bpe import (
    DEFAULT_RANKS_FILE,
    MAX_MATRIX_WIDTH,
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)


def load_encoders(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Vocabulary.load(path), tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=[DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return load_encoders(request.param)


def assert_same_ids(encoders, texts):
    vocabulary, reference_encoder = encoders
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        reference_encoder.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=60, derandomize=True)
@given(st.lists(st.text("aab 's\n\t\x1c\x85é1.🙂") | st.text(), max_size=5))
def test_token_ids_match_tiktoken(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_match_tiktoken_around_max_matrix_width(encoders):
    rng = Random(1)
    lengths = (MAX_MATRIX_WIDTH - 1, MAX_MATRIX_WIDTH, MAX_MATRIX_WIDTH + 1, 20_001)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=", " ", "abeth", "語é")
        for length in lengths
    ]
    assert_same_ids(encoders, [*texts, "<|endoftext|>"])


def test_merges_leftmost_pair_on_rank_tie():
    vocabulary = Vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"aa": 256}
    )
    assert vocabulary.encode(pa.array(["aaa", "baaaaa"])).to_pylist() == [
        [256, 97],
        [98, 256, 256, 97],
    ]


def test_rejects_unknown_ids_and_incomplete_vocabularies(encoders):
    with pytest.raises(IndexError):
        encoders[0].decode(pa.array([[60_000]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark):
    vocabulary, reference_encoder = load_encoders(DEFAULT_RANKS_FILE)
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, generate_text(Random(2), 20_000)],
        (3, "one"),
        (None, "no id"),
    )
    conflicting_df = add_conflicting_columns(docs_df, "token_ids decoded other")
    rows = decode(encode(conflicting_df, vocabulary), vocabulary).toArrow().to_pylist()
    assert round_trip(conflicting_df, vocabulary).toArrow().to_pylist() == rows
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    for row in rows:
        assert row["token_ids"] == reference_encoder.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")
        assert row["other"] == "clash"
    assert encode(documents(spark, []), vocabulary).collect() == []
    assert (
        decode(table(spark, "token_ids ARRAY<INT>", [(None,)]), vocabulary)
        .first()
        .decoded
        == b""
    )
