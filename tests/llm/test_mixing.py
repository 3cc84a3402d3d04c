import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from quaywatch.llm.mixing import (
    MAX_PERIOD,
    apply_mixture_plan,
    plan_mixture,
    build_schedule,
    build_weight_table,
)
from tests.llm.made_up import table, add_conflicting_columns
from tests.support import get_final_plan

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


@pytest.mark.parametrize("parts", [[1], [30, *[1] * 12], [7, 11, 13, 2, 97, 1]])
def test_schedule_keeps_each_source_within_one_block_of_target_share(spark, parts):
    weights = {f"source {i}": weight for i, weight in enumerate(parts)}
    schedule = (
        build_schedule(build_weight_table(spark, weights)).orderBy("beat").collect()
    )
    block_counts = Counter()
    assert [row.beat for row in schedule] == list(range(sum(parts)))
    for row in schedule:
        assert row.turn == block_counts[row.source]
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - Fraction(weight * (row.beat + 1), sum(parts)))
            < 1
            for source, weight in weights.items()
        )


def test_downsamples_dominant_source_and_upsamples_small_sources(spark):
    sources = ["web"] * 150 + ["books"] * 20 + [None] * 25 + ["unlisted"] * 5
    docs_df = table(
        spark,
        SCHEMA,
        [(doc_id, "x" * 10, source) for doc_id, source in enumerate(sources)],
    )
    plan_df = plan_mixture(
        docs_df,
        build_weight_table(spark, {"web": 5, "books": 3, None: 2}),
        block_size=10,
    )
    assert not any(
        operator in get_final_plan(plan_df)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )
    scheduled_rows = sorted(
        (row for row in plan_df.collect() if row.slot is not None),
        key=lambda row: row.slot,
    )
    assert [row.slot for row in scheduled_rows] == list(range(200))
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)
    assert Counter((row.source, row.epoch) for row in plan_df.collect()) == {
        ("web", 0): 100,
        ("web", None): 50,
        **{("books", epoch): 20 for epoch in range(3)},
        (None, 0): 25,
        (None, 1): 15,
        ("unlisted", None): 5,
    }
    mixed_rows = apply_mixture_plan(
        add_conflicting_columns(docs_df, "slot offset"), plan_df
    ).collect()
    assert [(row.doc_id, row.slot) for row in mixed_rows] == [
        (row.doc_id, "clash") for row in scheduled_rows
    ]


def test_upsamples_small_source_to_target_share(spark):
    docs_df = table(
        spark,
        SCHEMA,
        [
            (doc_id, "x" * 10, "web" if doc_id % 100 else "books")
            for doc_id in range(1000)
        ],
    )
    scheduled_rows = (
        plan_mixture(docs_df, block_size=10)
        .filter("slot IS NOT NULL")
        .orderBy("slot")
        .collect()
    )
    assert len(scheduled_rows) == 1000
    target_share, books_count = 1 / (1 + 99**0.5), 0
    for slot, row in enumerate(scheduled_rows):
        books_count += row.source == "books"
        assert (row.slot, row.length) == (slot, 10)
        assert abs(books_count - round(target_share, 3) * (slot + 1)) < 1


def test_packs_documents_of_any_size_contiguously(spark):
    rng = Random(7)
    rows = [
        (doc_id, "x" * rng.randrange(90), rng.choice("aab")) for doc_id in range(300)
    ]
    rows += [
        (300, None, "tiny"),
        (301, "", "tiny"),
        (302, "x" * 200_000, "a"),
        (None, "x", "a"),
        rows[0],
    ]
    docs_df = add_conflicting_columns(
        table(spark, SCHEMA, rows).repartition(3), "size weight slot"
    )
    plan_rows = plan_mixture(docs_df, volume=20, block_size=64, max_epochs=2).collect()
    assert Counter(row.doc_id for row in plan_rows if row.start == 0) == dict.fromkeys(
        range(303), 2
    )
    source_offsets, doc_offsets = Counter(), Counter()
    for row in sorted(plan_rows, key=lambda row: (row.slot, row.offset)):
        assert (row.block * 64 + row.offset, row.start) == (
            source_offsets[row.source],
            doc_offsets[row.doc_id, row.epoch],
        )
        assert 0 < row.length <= 64 - row.offset
        source_offsets[row.source] += row.length
        doc_offsets[row.doc_id, row.epoch] += row.length
    assert all(
        length == len(rows[doc_id][1] or "x")
        for (doc_id, _), length in doc_offsets.items()
    )


def test_small_sources_share_stream_when_source_count_exceeds_max_period(spark):
    sites = [None, *(f"site {i:05}" for i in range(MAX_PERIOD + 4999))]
    rows = [
        *((doc_id, 1, site) for doc_id, site in enumerate(sites)),
        (-1, len(sites) ** 2 // 16, "web"),
    ]
    docs_df = table(
        spark, "doc_id BIGINT, tokens BIGINT, source STRING", rows
    ).selectExpr("*", "'' AS text")
    volume = 31_000 / sum(size for _, size, _ in rows)
    plan_rows = plan_mixture(
        docs_df, volume=volume, block_size=100, size=docs_df.tokens
    ).collect()
    assert {(row.doc_id, row.source) for row in plan_rows} == {
        (doc_id, source) for doc_id, _, source in rows
    }
    stream_by_slot = {
        row.slot: row.stream
        for row in plan_rows
        if row.slot is not None and row.slot < 300
    }
    assert Counter(stream_by_slot.values()) == {"site 00000": 240, "web": 60}


def mix_by_tokens(spark, doc_specs, **options):
    """Plan a mixture of (size, source) documents, assert it has no gaps, and return the scheduled rows in order."""
    rows = [(doc_id, *spec) for doc_id, spec in enumerate(doc_specs)]
    docs_df = table(
        spark, "doc_id BIGINT, tokens BIGINT, source STRING", rows
    ).selectExpr("*", "'' AS text")
    plan_rows = plan_mixture(docs_df, size=docs_df.tokens, **options).collect()
    scheduled_rows = sorted(
        (row for row in plan_rows if row.slot is not None),
        key=lambda row: (row.slot, row.offset),
    )
    unscheduled_ids = [row.doc_id for row in plan_rows if row.slot is None]
    assert sorted([*unscheduled_ids, *{row.doc_id for row in scheduled_rows}]) == list(
        range(len(rows))
    )
    global_offset = 0
    doc_offsets = Counter()
    block_size = options["block_size"]
    for row in scheduled_rows:
        assert (row.slot * block_size + row.offset, row.start) == (
            global_offset,
            doc_offsets[row.doc_id, row.epoch],
        )
        assert 0 < row.length <= row.size - row.start
        global_offset += row.length
        doc_offsets[row.doc_id, row.epoch] += row.length
    assert (
        global_offset
        == math.ceil(sum(size for size, _ in doc_specs) / block_size) * block_size
    )
    return scheduled_rows


def test_shared_stream_preserves_source_weights(spark):
    sites = [(size, f"site {size} {i}") for size in (100, 1) for i in range(2500)]
    rows = mix_by_tokens(spark, [*sites, (126_250, "web")], block_size=100)
    for prefix in (rows[: len(rows) // 4], rows[: len(rows) // 2], rows):
        scheduled_tokens = Counter()
        started_doc_tokens = Counter()
        for row in prefix:
            scheduled_tokens[row.size] += row.length
            started_doc_tokens[row.size] += row.size * (row.start == 0)
        assert scheduled_tokens[100] / scheduled_tokens[1] == pytest.approx(10, rel=0.1)
        assert started_doc_tokens[100] / started_doc_tokens[1] == pytest.approx(
            10, rel=0.1
        )
    assert set(Counter(row.source for row in rows if row.size == 1).values()) == {
        13,
        14,
    }


@pytest.mark.parametrize("roots", [[3400, 2, 5], [3000, 1000, 1]])
def test_rounding_preserves_small_source_share(spark, roots):
    tokens_by_source = Counter()
    for row in mix_by_tokens(
        spark, [(root**2, str(root)) for root in roots], block_size=200
    ):
        tokens_by_source[row.source] += row.length
    share_ratios = [
        tokens_by_source[str(root)] / tokens_by_source.total() / (root / sum(roots))
        for root in roots
    ]
    assert share_ratios == pytest.approx([1, 1, 1], rel=0.06)


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(table(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("weight", [-1, 0.5, 10**6])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="whole numbers"):
        build_schedule(build_weight_table(spark, {"web": weight}))
