import math
import statistics
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from quaywatch.operators import running
from tests.made_up import at
from tests.support import assert_same_rows, create_df, to_sorted_rows


@pytest.fixture(scope="module")
def entries():
    """Return records in groups of varying size, with negative, zero and duplicate amounts and some tied timestamps."""
    rng = Random(5)
    amounts = [0, 0, 1, 7, 7, -1, *(rng.randint(-(10**6), 10**9) for _ in range(30))]
    groups = [
        group
        for group, size in {"a": 1, "b": 2, "c": 7, None: 8, "d": 300}.items()
        for _ in range(size)
    ]
    return [
        (row_id, group, at(rng.randrange(200)), rng.choice(amounts))
        for row_id, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def rows(spark, entries):
    return create_df(
        spark, "id INT, team STRING, time TIMESTAMP_NTZ, amount BIGINT", entries
    )


def test_running_totals_carry_across_slices(rows, entries):
    def expected_total(group, max_id):
        return sum(
            amount
            for row_id, team, _, amount in entries
            if team == group and row_id <= max_id
        )

    totals_df = running.with_running_total(
        rows, ["team"], "id", expr("id DIV 5"), col("amount")
    )
    assert_same_rows(
        totals_df,
        [
            (
                *entry,
                expected_total(entry[1], entry[0]),
                expected_total(entry[1], math.inf),
            )
            for entry in entries
        ],
    )


def test_preceding_max_excludes_rows_with_same_timestamp(rows, entries):
    def expected_max(group, cutoff):
        return max(
            (
                amount
                for _, team, time, amount in entries
                if team == group and time < cutoff
            ),
            default=None,
        )

    actual_df = running.with_preceding_max(rows, ["team"], "time", "amount", "record")
    assert_same_rows(
        actual_df, [(*entry, expected_max(entry[1], entry[2])) for entry in entries]
    )


def test_ties_share_a_rank(rows, entries):
    ranked_df = running.with_descending_rank(rows, "amount", "rank")
    expected = [
        (entry[0], 1 + sum(other[3] > entry[3] for other in entries))
        for entry in entries
    ]
    assert_same_rows(ranked_df.select("id", "rank"), expected)


def test_quantiles_and_medians_are_exact(rows, entries):
    def expected_stats(group):
        amounts = sorted(amount for _, team, _, amount in entries if team == group)
        return (
            group,
            amounts[math.ceil(len(amounts) * 3 / 4) - 1],
            float(statistics.median(amounts)),
        )

    grouped = running.compute_distribution(rows, ["team"], "amount").groupBy("team")
    actual_df = grouped.agg(running.quantile("amount", 3, 4), running.median("amount"))
    assert_same_rows(actual_df, map(expected_stats, {entry[1] for entry in entries}))


def test_generated_ids_are_unique_and_independent_of_partitioning(rows, entries):
    original_ids, repartitioned_ids = (
        to_sorted_rows(
            running.with_unique_id(df, "serial", ["id"], after=lit(70)).select(
                "id", "serial"
            )
        )
        for df in (rows, rows.repartition(3))
    )
    assert original_ids == repartitioned_ids
    assert len({serial for _, serial in original_ids if serial > 70}) == len(entries)
