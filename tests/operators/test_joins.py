import re

import pytest

from quaywatch.operators.joins import (
    skew_join,
    broadcast_if_small,
    diff_by_key,
    with_vessel_name,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    create_skew_join_session,
)


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_limit(spark, max_bytes, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = session.range(1000).join(
        broadcast_if_small(session.range(100), max_bytes), "id"
    )
    assert join in get_final_plan(joined_df)
    assert joined_df.count() == 100


def test_skew_join_splits_hot_key_and_repartitions_for_next_window(spark):
    session = create_skew_join_session(spark)
    skewed_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, id % 1000, 0) AS key", "id % 50 AS day"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    plan = get_final_plan(
        joined_df.selectExpr(
            "count", "lag(id) OVER (PARTITION BY key, day ORDER BY id)"
        )
    )
    assert "SortMergeJoin(skew=true)" in plan
    assert re.search(r"Exchange hashpartitioning\(key#\w+, day#", plan)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_vessel_name_lookup_uses_skew_join_when_too_large_to_broadcast(spark, how):
    session = create_skew_join_session(spark)
    calls_df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "string(if(id % 3 = 0, id % 1000, 0)) AS vessel_id"
    )
    vessels_df = session.range(1000).selectExpr(
        "string(id) AS vessel_id", "concat('SHIP ', id) AS vessel_name"
    )
    joined_df = with_vessel_name(calls_df, vessels_df, how)
    assert "SortMergeJoin(skew=true)" in get_final_plan(joined_df)
    assert (
        joined_df.filter("vessel_name = concat('SHIP ', vessel_id)").count() == 30_000
    )


def test_diff_by_key_is_null_safe(spark):
    old_df = create_df(
        spark, "id INT, name STRING", [(1, None), (2, None), (3, "same"), (4, None)]
    )
    new_df = create_df(
        spark, "id INT, name STRING", [(1, None), (2, "named"), (3, "same"), (5, None)]
    )
    changes_df = diff_by_key(old_df, new_df, ["id"]).select("id", "change_type")
    assert_same_rows(changes_df, [(2, "changed"), (4, "removed"), (5, "added")])
