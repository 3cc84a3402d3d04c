"""Check that the models outperform simple baselines on held-out data and do not leak future data."""

import math
from datetime import date, datetime, timedelta
from random import Random
from statistics import fmean, median

import pytest

from quaywatch import models
from quaywatch.models import durations
from quaywatch.models.arrivals import fit_weekly_cycle
from quaywatch.reports.visits import read_zone_segments
from quaywatch.sources.schemas import CALLS
from quaywatch.sources.warehouse import Warehouse
from tests.brute_force import area_under_roc
from tests.made_up import at, generate_edge_case_calls, generate_edge_case_tables
from tests.support import (
    get_final_plan,
    create_df,
    to_sorted_rows,
    run_sql,
    create_skew_join_session,
    write_input_tables,
)


def mae_relative_to_median_baseline(predictions, training_hours):
    pairs = to_sorted_rows(
        predictions.select("actual_hours", "predicted_hours").dropna()
    )
    baseline = median(training_hours)
    assert all(0 < predicted < math.inf for _, predicted in pairs)
    return fmean(abs(actual - predicted) for actual, predicted in pairs) / fmean(
        abs(actual - baseline) for actual, _ in pairs
    )


def test_vessel_effect_lookup_uses_skew_join_for_hot_key(spark, tmp_path):
    session = create_skew_join_session(spark)
    periods = session.range(0, 30_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, id % 1000, 0)) AS vessel_id",
        "string(id % 97) AS zone_code",
        "timestampadd(MINUTE, int(id), TIMESTAMP_NTZ '2025-01-01') AS start",
        "timestampadd(MINUTE, int(id + 60 + id % 500), TIMESTAMP_NTZ '2025-01-01') AS end",
    )
    model = Warehouse(session, str(tmp_path)).table(durations.STAY_MODEL)
    durations.train_duration(model, periods, datetime(2025, 1, 3))
    assert "SortMergeJoin(skew=true) [vessel_id" in get_final_plan(
        durations.with_predicted_hours(model, periods)
    )


def test_stay_predictions_beat_median_baseline(spark, medium):
    training_stays = run_sql(
        medium,
        "SELECT epoch(departure - arrival) / 3600 AS hours FROM port_calls"
        f" WHERE zone_code <> 'OPEN_SEA' AND departure > arrival AND departure < '{durations.CALLS_SPLIT}'",
    )
    assert (
        mae_relative_to_median_baseline(
            models.predict_stay_hours(spark, medium),
            training_stays["hours"].to_pylist(),
        )
        <= 0.8
    )


def test_wait_predictions_beat_median_baseline(spark, large):
    waits = to_sorted_rows(
        durations.wait_periods(read_zone_segments(spark, large)).select("start", "end")
    )
    training_hours = [
        (end - start) / timedelta(hours=1)
        for start, end in waits
        if end < durations.WAITS_SPLIT
    ]
    assert (
        mae_relative_to_median_baseline(
            models.predict_anchorage_wait(spark, large), training_hours
        )
        <= 0.98
    )


def test_overstay_risk_meets_auc_threshold_and_is_calibrated(spark, medium):
    scored = to_sorted_rows(
        models.predict_overstay_risk(spark, medium).select("overstay", "risk").dropna()
    )
    assert area_under_roc(scored) >= 0.75
    assert fmean(risk for _, risk in scored) == pytest.approx(
        fmean(label for label, _ in scored), abs=0.05
    )


def test_saved_model_scores_unseen_vessels_and_ignores_departures_after_cutoff(spark):
    calls = generate_edge_case_calls(Random(1))
    cutoff = durations.CALLS_SPLIT
    altered_calls = [
        (
            call._replace(departure=at(5000))
            if (call.departure or cutoff) >= cutoff
            else call
        )
        for call in calls
    ]
    arrivals = create_df(
        spark,
        "vessel_id STRING, zone_code STRING, start TIMESTAMP_NTZ",
        [("100", "A", at(0)), ("new", "new", at(9))],
    )
    predictions = []
    for input_calls in (calls, altered_calls[::-1]):
        location = Warehouse.scratch(spark).location
        periods = durations.call_periods(create_df(spark, CALLS.schema, input_calls))
        durations.train_duration(
            Warehouse(spark, location).table(durations.STAY_MODEL), periods, cutoff
        )
        saved_model = Warehouse(spark, location).table(durations.STAY_MODEL)
        predictions.append(
            to_sorted_rows(durations.with_predicted_hours(saved_model, arrivals))
        )
    assert predictions[0] == predictions[1]
    assert all(0 < row[-1] < math.inf for row in predictions[0])


def test_untrained_model_raises_lookup_error(spark, warehouse):
    with pytest.raises(LookupError, match="not been trained"):
        durations.with_exceedance_risk(
            warehouse.table(durations.OVERSTAY_MODEL), spark.range(1)
        )


def test_service_vessel_classifier_meets_auc_threshold_on_held_out_vessels(
    spark, large
):
    held_out = models.classify_service_vessels(spark, large).filter(
        "held_out AND known_label IS NOT NULL"
    )
    assert (
        area_under_roc(to_sorted_rows(held_out.select("known_label", "service_score")))
        >= 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    training_labels = [
        ("103", True),
        ("104", True),
        ("104", True),
        ("105", True),
        ("105", False),
        ("106", False),
    ]
    results = []
    for label in (True, False):
        tables = {
            **generate_edge_case_tables(),
            "vessel_labels": [*training_labels, ("100", label), ("101", not label)],
        }
        results.append(
            to_sorted_rows(
                models.classify_service_vessels(
                    spark, write_input_tables(tmp_path / str(label), **tables)
                )
            )
        )
    assert [row[3] for row in results[0]] == [row[3] for row in results[1]]
    assert {("100", True, True), ("104", True, False), ("105", None, False)} <= {
        row[:3] for row in results[0]
    }


def test_forecast_is_no_worse_than_weekday_mean_baseline(spark, medium):
    rows = models.forecast_terminal_arrivals(spark, medium).collect()
    actual = [row.actual_arrivals for row in rows]
    forecast, baseline = (
        [row[column] for row in rows]
        for column in ("forecast_arrivals", "baseline_arrivals")
    )
    assert math.dist(actual, forecast) <= math.dist(actual, baseline)


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    mondays = [
        datetime(2026, 1, 5) - timedelta(weeks=weeks)
        for weeks in range(30)
        for _ in range(60)
    ]
    calls = [
        (call_id, str(call_id), "A", arrival, None)
        for call_id, arrival in enumerate(mondays)
    ]
    calls.append((-1, "1", "opened too late", mondays[0], None))
    rows = to_sorted_rows(
        models.forecast_terminal_arrivals(
            spark, write_input_tables(tmp_path, port_calls=calls)
        )
    )
    assert sorted(row[:2] for row in rows) == [
        ("A", date(2026, 1, day)) for day in range(4, 32)
    ]
    for _, day, actual, baseline, forecast in rows:
        assert actual == (60 if day == date(2026, 1, 5) else 0)
        assert baseline == (60 if day.weekday() == 0 else 0)
        assert forecast == pytest.approx(baseline, abs=0.5)


def test_forecast_tracks_recent_rate_at_high_volume_and_historical_rate_at_low_volume(
    spark,
):
    start = date(2026, 1, 4)
    recently_doubled_counts = [
        (
            zone,
            start - timedelta(days=days_ago),
            base_rate * (2 if days_ago <= 56 else 1),
        )
        for zone, base_rate in (("busy", 5000), ("quiet", 1))
        for days_ago in range(1, 365)
    ]
    daily_arrivals = create_df(
        spark, "zone_code STRING, day DATE, arrivals BIGINT", recently_doubled_counts
    )
    rates = dict(
        fit_weekly_cycle(daily_arrivals, start)
        .groupBy("zone_code")
        .avg("forecast_arrivals")
        .collect()
    )
    assert rates["busy"] == pytest.approx(10_000, rel=0.01)
    assert 1 < rates["quiet"] < 1.5
