"""Read-only reports. Each takes a SparkSession and a data directory (delivery or warehouse) and returns a DataFrame."""

from quaywatch.reports.anchorage import (
    anchorage_from_calls,
    anchorage_intervals,
    anchorage_queue_now,
    long_anchorage_waits,
    terminal_wait_ranking,
)
from quaywatch.reports.congestion import congestion_episodes, hourly_terminal_occupancy
from quaywatch.reports.feed import (
    feed_outages,
    geofence_classify,
    parse_messages,
    service_vessel_audit,
    subscription_filter,
)
from quaywatch.reports.fleet import service_vessel_candidates
from quaywatch.reports.keys import key_constraint_audit
from quaywatch.reports.maps import (
    simplify_routes,
    traffic_density_grid,
    vessel_daily_routes,
)
from quaywatch.reports.presence import (
    latest_positions,
    occupancy_share,
    ping_count_24h,
    present_now,
    present_now_recent,
    present_with_live_signal,
)
from quaywatch.reports.signal import (
    landing_quality_profile,
    vessel_name_history,
    vessel_signal_quality,
    zone_code_mismatches,
)
from quaywatch.reports.sketches import approx_stay_quantiles, approx_top_transmitters
from quaywatch.reports.stays import (
    overlapping_calls,
    overstay_alerts,
    overstay_history,
    stay_outliers,
    stay_report,
)
from quaywatch.reports.terminals import (
    arrivals_per_cycle,
    arrivals_trend,
    calls_by_terminal,
    monthly_port_report,
    terminal_comparison,
    terminal_flows,
    terminal_scorecard,
    weekly_arrival_pattern,
)
from quaywatch.reports.visits import (
    departure_rule_comparison,
    detect_arrivals,
    last_seen_before_open_sea,
    merge_split_visits,
    port_visits,
    turnaround_breakdown,
)

__all__ = [
    "anchorage_from_calls",
    "anchorage_intervals",
    "anchorage_queue_now",
    "approx_stay_quantiles",
    "approx_top_transmitters",
    "arrivals_per_cycle",
    "arrivals_trend",
    "calls_by_terminal",
    "congestion_episodes",
    "departure_rule_comparison",
    "detect_arrivals",
    "feed_outages",
    "geofence_classify",
    "hourly_terminal_occupancy",
    "key_constraint_audit",
    "landing_quality_profile",
    "last_seen_before_open_sea",
    "latest_positions",
    "long_anchorage_waits",
    "merge_split_visits",
    "monthly_port_report",
    "occupancy_share",
    "overlapping_calls",
    "overstay_alerts",
    "overstay_history",
    "parse_messages",
    "ping_count_24h",
    "port_visits",
    "present_now",
    "present_now_recent",
    "present_with_live_signal",
    "service_vessel_audit",
    "service_vessel_candidates",
    "simplify_routes",
    "stay_outliers",
    "stay_report",
    "subscription_filter",
    "terminal_comparison",
    "terminal_flows",
    "terminal_scorecard",
    "terminal_wait_ranking",
    "traffic_density_grid",
    "turnaround_breakdown",
    "vessel_daily_routes",
    "vessel_name_history",
    "vessel_signal_quality",
    "weekly_arrival_pattern",
    "zone_code_mismatches",
]
