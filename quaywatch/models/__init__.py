"""Predictive and unsupervised models. Each exported function takes a SparkSession and a data directory."""

from quaywatch.models.arrivals import forecast_terminal_arrivals
from quaywatch.models.berths import berth_clusters
from quaywatch.models.durations import (
    predict_anchorage_wait,
    predict_overstay_risk,
    predict_stay_hours,
)
from quaywatch.models.geofences import propose_geofences
from quaywatch.models.hubs import terminal_hub_rank
from quaywatch.models.moorings import mooring_area_discovery
from quaywatch.models.service_craft import classify_service_vessels

__all__ = [
    "berth_clusters",
    "classify_service_vessels",
    "forecast_terminal_arrivals",
    "mooring_area_discovery",
    "predict_anchorage_wait",
    "predict_overstay_risk",
    "predict_stay_hours",
    "propose_geofences",
    "terminal_hub_rank",
]
