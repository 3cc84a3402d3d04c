"""Business constants shared by all jobs."""

from datetime import timedelta

# Labels as stored in the warehouse and read by existing dashboards: the zone outside
# all terminals, the placeholders for a missing vessel name and city, and the call statuses.
OPEN_SEA = "OPEN_SEA"
UNKNOWN_VESSEL_NAME = "Sconosciuta"
UNKNOWN_CITY = "Da definire"
STATUS_IN_PORT = "IN PORTO"
STATUS_DEPARTED = "PARTITA"

# The only message type that ingestion subscribes to.
POSITION_REPORT = "PositionReport"

# Geofence sets: the active bounding boxes and a proposed revision.
LIVE_FENCES = "live"
REVISED_FENCES = "revised"

# Stays over the first threshold raise an alert; stays over the second are recorded in the history.
OVERSTAY_THRESHOLD = timedelta(hours=48)
LONG_OVERSTAY_THRESHOLD = timedelta(hours=72)

# Lookback window for the live dashboard panels.
RECENT_WINDOW = timedelta(hours=24)

# A longer gap between pings means the vessel has lost signal or left the coverage area.
SIGNAL_GAP_THRESHOLD = timedelta(hours=24)

# A wait outside the terminals is significant if it exceeds this duration.
LONG_WAIT_THRESHOLD = timedelta(hours=1)

# A ping is late if it lands more than this long after its event time.
LATENESS_THRESHOLD = timedelta(hours=1)

# Interval between scheduled warehouse refreshes.
REFRESH_INTERVAL = timedelta(minutes=5)
