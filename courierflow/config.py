"""Defaults shared by the jobs.

The values that must match the courier application's behaviour are stated
here once; every job takes them as parameters with these defaults.
"""

# The only status text that means "free"; compared byte for byte.
FREE_STATUS = "LIBRE"

# The status text of a courier on a trip.
BUSY_STATUS = "OCCUPE"

# Fixed point of the distance queries: (latitude, longitude) in degrees.
FIXED_POINT = (37.4133, -122.1162)

# Sphere radii of the great-circle distance, by unit.
EARTH_RADIUS = {"km": 6371.0, "miles": 3959.0}

# Status/position join: pairs within five minutes, with one minute of grace.
JOIN_WINDOW_MS = 5 * 60 * 1000
JOIN_GRACE_MS = 60 * 1000

# Windowed distinct counts: 30 s windows, hopping every 10 s, 24 h grace.
WINDOW_SIZE_MS = 30 * 1000
HOP_ADVANCE_MS = 10 * 1000
WINDOW_GRACE_MS = 24 * 60 * 60 * 1000

# Payload field holding the position object; older producers use "currentPosition".
POSITION_FIELD = "position"
OLD_POSITION_FIELD = "currentPosition"

# How far from a depot a courier may be to be sent there.
DISPATCH_LIMIT_KM = 20.0

# Default moment of the "free couriers as of" query.
AS_OF_DEFAULT = "2026-03-02 12:00:00"

# Log names as stored.
POSITION_LOG = "position_log"
STATUS_LOG = "status_log"
STATUS_REQUESTS = "status_requests"
DEPOTS = "depots"
