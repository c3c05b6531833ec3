"""Trip event types. Comparisons always use an exact match."""

REQUESTED = "TRIP_REQUESTED"
ASSIGNED = "DRIVER_ASSIGNED"
STARTED = "TRIP_STARTED"
PING = "GPS_PING"
COMPLETED = "TRIP_COMPLETED"
PAID = "PAYMENT_COMPLETED"

# Trip lifecycle events, in their expected order.
MILESTONES = (REQUESTED, ASSIGNED, STARTED, COMPLETED, PAID)

# Event types used to build the trip fact table.
FACT_TYPES = (REQUESTED, STARTED, COMPLETED, PAID)
