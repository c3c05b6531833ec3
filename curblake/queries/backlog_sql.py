"""Reference DuckDB SQL for the backlog queries."""

from curblake.queries.common_sql import LINES, MERGED
from curblake.queries.source_sql import TRIP_MILESTONE_EVENTS

QUEUE_FILE_INVENTORY = """
SELECT source_file, count(*) FILTER (landed) AS landed_rows,
       count(*) FILTER (NOT landed) AS waiting_lines,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival,
       CASE WHEN waiting_lines = 0 THEN 'landed'
            WHEN landed_rows > 0 THEN 'partly_landed'
            WHEN last_arrival < (SELECT max(ingest_timestamp) FROM bronze_events) THEN 'skipped'
            ELSE 'waiting' END AS state
FROM (SELECT source_file, ingest_timestamp AS arrival, true AS landed FROM bronze_events
      UNION ALL SELECT source_file, received_at, false FROM queue_lines)
GROUP BY source_file"""

QUARANTINE_TRIAGE = rf"""
WITH {LINES},
rejects AS (
    SELECT line_id, source_file, reason, raw_line,
           nullif(regexp_extract(raw_line, '"event_id"\s*:\s*"([^"\\]+)"', 1), '') AS event_id
    FROM lines WHERE reason IS NOT NULL),
delivered AS (SELECT event_id FROM bronze_events UNION SELECT event_id FROM landed)
SELECT line_id, source_file, reason, event_id,
       CASE WHEN regexp_full_match(raw_line, '\s*') OR event_id IN (FROM delivered) THEN 'discard'
            WHEN event_id IS NULL THEN 'inspect' ELSE 'resend' END AS action
FROM rejects"""

MISSING_MILESTONE_BACKFILL = f"""
WITH {MERGED}, supplied AS ({TRIP_MILESTONE_EVENTS})
SELECT event_id, trip_id, event_type, event_timestamp, payload
FROM supplied ANTI JOIN winners USING (trip_id, event_type)
WHERE event_timestamp IS NOT NULL"""
