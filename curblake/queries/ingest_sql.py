"""DuckDB reference SQL for the ingest queries."""

from curblake.queries.common_sql import LINES, SILVER, seeded_hash

BRONZE_INGEST = f"WITH {LINES} SELECT * FROM landed"

QUEUE_QUARANTINE = f"""
WITH {LINES}
SELECT line_id, source_file, received_at, raw_line, reason FROM lines WHERE reason IS NOT NULL"""

ARRIVAL_TIER_STAMPING = f"""
WITH {SILVER}
SELECT event_id, event_timestamp,
       {seeded_hash(42, "event_id")} % 100000 / 100000 AS roll,
       CASE WHEN roll < 0.95 THEN 60 * roll
            WHEN roll < 0.99 THEN 3600 + 18000 * roll
            ELSE 43200 + 129600 * roll END AS delay_seconds,
       event_timestamp + to_microseconds(round(delay_seconds * 1e6)::BIGINT) AS stamped_timestamp,
       stamped_timestamp::DATE AS stamped_date
FROM silver"""
