"""DuckDB reference queries for ``saltsieve.plans.readers``."""

from saltsieve.plans.shared_sql import LATEST_COMMITTED_OFFSETS, select_valid_views

OFFSETS_CONSUMED_AFTER_JOIN = """
    WITH marked AS (
        SELECT partition_id,
            max(msg_offset) FILTER (arrived_at < TIMESTAMPTZ '2025-03-09 00:00:00+00')
                OVER (PARTITION BY partition_id) AS skipped_through,
            if(skipped_through IS NULL OR msg_offset > skipped_through, msg_offset, NULL) AS taken
        FROM view_messages
    )
    SELECT partition_id, skipped_through, count(DISTINCT taken) AS read_count,
        min(taken) AS first_offset, max(taken) AS last_offset
    FROM marked
    GROUP BY ALL
"""

UNREAD_VIEWS = f"""
    SELECT DISTINCT partition_id, msg_offset, platform, user_id
    FROM {select_valid_views("view_messages")} JOIN {LATEST_COMMITTED_OFFSETS} USING (topic, partition_id)
    WHERE reader_group = 'window-counter' AND msg_offset >= next_offset
"""

CONSUMER_LAG = f"""
    SELECT reader.*, count(DISTINCT msg_offset) AS pending_count,
        min(arrived_at) AS oldest_pending_at
    FROM {LATEST_COMMITTED_OFFSETS} AS reader
    LEFT JOIN (SELECT * FROM view_messages UNION ALL SELECT * FROM dedup_messages) AS message
        ON message.topic = reader.topic AND message.partition_id = reader.partition_id
        AND msg_offset >= next_offset
    GROUP BY ALL
"""
