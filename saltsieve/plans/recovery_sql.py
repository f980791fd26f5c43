"""DuckDB reference queries for ``saltsieve.plans.recovery``."""

from saltsieve.plans.shared_sql import (
    COALESCED_PLATFORM,
    LATEST_COMMITTED_OFFSETS,
    USER_COUNT,
    USER_LIST,
    classify_messages,
    period_start,
    select_valid_views,
)

_VIEWS_CTE = f"views AS {select_valid_views('view_messages')}"
_IS_CLOSED = (
    "(window_start + 10000) * 1000 <= (SELECT epoch_us(max(arrived_at)) FROM views)"
)

REPAIRED_WINDOW_TOTALS = f"""
    WITH {_VIEWS_CTE}, repaired AS (
        SELECT arrived_at, repair.platform, repair.user_id
        FROM {classify_messages("view_messages")} AS message
        JOIN {select_valid_views("message_repairs")} AS repair USING (partition_id, msg_offset)
        WHERE message.fault <> 'tombstone'
        QUALIFY row_number() OVER (
            PARTITION BY partition_id, msg_offset ORDER BY repaired_at, repair_id
        ) = 1
    )
    SELECT {period_start("arrived_at")} AS window_start, window_start + 10000 AS window_end,
        {COALESCED_PLATFORM} AS platform, count(*) AS view_count, {USER_LIST} AS user_ids,
        count(*) FILTER (is_repaired) AS repaired_count
    FROM (
        SELECT arrived_at, platform, user_id, false AS is_repaired FROM views
        UNION ALL SELECT *, true FROM repaired
    )
    WHERE {_IS_CLOSED}
    GROUP BY ALL
"""

TOTALS_WITH_UNREAD_VIEWS = f"""
    WITH {_VIEWS_CTE}, positions AS (FROM {LATEST_COMMITTED_OFFSETS} WHERE reader_group = 'window-counter')
    SELECT {period_start("arrived_at")} AS window_start, {COALESCED_PLATFORM} AS platform,
        count(*) AS view_count, {USER_COUNT} AS user_count,
        count(*) FILTER (msg_offset >= next_offset) AS unread_count
    FROM views LEFT JOIN positions USING (topic, partition_id)
    WHERE {_IS_CLOSED}
    GROUP BY ALL
    HAVING unread_count > 0
"""
