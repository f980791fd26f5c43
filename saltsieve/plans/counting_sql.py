"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.counting``."""

from saltsieve.plans.shared_sql import (
    COALESCED_PLATFORM,
    USER_COUNT,
    USER_LIST,
    filter_to_closed_windows,
    period_start,
    portable_hash,
    select_valid_views,
)

_VIEWS_CTE = f"views AS {select_valid_views('view_messages')}"

CLOSED_WINDOW_TOTALS = f"""
    WITH {_VIEWS_CTE}
    SELECT window_start, window_end, platform, count(*) AS view_count, {USER_LIST} AS user_ids
    FROM {filter_to_closed_windows("views")}
    GROUP BY ALL
"""

CLOSED_WINDOW_TOTALS_BY_RUN = f"""
    WITH {_VIEWS_CTE}
    SELECT window_start, platform, count(*) AS view_count, {USER_COUNT} AS user_count,
        CASE WHEN (window_start + 10000) * 1000 <= (
            SELECT epoch_us(max(arrived_at)) FROM views
            WHERE arrived_at < TIMESTAMPTZ '2025-03-09 00:00:05+00'
        ) THEN 1 ELSE 2 END AS run_no
    FROM {filter_to_closed_windows("views")}
    GROUP BY window_start, platform
"""

HOT_PLATFORMS = f"""
    WITH {_VIEWS_CTE}
    SELECT window_start, platform, count(*) AS view_count,
        sum(count(*)) OVER (PARTITION BY window_start)::BIGINT AS window_views
    FROM {filter_to_closed_windows("views")}
    GROUP BY window_start, platform
    QUALIFY view_count >= 20 AND view_count * 10 > window_views
"""

ARCHIVE_WINDOW_TOTALS = f"""
    SELECT {period_start("arrived_at")} AS window_start, window_start + 10000 AS window_end,
        {COALESCED_PLATFORM} AS platform, count(*) AS view_count, {USER_LIST} AS user_ids
    FROM page_views
    GROUP BY ALL
"""

USER_SALTED_PARTIALS = f"""
    SELECT {period_start("arrived_at")} AS window_start, {COALESCED_PLATFORM} AS platform,
        ({portable_hash("user_id")} % 20)::INT AS salt,
        count(*) AS view_count, {USER_LIST} AS user_ids
    FROM page_views
    GROUP BY ALL
"""

HOURLY_EVENT_TOTALS = f"""
    SELECT {period_start("ts", 3_600_000)} AS window_start, window_start + 3600000 AS window_end,
        coalesce(event_type, 'null') AS event_type, count(*) AS view_count, {USER_LIST} AS user_ids
    FROM (SELECT ts, event_type, user_id::VARCHAR AS user_id FROM events WHERE ts IS NOT NULL)
    GROUP BY ALL
"""
