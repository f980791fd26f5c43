"""DuckDB reference queries for ``saltsieve.plans.stream_dedup``."""

from saltsieve.plans.shared_sql import (
    USER_LIST,
    filter_to_closed_windows,
    select_valid_views,
)

_VIEWS_CTE = f"views AS {select_valid_views('dedup_messages')}"

_FIRST_PER_USER = """(
    SELECT * FROM views
    QUALIFY row_number()
        OVER (PARTITION BY user_id ORDER BY arrived_at, partition_id, msg_offset) = 1
)"""

DISTINCT_RECORD_LINES = f"""
    WITH {_VIEWS_CTE}
    SELECT DISTINCT platform, user_id,
        'PageView{{platform=''' || coalesce(platform, 'null')
            || ''', userId=''' || coalesce(user_id, 'null') || '''}}' AS line
    FROM views
"""

FIRST_MESSAGE_PER_USER_BY_RUN = f"""
    WITH {_VIEWS_CTE}
    SELECT user_id, platform, partition_id, msg_offset,
        if(arrived_at < TIMESTAMPTZ '2025-03-09 00:00:00+00', 1, 2) AS run_no
    FROM {_FIRST_PER_USER}
"""

FIRST_MESSAGE_PER_UNSEEN_USER = f"""
    WITH {_VIEWS_CTE}
    SELECT user_id, platform, partition_id, msg_offset
    FROM {_FIRST_PER_USER} AS fresh
    ANTI JOIN seen_views AS seen ON seen.user_id IS NOT DISTINCT FROM fresh.user_id
"""

FIRST_VIEW_PER_USER_AND_DAY = """
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS view_date, user_id, view_id, platform
    FROM page_views
    QUALIFY row_number() OVER (PARTITION BY view_date, user_id ORDER BY arrived_at, view_id) = 1
"""

VIEWS_DEDUPED_WITH_HOUR_TTL = """
    WITH RECURSIVE instants AS (
        SELECT min(view_id) AS view_id, platform, user_id, arrived_at
        FROM page_views
        GROUP BY ALL
    ), successors AS MATERIALIZED (
        SELECT view_id, first_value(view_id) OVER (
            PARTITION BY platform, user_id ORDER BY epoch_us(arrived_at)
            RANGE BETWEEN 3600000000 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS next_id
        FROM instants
    ), passed AS (
        SELECT arg_min(view_id, arrived_at) AS view_id FROM instants GROUP BY platform, user_id
        UNION ALL
        SELECT next_id FROM passed JOIN successors USING (view_id)
    )
    SELECT view_id, platform, user_id, arrived_at FROM passed JOIN instants USING (view_id)
"""

WINDOW_TOTALS_OF_FIRST_RECORDS = f"""
    WITH {_VIEWS_CTE}, firsts AS (
        SELECT platform, user_id, min(arrived_at) AS arrived_at FROM views GROUP BY ALL
    )
    SELECT window_start, window_end, platform, count(*) AS view_count, {USER_LIST} AS user_ids
    FROM {filter_to_closed_windows("firsts", clock="views")}
    GROUP BY ALL
"""

SEEN_PAIRS = f"""
    WITH {_VIEWS_CTE}, sightings AS (
        SELECT platform, user_id, seen_at, 'history' AS origin FROM seen_views
        UNION ALL
        SELECT platform, user_id, arrived_at, 'stream' FROM views
    )
    SELECT platform, user_id, min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
        if(min(origin) = max(origin), min(origin), 'both') AS origin
    FROM sightings
    GROUP BY platform, user_id
"""
