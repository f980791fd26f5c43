"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.dedup``."""

from saltsieve.plans.shared_sql import period_start, select_valid_views

DISTINCT_RECORDS = """
    SELECT platform, user_id, count(*) AS copy_count,
        min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
    FROM page_views
    GROUP BY ALL
"""

FIRST_VIEW_PER_USER = """
    SELECT user_id, view_id, platform, viewed_at, arrived_at
    FROM page_views
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, view_id) = 1
"""

UNSEEN_RECORDS = """
    SELECT platform, user_id, view_id, arrived_at
    FROM page_views AS fresh ANTI JOIN seen_views AS seen
        ON seen.platform IS NOT DISTINCT FROM fresh.platform
        AND seen.user_id IS NOT DISTINCT FROM fresh.user_id
    QUALIFY row_number() OVER (PARTITION BY platform, user_id ORDER BY arrived_at, view_id) = 1
"""

FLAGGED_DUPLICATES = """
    SELECT view_id, user_id, row_number() OVER same_user AS occurrence,
        first(view_id) OVER same_user AS first_view_id, occurrence > 1 AS is_repeat
    FROM page_views
    WINDOW same_user AS (PARTITION BY user_id ORDER BY arrived_at, view_id)
"""

FIRST_VIEW_PER_PARTITION = f"""
    SELECT partition_id, user_id, msg_offset, platform,
        row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, partition_id) > 1 AS leaked
    FROM (
        SELECT * FROM {select_valid_views("dedup_messages")}
        QUALIFY row_number() OVER (PARTITION BY partition_id, user_id ORDER BY msg_offset) = 1
    )
"""

DUPLICATE_RATES = f"""
    WITH marked AS (
        SELECT {period_start("arrived_at", 60_000)} AS minute_start,
            row_number() OVER (PARTITION BY platform, user_id ORDER BY arrived_at) AS of_record,
            row_number() OVER (PARTITION BY user_id ORDER BY arrived_at) AS of_user
        FROM {select_valid_views("dedup_messages")}
    ), minutes AS (
        SELECT minute_start, count(*) AS view_count, count(*) FILTER (of_record = 1) AS new_records,
            count(*) FILTER (of_user = 1) AS new_users
        FROM marked
        GROUP BY minute_start
    )
    SELECT *, sum(new_records) OVER (ORDER BY minute_start)::BIGINT AS records_so_far,
        sum(new_users) OVER (ORDER BY minute_start)::BIGINT AS users_so_far,
        (view_count - new_records) / view_count AS repeat_share
    FROM minutes
"""

DUPLICATE_GAP_HISTOGRAM = """
    WITH gaps AS (
        SELECT epoch_us(arrived_at) - lag(epoch_us(arrived_at))
            OVER (PARTITION BY platform, user_id ORDER BY arrived_at) AS gap
        FROM page_views
    ), histogram AS (
        SELECT list_max(
            [start FOR start IN [0, 1, 10, 60, 600, 3600, 86400] IF start <= gap // 1000000]
        )::BIGINT AS from_seconds, count(*) AS repeat_count
        FROM gaps
        WHERE gap IS NOT NULL
        GROUP BY from_seconds
    )
    SELECT *, sum(repeat_count) OVER (ORDER BY from_seconds) / sum(repeat_count) OVER ()
        AS cumulative_share
    FROM histogram
"""
