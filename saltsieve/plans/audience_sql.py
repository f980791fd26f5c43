"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.audience``."""

from saltsieve.plans.shared_sql import COALESCED_PLATFORM, period_start

_VISITS_CTE = f"""visits AS (
    SELECT {period_start("arrived_at", 3_600_000)} AS hour_start, {COALESCED_PLATFORM} AS platform,
        user_id, count(*) AS view_count
    FROM page_views
    GROUP BY ALL
)"""

NEW_AND_RETURNING_USERS = f"""
    WITH {_VISITS_CTE}, marked AS (
        SELECT *, hour_start = min(hour_start) OVER (PARTITION BY user_id) AND NOT EXISTS (
            FROM seen_views AS seen WHERE seen.user_id IS NOT DISTINCT FROM visits.user_id
        ) AS is_new
        FROM visits
    )
    SELECT hour_start, platform, count(*) AS user_count, count(*) FILTER (is_new) AS new_users,
        count(*) FILTER (NOT is_new) AS returning_users
    FROM marked
    GROUP BY ALL
"""

CUMULATIVE_REACH = f"""
    WITH {_VISITS_CTE}, marked AS (
        SELECT *, hour_start = min(hour_start) OVER (PARTITION BY platform, user_id) AS is_new
        FROM visits
    )
    SELECT hour_start, platform, count(*) FILTER (is_new) AS new_users,
        sum(count(*) FILTER (is_new)) OVER so_far::BIGINT AS users_so_far,
        sum(sum(view_count)) OVER so_far::BIGINT AS views_so_far
    FROM marked
    GROUP BY hour_start, platform
    WINDOW so_far AS (PARTITION BY platform ORDER BY hour_start)
"""
