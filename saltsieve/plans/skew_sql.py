"""DuckDB reference queries for ``saltsieve.plans.skew``."""

from saltsieve.plans.shared_sql import (
    COALESCED_PLATFORM,
    USER_COUNT,
    period_start,
    portable_hash,
)

_VIEWS_CTE = (
    f"views AS (SELECT * REPLACE ({COALESCED_PLATFORM} AS platform) FROM page_views)"
)

PLATFORM_LOAD = f"""
    WITH {_VIEWS_CTE}, totals AS (
        SELECT platform, count(*) AS view_count, {USER_COUNT} AS user_count,
            count(*) / (SELECT count(*) FROM views) AS view_share
        FROM views
        GROUP BY platform
    ), windows AS (
        SELECT platform, count(*) AS peak_views, {period_start("arrived_at")} AS peak_window_start
        FROM views
        GROUP BY ALL
    )
    SELECT * FROM totals JOIN windows USING (platform)
    QUALIFY row_number() OVER (PARTITION BY platform ORDER BY -peak_views, peak_window_start) = 1
"""

HEAVY_USERS = f"""
    WITH {_VIEWS_CTE}
    SELECT platform, user_id, count(*) AS view_count,
        count(*) / sum(count(*)) OVER same_platform AS platform_share
    FROM views
    GROUP BY platform, user_id
    WINDOW same_platform AS (PARTITION BY platform)
    QUALIFY view_count >= 20 AND view_count * 20 > sum(count(*)) OVER same_platform
"""

SALTING_GAIN = f"""
    WITH {_VIEWS_CTE}, hashed AS (
        SELECT 'user' AS salt_by, platform, {portable_hash("user_id")} AS hashed FROM views
        UNION ALL
        SELECT 'view', platform, {portable_hash("view_id::VARCHAR")} FROM views
    ), salted_keys AS (
        SELECT salt_by, salts, count(*) AS view_count
        FROM (SELECT *, unnest([1, 20]) AS salts FROM hashed)
        GROUP BY salt_by, salts, platform, hashed % salts
    )
    SELECT salt_by, salts, count(*) AS key_count, max(view_count) AS max_views,
        max(view_count) / avg(view_count) AS skew_ratio
    FROM salted_keys
    GROUP BY ALL
"""

SUFFICIENT_SALT_COUNTS = f"""
    WITH {_VIEWS_CTE}, salt_loads AS (
        SELECT platform, salts, count(*) AS view_count
        FROM (SELECT *, unnest([1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024]) AS salts FROM views)
        GROUP BY platform, salts, {portable_hash("user_id")} % salts
    )
    SELECT platform, salts, max(view_count) AS max_views,
        max(view_count) * 20 <= (SELECT count(*) FROM views) AS fits
    FROM salt_loads
    GROUP BY platform, salts
    HAVING fits OR salts = 1024
    QUALIFY row_number() OVER (PARTITION BY platform ORDER BY salts) = 1
"""

HOURLY_TOTALS_WITH_SALTS = f"""
    WITH {_VIEWS_CTE}, totals AS (
        SELECT {period_start("arrived_at", 3_600_000)} AS hour_start, platform,
            count(*) AS view_count, {USER_COUNT} AS user_count
        FROM views
        GROUP BY ALL
    )
    SELECT hour_start, platform,
        ceil(20 * view_count / sum(view_count) OVER (PARTITION BY hour_start))::INT AS salts,
        view_count, user_count
    FROM totals
"""
