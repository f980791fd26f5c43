"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.publishing``."""

from saltsieve.plans.shared_sql import USER_COUNT, filter_to_closed_windows

LOAD_MESSAGES = """
    SELECT (row_number() OVER () - 1)::VARCHAR AS msg_key, 'page.view' AS topic,
        '{"platform":"android","userId":"' || msg_key || '"}' AS payload
    FROM page_views
"""

CLOSED_ARCHIVE_WINDOW_COUNTS = f"""
    SELECT window_start, window_end, platform, count(*) AS view_count, {USER_COUNT} AS user_count
    FROM {filter_to_closed_windows("page_views")}
    GROUP BY ALL
"""
