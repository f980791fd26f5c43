"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.partials``."""

from saltsieve.plans.shared_sql import floor_to

_PARTIALS_CTE = """partials AS (
    SELECT DISTINCT *, split_part(salted_key, '@', 1) AS platform
    FROM view_partials
    WHERE salted_key <> ''
)"""

_VIEW_COUNT = "coalesce(sum(view_count), 0)::BIGINT"


def _sorted_distinct_users(users: str) -> str:
    """Return SQL that deduplicates and sorts a list, wrapping each element to preserve null."""
    wrapped = f"list_distinct([[member] FOR member IN {users}])"
    return f"list_sort(flatten({wrapped}), 'ASC', 'NULLS FIRST')"


_MERGED_USER_IDS = _sorted_distinct_users("flatten(list(user_ids))")

MERGED_PARTIALS = f"""
    WITH {_PARTIALS_CTE}
    SELECT window_start, window_end, platform, count(*) AS partial_count,
        {_VIEW_COUNT} AS view_count, {_MERGED_USER_IDS} AS user_ids
    FROM partials
    GROUP BY window_start, window_end, platform
"""

CURRENT_WINDOW_TOTALS = f"""
    WITH {_PARTIALS_CTE}
    SELECT window_start, window_end, platform, {_VIEW_COUNT} AS view_count,
        len({_MERGED_USER_IDS}) AS user_count, max(arrived_at) AS last_arrived_at
    FROM partials
    GROUP BY window_start, window_end, platform
"""

TOTALS_ACROSS_PLATFORMS = f"""
    WITH {_PARTIALS_CTE}, platforms AS (
        SELECT window_end, platform, {_VIEW_COUNT} AS views, flatten(list(user_ids)) AS user_ids
        FROM partials
        GROUP BY window_end, platform
    )
    SELECT window_end, sum(views)::BIGINT AS view_count, len({_MERGED_USER_IDS}) AS user_count,
        count(*) AS platform_count, first(platform ORDER BY views DESC, platform) AS top_platform
    FROM platforms
    GROUP BY window_end
"""

ROLLED_UP_PARTIALS = f"""
    WITH {_PARTIALS_CTE}, periods AS (
        SELECT *, unnest(['minute', 'hour', 'day']) AS grain,
            unnest([60000, 3600000, 86400000]) AS length_ms
        FROM partials
    )
    SELECT grain, {floor_to("window_start", "length_ms")} AS period_start, platform,
        {_VIEW_COUNT} AS view_count, len({_MERGED_USER_IDS}) AS user_count
    FROM periods
    GROUP BY grain, period_start, platform
"""

RULE_VIOLATIONS = f"""
    WITH checked AS (
        SELECT DISTINCT partial_id,
            salted_key IS NULL OR NOT regexp_matches(salted_key, '@1?[0-9]$') AS bad_key,
            window_start % 10000 <> 0 OR window_end <> window_start + 10000 AS bad_window,
            view_count IS NULL OR view_count < 1 AS bad_count,
            user_ids IS NULL OR len(user_ids) = 0 OR members < len(user_ids) AS bad_users,
            view_count < members AS count_below_users
        FROM (SELECT *, len({_sorted_distinct_users("user_ids")}) AS members FROM view_partials)
    )
    SELECT partial_id, rule_name
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE partial_id) INTO NAME rule_name VALUE is_broken)
    WHERE is_broken
"""

ACCUMULATOR_LINES = f"""
    SELECT partial_id,
        'PageViewAccumulator{{f0=' || coalesce(salted_key, 'null')
            || ', f1=' || coalesce(view_count::VARCHAR, 'null')
            || ', f2=' || if(user_ids IS NULL, 'null', concat('[', members, ']')) || '}}' AS line
    FROM (
        SELECT *,
            array_to_string([coalesce(name, 'null') FOR name IN {_sorted_distinct_users("user_ids")}], ', ')
                AS members
        FROM view_partials
    )
"""
