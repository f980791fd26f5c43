"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.event_time``."""

from saltsieve.plans.shared_sql import (
    COALESCED_PLATFORM,
    USER_COUNT,
    floor_to,
    period_start,
)

_WATERMARKED_CTE = f"""marked AS (
    SELECT *, {period_start("viewed_at")} + 10000 AS window_end,
        max({period_start("viewed_at", 1)}) OVER (
            ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS watermark_ms
    FROM page_views
)"""

ON_TIME_WINDOW_TOTALS = f"""
    WITH {_WATERMARKED_CTE}
    SELECT window_end - 10000 AS window_start, window_end, {COALESCED_PLATFORM} AS platform,
        count(*) AS view_count, {USER_COUNT} AS user_count
    FROM marked
    WHERE (watermark_ms IS NULL OR window_end > watermark_ms)
        AND window_end * 1000 <= (SELECT epoch_us(max(viewed_at)) FROM page_views)
    GROUP BY ALL
"""

LATE_VIEWS = f"""
    WITH {_WATERMARKED_CTE}
    SELECT view_id, platform, user_id, window_end, watermark_ms - window_end AS late_by_ms
    FROM marked
    WHERE window_end <= watermark_ms
"""

LATE_VIEWS_BY_ALLOWED_LATENESS = f"""
    WITH {_WATERMARKED_CTE}
    SELECT {COALESCED_PLATFORM} AS platform, count(*) AS view_count, allowance_seconds,
        count(*) FILTER (window_end <= watermark_ms - 1000 * allowance_seconds) AS late_count
    FROM (SELECT *, unnest([0, 1, 10, 60, 600, 3600]) AS allowance_seconds FROM marked)
    GROUP BY ALL
"""

COMPLETE_EVENT_TIME_TOTALS = f"""
    SELECT {period_start("viewed_at")} AS window_start, {COALESCED_PLATFORM} AS platform,
        count(*) AS view_count, {USER_COUNT} AS user_count, max(arrived_at) AS last_arrived_at
    FROM page_views
    WHERE viewed_at IS NOT NULL
    GROUP BY ALL
"""

WATERMARK_PER_TICK = f"""
    WITH marked AS (
        SELECT partition_id, epoch_us(arrived_at) AS arrival,
            -{floor_to("-arrival", 10_000_000)} AS tick,
            max({period_start("record_ts", 1)}) OVER (PARTITION BY partition_id ORDER BY arrived_at)
                AS mark
        FROM view_messages
    ), active AS (
        SELECT tick, max(mark) AS mark
        FROM marked
        WHERE arrival > tick - 1000000
        GROUP BY tick, partition_id
    )
    SELECT tick // 1000 AS tick_ms, count(*) AS active_count,
        max(min(mark)) OVER (ORDER BY tick) AS watermark_ms
    FROM active
    GROUP BY tick
"""

VIEWS_BY_ARRIVAL_AND_EVENT_TIME = f"""
    WITH views AS (
        SELECT {COALESCED_PLATFORM} AS platform, {period_start("arrived_at")} AS arrived_in,
            {period_start("viewed_at")} AS viewed_in
        FROM page_views
    ), arrived AS (
        SELECT arrived_in AS window_start, platform, count(*) AS by_arrival,
            count(*) FILTER (viewed_in = arrived_in) AS by_both
        FROM views
        GROUP BY ALL
    ), viewed AS (
        SELECT viewed_in AS window_start, platform, count(*) AS by_client
        FROM views
        WHERE viewed_in IS NOT NULL
        GROUP BY ALL
    )
    SELECT window_start, platform, coalesce(by_arrival, 0) AS by_arrival,
        coalesce(by_client, 0) AS by_client, coalesce(by_both, 0) AS by_both
    FROM arrived FULL JOIN viewed USING (window_start, platform)
"""
