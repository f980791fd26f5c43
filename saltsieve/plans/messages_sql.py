"""DuckDB SQL equivalents of the queries in ``saltsieve.plans.messages``."""

from saltsieve.plans.shared_sql import (
    classify_messages,
    period_start,
    select_valid_views,
)

DECODED_VIEWS = f"""
    SELECT partition_id, msg_offset, platform, user_id, record_ts FROM {select_valid_views("view_messages")}
"""

INVALID_MESSAGES = f"""
    SELECT DISTINCT partition_id, msg_offset, fault AS reason, payload
    FROM {classify_messages("view_messages")}
    WHERE fault <> 'tombstone'
"""

RECOVERED_VIEWS = f"""
    SELECT DISTINCT partition_id, msg_offset, platform, user_id, unknown_fields
    FROM {classify_messages("view_messages")}
    WHERE fault = 'unknown_field' AND NOT is_nested
"""

FIRST_INVALID_MESSAGES = f"""
    WITH messages AS (
        SELECT *, min(msg_offset) FILTER (fault IS NOT NULL) OVER (PARTITION BY partition_id)
            AS stop_offset
        FROM (SELECT DISTINCT partition_id, msg_offset, fault FROM {classify_messages("dedup_messages")})
    )
    SELECT partition_id, stop_offset,
        max(if(fault = 'tombstone', fault, 'invalid')) FILTER (msg_offset = stop_offset) AS reason,
        count(*) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS views_before,
        count(fault) AS bad_count
    FROM messages
    GROUP BY partition_id, stop_offset
"""

DELIVERY_RECONCILIATION = f"""
    WITH deliveries AS (
        SELECT 'view_messages' AS source, * FROM view_messages
        UNION ALL
        SELECT 'dedup_messages' AS source, * FROM dedup_messages
    ), messages AS (
        SELECT source, partition_id, msg_offset, arrived_at, fault, count(*) AS copies
        FROM {classify_messages("deliveries")}
        GROUP BY ALL
    )
    SELECT source, {period_start("arrived_at", 3_600_000)} AS hour_start,
        count(*) FILTER (fault IS NULL) AS stored_count,
        count(*) FILTER (fault = 'tombstone') AS tombstone_count,
        count(*) FILTER (fault <> 'tombstone') AS invalid_count,
        sum(copies - 1)::BIGINT AS redelivered_count
    FROM messages
    GROUP BY ALL
"""

FIRST_MESSAGE_PER_SEND = """
    SELECT partition_id, msg_offset, arrived_at, count(*) OVER send AS copy_count
    FROM (SELECT DISTINCT * FROM view_messages)
    WINDOW send AS (PARTITION BY msg_key, payload, record_ts)
    QUALIFY row_number() OVER (send ORDER BY arrived_at, partition_id, msg_offset) = 1
"""

MISPARTITIONED_USERS = f"""
    SELECT user_id, count(*) AS view_count, count(DISTINCT partition_id) AS partition_count,
        count(*) FILTER (msg_key IS DISTINCT FROM encode(user_id)) AS wrong_key_count
    FROM (
        SELECT DISTINCT partition_id, msg_offset, msg_key, user_id FROM {select_valid_views("dedup_messages")}
    )
    GROUP BY user_id
    HAVING partition_count > 1 OR wrong_key_count > 0
"""

PARTITION_LOAD = """
    WITH loads AS (
        SELECT partition_id, count(*) AS message_count FROM view_messages GROUP BY partition_id
    ), leaders AS (
        SELECT partition_id, msg_key, count(*) AS key_count
        FROM view_messages
        WHERE msg_key IS NOT NULL
        GROUP BY partition_id, msg_key
        QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY key_count DESC, msg_key) = 1
    )
    SELECT partition_id, message_count, message_count / avg(message_count) OVER () AS load_ratio,
        msg_key AS top_key, coalesce(key_count, 0) AS top_key_count
    FROM loads LEFT JOIN leaders USING (partition_id)
"""
