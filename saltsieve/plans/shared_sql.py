"""SQL fragments shared by the DuckDB reference queries."""

# Grouping key for a view's platform; a missing platform is counted under 'null'.
COALESCED_PLATFORM = "coalesce(platform, 'null')"

# Distinct-user aggregates. A null user ID counts as one user.
USER_LIST = "list_sort(list(DISTINCT user_id), 'ASC', 'NULLS FIRST')"
USER_COUNT = "count(DISTINCT [user_id])"

# The latest committed offset for each consumer group and partition.
LATEST_COMMITTED_OFFSETS = """(
    SELECT reader_group, topic, partition_id, next_offset
    FROM reader_commits
    QUALIFY row_number() OVER (
        PARTITION BY reader_group, topic, partition_id ORDER BY committed_at DESC, commit_id DESC
    ) = 1
)"""


def floor_to(expr: str, step: int | str) -> str:
    """Return SQL that floors ``expr`` to a multiple of ``step``, including negative values."""
    return f"(({expr}) - (({expr}) % {step} + {step}) % {step})"


def period_start(timestamp: str, length_ms: int = 10_000) -> str:
    """Return SQL for the start of a timestamp's epoch-aligned period, in epoch milliseconds."""
    return f"({floor_to(f'epoch_us({timestamp})', length_ms * 1_000)} // 1000)"


def portable_hash(expr: str) -> str:
    """Return SQL for the first 32 bits of a string's MD5; null hashes as the empty string."""
    return f"('0x' || md5(coalesce({expr}, ''))[:8])::BIGINT"


def classify_messages(table: str) -> str:
    """Return SQL adding ``platform``, ``user_id``, ``unknown_fields`` and ``fault`` to messages."""
    return f"""(
        SELECT *,
            json_extract_string(doc, '$.platform') AS platform,
            json_extract_string(doc, '$.userId') AS user_id,
            list_sort(list_distinct(
                [name FOR name IN json_keys(doc) IF name NOT IN ('platform', 'userId')]
            )) AS unknown_fields,
            list_has_any(
                [json_type(doc, '$.platform'), json_type(doc, '$.userId')], ['OBJECT', 'ARRAY']
            ) AS is_nested,
            CASE
                WHEN payload IS NULL THEN 'tombstone'
                WHEN body IS NULL THEN 'not_utf8'
                WHEN doc IS NULL THEN 'not_json'
                WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                WHEN len(unknown_fields) > 0 THEN 'unknown_field'
                WHEN is_nested THEN 'nested_value'
            END AS fault
        FROM (
            SELECT *, CASE WHEN json_valid(body) THEN body END AS doc
            FROM (SELECT *, try(decode(payload)) AS body FROM {table})
        )
    )"""


def select_valid_views(table: str) -> str:
    """Return SQL selecting the messages that decode to valid page views."""
    return f"(SELECT * FROM {classify_messages(table)} WHERE fault IS NULL)"


def filter_to_closed_windows(views: str, clock: str | None = None) -> str:
    """Return SQL selecting the views whose window ends at or before the watermark.

    The watermark is the latest arrival time in the ``clock`` relation (by default, ``views``).
    """
    return f"""(
        SELECT {period_start("arrived_at")} AS window_start, window_start + 10000 AS window_end,
            {COALESCED_PLATFORM} AS platform, user_id
        FROM {views}
        WHERE window_end * 1000 <= (SELECT epoch_us(max(arrived_at)) FROM {clock or views})
    )"""
