"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

MESSAGES_SCHEMA = (
    "msg_offset bigint, partition_id bigint, topic string, msg_key binary, payload binary, "
    "record_ts timestamp, ts_type int, arrived_at timestamp"
)

PAGE_VIEWS_SCHEMA = "view_id bigint, platform string, user_id string, viewed_at timestamp, arrived_at timestamp"

PARTIALS = (
    "partial_id bigint, salted_key string, window_start bigint, window_end bigint, "
    "view_count int, user_ids array<string>, arrived_at timestamp"
)

SEEN_VIEWS_SCHEMA = "user_id string, platform string, seen_at timestamp"

COMMITS_SCHEMA = (
    "commit_id bigint, reader_group string, topic string, partition_id bigint, "
    "next_offset bigint, committed_at timestamp"
)

REPAIRS_SCHEMA = (
    "repair_id bigint, partition_id bigint, msg_offset bigint, payload binary, "
    "repaired_at timestamp"
)

# ts is stored without a time zone; declaring it as timestamp reads it as UTC in any session.
EVENTS_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string"

MESSAGE_LOG_TABLES = ("view_messages", "dedup_messages")

SCHEMAS_BY_TABLE = {
    "view_messages": MESSAGES_SCHEMA,
    "dedup_messages": MESSAGES_SCHEMA,
    "page_views": PAGE_VIEWS_SCHEMA,
    "view_partials": PARTIALS,
    "seen_views": SEEN_VIEWS_SCHEMA,
    "reader_commits": COMMITS_SCHEMA,
    "message_repairs": REPAIRS_SCHEMA,
    "events": EVENTS_SCHEMA,
}

# Deduplication keys for users, page views and redelivered messages.
USER_KEY = ("user_id",)
RECORD_KEY = ("platform", "user_id")
MESSAGE_ID = ("partition_id", "msg_offset")

# Sort keys that define the stream order of messages and decoded views.
MESSAGE_ORDER = ("arrived_at", "partition_id", "msg_offset")
VIEW_ORDER = ("arrived_at", "view_id")
