"""Input table schemas and the event names used by the service."""

from collections.abc import Mapping

# The fields of a log line, in payload order.
EVENT_FIELDS = {
    "uid": "string",
    "user_name": "string",
    "gender": "string",
    "level": "int",
    "is_vip": "int",
    "os": "string",
    "channel": "string",
    "net_config": "string",
    "ip": "string",
    "phone": "string",
    "video_id": "int",
    "video_length": "int",
    "start_video_time": "bigint",
    "end_video_time": "bigint",
    "version": "string",
    "event_key": "string",
    "event_time": "bigint",
}

# Values of event_key.
ORDER_EVENT = "completeOrder"
PAGE_VISIT_EVENT = "enterOrderPage"
VIDEO_VIEW_EVENT = "watchVideo"
QUIZ_EVENT = "takeQuiz"
BROWSE_EVENT = "browseCourse"

# Fallback province for IP addresses that cannot be geolocated (Chinese for "unknown").
UNKNOWN_REGION = "未知"

POSITION_SCHEMA = {"topic": "string", "partition_id": "bigint", "msg_offset": "bigint"}
TOPIC_PARTITION_KEY = ["topic", "partition_id"]
DAY_PROVINCE_KEY = ["dt", "province"]

MESSAGE_SCHEMA = {
    **POSITION_SCHEMA,
    "arrival_ts": "timestamp",
    "msg_key": "string",
    "payload": "binary",
}
LEDGER_SCHEMA = {
    "consumer": "string",
    "topic": "string",
    "partition_id": "bigint",
    "next_offset": "bigint",
}
TOTALS_SCHEMA = {"dt": "date", "province": "string", "cnt": "bigint"}
IP_RANGE_SCHEMA = {"ip_start": "bigint", "ip_end": "bigint", "region": "string"}

INPUT_TABLES = {
    "behavior_log": MESSAGE_SCHEMA,
    "user_actions": {"action_id": "bigint", **EVENT_FIELDS, "video_id": "bigint"},
    "offset_ledger": LEDGER_SCHEMA,
    "vip_users": {"uid": "string", "joined_at": "timestamp"},
    "unpaid_alerts": {"uid": "string"},
    "ip_ranges": IP_RANGE_SCHEMA,
    "ip_range_updates": {"update_id": "bigint", **IP_RANGE_SCHEMA},
    "region_totals": TOTALS_SCHEMA,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
