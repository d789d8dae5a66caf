"""Test data builders and result comparison helpers. All users and phone numbers are synthetic."""

import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from memberflow.definitions import get_reference_query
from memberflow.schemas import INPUT_TABLES

# The start of 2024-05-01 in Asia/Shanghai, in epoch seconds.
MIDNIGHT = 1_714_492_800
DAY = 86_400

NORTH_IP = "10.0.0.1"
SOUTH_IP = "10.1.0.1"
NOWHERE_IP = "192.0.2.1"
TWO_REGIONS = [
    {"ip_start": 0x0A000000, "ip_end": 0x0A00FFFF, "region": "North"},
    {"ip_start": 0x0A010000, "ip_end": 0x0A01FFFF, "region": "South"},
]

# Disable broadcast joins regardless of table size.
NO_BROADCAST_CONF = {
    "spark.memberflow.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DEFAULT_EVENT = {
    "uid": "u1",
    "user_name": "alice",
    "gender": "F",
    "level": 1,
    "is_vip": 0,
    "os": "ios",
    "channel": "organic",
    "net_config": "wifi",
    "ip": NORTH_IP,
    "phone": "23812345678",
    "video_id": 7,
    "video_length": 300,
    "start_video_time": 0,
    "end_video_time": 0,
    "version": "1.0",
    "event_key": "completeOrder",
    "event_time": MIDNIGHT,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(seconds=epoch_seconds)


def make_log_line(**fields) -> str:
    """Build the log line for a valid order event, overriding the given fields."""
    return "\t".join(str(value) for value in {**_DEFAULT_EVENT, **fields}.values())


def make_message(
    payload, offset, arrival_time=MIDNIGHT, partition=0, topic="app_log"
) -> dict:
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    position = {"topic": topic, "partition_id": partition, "msg_offset": offset}
    return {
        **position,
        "arrival_ts": to_utc_datetime(arrival_time),
        "payload": payload_bytes,
    }


def make_messages(*payloads) -> list[dict]:
    return [make_message(payload, offset) for offset, payload in enumerate(payloads)]


def make_archive_rows(*overrides: dict) -> list[dict]:
    """Build one archived order per dict of field overrides, with sequential IDs."""
    return [
        {"action_id": action_id, **_DEFAULT_EVENT, **fields}
        for action_id, fields in enumerate(overrides)
    ]


def _to_arrow_table(rows: list[dict], columns: dict[str, str]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
        ),
    )


def make_df(spark, rows, /, **columns: str):
    """Create a DataFrame from tuples, with the schema given as name="type" keyword arguments."""
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(columns, row)) for row in rows], columns)
    )


def add_rows(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_draft"
    pq.write_table(_to_arrow_table(rows, INPUT_TABLES[table_name]), staging_path)
    staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except ip_ranges, which defaults to two regions."""
    for table_name in INPUT_TABLES:
        add_rows(
            data_dir,
            table_name,
            {"ip_ranges": TWO_REGIONS, **tables}.get(table_name, []),
        )
    return str(data_dir)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        return [(value is not None, value) for value in row]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples(df.toArrow())


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(data_dir, query))


def assert_matches_sql_definition(result_df, job, data_dir: str) -> int:
    """Assert that a result matches the job's reference query and return the row count."""
    expected_table = run_sql(data_dir, get_reference_query(job))
    assert result_df.columns == expected_table.column_names
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in _to_sorted_tuples(expected_table)
    ]
    assert collect_sorted(result_df) == expected_rows
    return len(expected_rows)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def changed_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
