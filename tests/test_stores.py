"""Store contract tests, run against Parquet and an embedded Derby database."""

from datetime import date
from functools import partial

import pytest

from memberflow.errors import StateConflictError
from memberflow.sinks.jdbc_store import JdbcConfig, JdbcStore
from memberflow.sinks.parquet_store import ParquetStore
from memberflow.sinks.store import TableChange, Table
from tests.support import make_df, to_utc_datetime, collect_sorted

COUNTS = Table("counts", {"name": "string", "cnt": "bigint"}, key=["name"])
JOURNAL = Table("journal", {"name": "string", "cnt": "bigint"})


@pytest.fixture
def database(tmp_path):
    return JdbcConfig(f"jdbc:derby:memory:{tmp_path};create=true")


@pytest.fixture(params=["parquet", "jdbc"])
def open_store(request, spark, tmp_path, database):
    if request.param == "parquet":
        return partial(ParquetStore, spark, str(tmp_path / "store"))
    return partial(JdbcStore, spark, database, "job")


@pytest.fixture
def change(spark):
    return lambda table, *rows, **options: TableChange(
        table, make_df(spark, rows, **table.columns), **options
    )


def test_commit_upserts_keyed_tables_and_appends_to_unkeyed_tables(open_store, change):
    store = open_store()
    assert not store.holds(COUNTS) and collect_sorted(store.read(COUNTS)) == []
    store.commit(
        [
            change(COUNTS, ("a", 5), ("A", 6), ("", 7)),
            change(JOURNAL, ("x", 1), ("x", 1)),
        ]
    )
    store.commit(
        [change(COUNTS, ("a", 1), ("南'_", 2)), change(JOURNAL, ("x", 1))], mark=3
    )

    reopened_store = open_store()
    assert collect_sorted(reopened_store.read(COUNTS)) == [
        ("", 7),
        ("A", 6),
        ("a", 1),
        ("南'_", 2),
    ]
    assert collect_sorted(reopened_store.read(JOURNAL)) == [("x", 1)] * 3
    assert reopened_store.notes == {"mark": 3}


def test_skips_replayed_batch_after_restart(open_store, change):
    outcomes = [
        open_store().commit_once("batch", batch_id, [change(JOURNAL, ("x", batch_id))])
        for batch_id in (0, 0, 1, 0)
    ]
    assert outcomes == [True, False, True, False]
    assert collect_sorted(open_store().read(JOURNAL)) == [("x", 0), ("x", 1)]


def test_failed_commit_leaves_store_unchanged(spark, open_store, change):
    store = open_store()
    store.seed(change(COUNTS, ("a", 1)))
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('lost') AS string) AS name", "id AS cnt"
    )
    with pytest.raises(Exception, match="lost"):
        store.commit_once(
            "batch", 0, [change(COUNTS, ("a", 2)), TableChange(JOURNAL, failing_df)]
        )

    assert collect_sorted(open_store().read(COUNTS)) == [("a", 1)]
    assert store.commit_once("batch", 0, [change(COUNTS, ("a", 3))])
    assert collect_sorted(open_store().read(COUNTS)) == [("a", 3)]


def test_expires_rows_and_deletes_keys_below_floor(open_store, change):
    store = open_store()
    store.commit(
        [change(COUNTS, ("a", 5), ("b", 5)), change(JOURNAL, ("old", 1), ("kept", 5))]
    )
    store.commit(
        [
            change(COUNTS, ("a", 0), floor=("cnt", 1)),
            change(JOURNAL, ("stale", 4), floor=("cnt", 5)),
        ]
    )
    assert collect_sorted(open_store().read(COUNTS)) == [("b", 5)]
    assert collect_sorted(open_store().read(JOURNAL)) == [("kept", 5)]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("timestamp", [to_utc_datetime(0.000001), to_utc_datetime(0.000002)]),
        ("date", [date(1970, 1, 2), date(1970, 1, 3)]),
    ],
)
def test_withdraw_deletes_rows_at_or_above_threshold_and_replace_overwrites_table(
    open_store, change, kind, values
):
    table, store, (low, high) = (
        Table("dated", {"name": "string", "due": kind}),
        open_store(),
        values,
    )
    store.commit([change(table, ("a", None), ("b", low), ("c", high))])
    store.commit([change(table, ("d", high), withdraw=("due", 2))])
    assert collect_sorted(open_store().read(table)) == [
        ("a", None),
        ("b", low),
        ("d", high),
    ]
    store.commit([change(table, ("e", low), replace=True)])
    assert collect_sorted(open_store().read(table)) == [("e", low)]


def test_upsert_matches_keys_exactly_regardless_of_length(open_store, change):
    names = ["u", "U", "u ", "x" * 300, "x" * 300 + "y", "😀" * 5000, "😀" * 5000 + "y"]
    store = open_store()
    store.commit(
        [change(table, *((name, 1) for name in names)) for table in (COUNTS, JOURNAL)]
    )
    store.commit([change(COUNTS, ("u", 2), (names[3], 2), (names[5], 2))])
    counts = collect_sorted(store.read(COUNTS))
    assert counts[:5] == [("U", 1), ("u", 2), ("u ", 1), (names[3], 2), (names[4], 1)]
    assert sorted(count for _, count in counts[5:]) == [1, 2] and store.read(
        JOURNAL
    ).count() == len(names)


def test_commit_from_stale_writer_raises_conflict(open_store, change):
    open_store().seed(change(COUNTS, ("a", 1)))
    stale_store = open_store()
    current_store = open_store()
    current_store.commit([change(COUNTS, ("a", 2))])
    with pytest.raises(StateConflictError):
        stale_store.commit([change(COUNTS, ("a", 3))])
    assert collect_sorted(open_store().read(COUNTS)) == [("a", 2)]


def test_rolls_back_transaction_on_partial_failure(spark, database, change):
    store = JdbcStore(spark, database, "job")
    with pytest.raises(Exception, match="duplicate key"):
        store.commit(
            [change(JOURNAL, ("x", 1)), change(COUNTS, ("twice", 1), ("twice", 2))],
            mark=1,
        )
    reopened_store = JdbcStore(spark, database, "job")
    assert (
        reopened_store.notes == {}
        and collect_sorted(reopened_store.read(JOURNAL)) == []
    )


def test_deduplicates_rows_staged_twice_by_task_retry(spark, database, change):
    class RetryingStore(JdbcStore):
        def _load(self, df, *destination):
            super()._load(df.union(df), *destination)

    store = RetryingStore(spark, database, "job")
    store.commit([change(JOURNAL, ("x", 1), ("x", 1)), change(COUNTS, ("a", 1))])
    assert collect_sorted(store.read(JOURNAL)) == [("x", 1), ("x", 1)]
    assert collect_sorted(store.read(COUNTS)) == [("a", 1)]


def test_jdbc_config_repr_hides_credentials():
    # The password is made up for the test.
    assert "opensesame" not in repr(
        JdbcConfig("jdbc:derby:unused", {"password": "opensesame"})
    )


def test_compacts_commits_and_preserves_files_from_previous_run(
    spark, tmp_path, change
):
    ParquetStore(spark, str(tmp_path)).seed(change(COUNTS, ("first", 1), ("doomed", 1)))
    previous_run_paths = set(tmp_path.glob("*/*"))

    store = ParquetStore(spark, str(tmp_path), fold_at=2, keep_commits=2)
    for i in range(1, 13):
        count_row = ("doomed", 0) if i == 9 else (f"key{i % 3}", i)
        store.commit(
            [change(COUNTS, count_row, floor=("cnt", 1)), change(JOURNAL, ("x", i))]
        )

    assert collect_sorted(store.read(COUNTS)) == [
        ("first", 1),
        ("key0", 12),
        ("key1", 10),
        ("key2", 11),
    ]
    assert collect_sorted(store.read(JOURNAL)) == [("x", i) for i in range(1, 13)]
    assert len(list(tmp_path.glob("journal/*"))) <= 6
    assert previous_run_paths <= set(tmp_path.glob("*/*"))
