"""Test the command-line interface and temporary path resolution."""

import signal
from datetime import date
from types import SimpleNamespace

import pytest

from memberflow.cli import build_parser, main
from memberflow.streaming.control import stop_requests
from memberflow.workspace import new_temp_path, shared_root
from tests.support import make_log_line, make_messages, collect_sorted


def test_batch_job_accepts_arguments_as_cli_options(
    spark, make_tables, tmp_path, capsys
):
    data_dir = make_tables(behavior_log=make_messages(make_log_line()))
    main(
        [
            "daily_orders_by_region_all",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "out"),
            "--zone",
            "UTC",
        ]
    )
    assert "2024-04-30" in capsys.readouterr().out
    assert (tmp_path / "out" / "dt=2024-04-30").is_dir()


def test_streaming_job_saves_result(spark, make_tables, tmp_path):
    path_args = [f"--{name}={tmp_path / name}" for name in ("state", "output", "save")]
    main(
        [
            "daily_events_by_region",
            "--data",
            make_tables(behavior_log=make_messages(make_log_line())),
            *path_args,
            "--show=0",
        ]
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "save"))) == [
        (date(2024, 5, 1), "North", 1)
    ]


def test_sigterm_or_stop_file_requests_shutdown(spark, tmp_path):
    with stop_requests(spark, str(tmp_path)) as stop_event:
        assert not stop_event.is_set()
        signal.raise_signal(signal.SIGTERM)
        assert stop_event.is_set()
    with stop_requests(spark, str(tmp_path)) as stop_event:
        (tmp_path / "STOP").touch()
        assert stop_event.is_set()


def test_streaming_job_requires_state_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["daily_orders_by_region", "--data", "d", "--output", "o"]
        )
    assert "--state" in capsys.readouterr().err.splitlines()[-1]


def test_parser_converts_option_types_and_lists_jobs_in_help():
    parser = build_parser()
    args = parser.parse_args(
        [
            "video_recommendations",
            "--data",
            "d",
            "--cutoff",
            "2025-01-02",
            "--count",
            "3",
        ]
    )
    assert (args.cutoff, args.count) == (date(2025, 1, 2), 3)
    assert "consumer_lag" in parser.format_help()


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "label").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/label-"
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=fake_sc, conf={}))
