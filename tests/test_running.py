"""Tests for the CLI and Spark session helpers."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest

from subscriber_mart import cli
from subscriber_mart.catalog import JOBS
from subscriber_mart.session import materialize, run_concurrently, get_shared_dir
from tests.support import SimulatedOutage, jan_timestamp, raise_outage, jan, rows


def test_cli_converts_options_to_job_parameter_types():
    arguments = (
        "daily_refresh --lake-dir L --warehouse-dir W --run-time 2024-01-31T09:30Z"
    )
    options = cli.build_parser().parse_args(
        [*arguments.split(), "--markets", "FIXED", "PREPAID"]
    )
    assert (options.run_time, options.deadline) == (jan_timestamp(31, "09:30"), "15:00")
    assert options.markets == ["FIXED", "PREPAID"]


def test_cli_requires_warehouse_dir_and_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fixed_view", "--lake-dir", "L"])
    assert "required: --warehouse-dir, --run-date" in capsys.readouterr().err


def test_cli_writes_result_to_output_path(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    lake.add_snapshot("FIXED", jan(3), {1: {}})
    output_path = str(tmp_path / "result")
    options = [
        "--lake-dir",
        lake.root,
        "--run-date",
        "2024-01-05",
        "--output",
        output_path,
    ]
    cli.main(["snapshot_fallback", *options])
    assert rows(spark.read.parquet(output_path), "subscriber_id", "stale_days") == [
        (1, 2)
    ]


def test_readme_lists_every_job():
    readme = Path(__file__).parent.with_name("README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = Event()

    def run_slow_step() -> None:
        finished.wait(0.3)
        finished.set()

    with pytest.raises(SimulatedOutage):
        run_concurrently(spark, raise_outage, run_slow_step)
    assert finished.is_set()
