"""Tests for the CLI, run against the shared Spark session."""

from __future__ import annotations

import pytest

from capweave import cli
from capweave.plans.catalog import get_all_jobs
from tests.support import assert_rows_equal, day


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert all(f"{name}\n    " in listing for name in get_all_jobs())


def test_run_applies_settings_and_writes_output(spark, awkward_dir, tmp_path):
    setting_args = [
        "--set",
        'columns=["date"]',
        "--set",
        "start=1990-04-01",
        "--set",
        "end=1990-04-30",
    ]
    output_dir = str(tmp_path / "april")
    path_args = ["--source", awkward_dir, "--output", output_dir]
    cli.main(["run", "price_window_extract", *path_args, *setting_args])
    assert_rows_equal(spark.read.parquet(output_dir).distinct(), [(day("1990-04-30"),)])


def test_run_rejects_unknown_setting(awkward_dir):
    with pytest.raises(SystemExit, match="link_extract has no setting colour"):
        cli.main(
            ["run", "link_extract", "--source", awkward_dir, "--set", "colour=red"]
        )


def test_build_prints_output_tables(awkward_dir, tmp_path, capsys):
    cli.main(
        [
            "build",
            "--source",
            awkward_dir,
            "--data",
            str(tmp_path),
            "--end",
            "1990-12-31",
        ]
    )
    assert "index_approximations" in capsys.readouterr().out
