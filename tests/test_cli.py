"""Tests for CLI commands, their output and their exit codes."""

from __future__ import annotations

import pytest

from orderloom.cli import main
from orderloom.jobs import JOBS
from tests.compare import collect_rows
from tests.shop import write_shop


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_refresh_stops_at_failed_stage(run, tmp_path, capsys):
    assert run("refresh --input @raw --output @out") == 1
    assert "*customers*.csv" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()

    write_shop(tmp_path / "raw", orphans=False)
    assert run("refresh --input @raw --output @out --month 2018-8") == 1
    assert not (tmp_path / "out").exists()

    assert run("refresh --input @raw --output @out") == 0
    assert (tmp_path / "out" / "reports" / "monthly_report_2018-03").exists()
    assert run("load --processed @out/processed --warehouse @out/warehouse") == 0

    query = "SELECT sum(revenue) AS all_time FROM monthly_kpis"
    assert main(["sql", "--warehouse", f"{tmp_path}/out/warehouse", query]) == 0
    assert "180.75" in capsys.readouterr().out.partition("all_time")[2]


def test_job_runs_with_parameters(spark, run, tmp_path, capsys):
    write_shop(tmp_path / "raw")
    assert (
        run(
            "run top_sellers --input @raw --output @out --set month=2018-01 --set limit=1"
        )
        == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "out" / "results" / "top_sellers"))
    assert collect_rows(result_df) == [("2018-01", "SELL-000001", 120.5, 1, 2)]
    assert run("run top_sellers --input @raw --output @out --set colour=red") == 1
    assert "no parameter colour" in capsys.readouterr().err


def test_every_job_is_listed_with_a_summary(capsys):
    assert main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(len(line.split()) > 5 for line in lines)
