"""The command-line runner."""

from __future__ import annotations

from tollgate.__main__ import available_jobs, main


def test_lists_table_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "vendor_market_share" in listed and "contest_leaderboard" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_to_parquet(spark, sf_dir, tmp_path):
    out = str(tmp_path / "peak")
    assert main(["run", "peak_hours", sf_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 24


def test_unknown_job(capsys, sf_dir):
    assert main(["run", "no_such_job", sf_dir]) == 2


def test_explain_prints_the_plan(spark, sf_dir, capsys):
    assert main(["explain", "fare_by_vendor", sf_dir]) == 0
    assert "PushedFilters" in capsys.readouterr().out
