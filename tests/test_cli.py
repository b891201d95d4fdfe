"""Tests for the command-line interface and its documentation."""

from pathlib import Path

import pytest
from tillroll import cli
from tillroll.plans.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_words or f"`{name}`" not in readme
    ] == []


def test_rounds_shares_and_correlations_for_display(worked_shop, capsys):
    cli.main(["segment_shares", worked_shop])
    cli.main(["lagged_correlation", worked_shop])
    stdout = capsys.readouterr().out
    assert "33.3%|" in stdout and " 0.98|" in stdout


def test_rejects_malformed_conf_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["daily_revenue", "anywhere", "--conf", "no-value"])
    assert "expected KEY=VALUE" in capsys.readouterr().err
