"""Tests for the command-line interface."""

from datetime import date

import pandas as pd
import pytest

from shelfcast.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_report_is_written_printed_and_exported(chain_dir, chain_output, capsys):
    assert (
        main(
            [
                "next_step_features",
                "--input",
                chain_dir,
                "--output",
                chain_output,
                "--csv",
                "--show",
                "1",
            ]
        )
        == 0
    )
    report_pdf = pd.read_parquet(f"{chain_output}/reports/next_step_features")
    assert len(report_pdf) == 11
    assert "rolling_median_7" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options, message",
    [(["--strict"], "'dates'"), (["--horizon-days", "0"], "horizon_days")],
)
def test_failed_job_logs_error_and_returns_exit_code_one(
    chain_dir, tmp_path, caplog, options, message
):
    assert (
        main(["full_run", "--input", chain_dir, "--output", str(tmp_path), *options])
        == 1
    )
    assert message in caplog.text
