"""Tests that the README examples run as written."""

import re

import pytest

from tests.support import assert_same_rows, run_named_sql, collect_sorted_tuples
from vaultloom.queries.__main__ import main
from vaultloom.queries.catalogue import get_all_jobs


def test_cli_runs_job_and_writes_output(spark, small_folder, tmp_path):
    main(["refund_reasons", small_folder, "--output", str(tmp_path / "report")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")),
        run_named_sql(small_folder, "refund_reasons"),
    )


def test_cli_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text
        for name, job in get_all_jobs().items()
    )
