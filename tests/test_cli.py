"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from lapsewise.cli import build_parser, main
from lapsewise.jobs import all_jobs
from tests.helpers import assert_same_rows, run_sql_definition, read_parquet_records


def parse(job: str, options: str):
    return build_parser().parse_args([job, "--data-dir", "tables", *options.split()])


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        help_text = capsys.readouterr().out
        assert "--data-dir" in help_text and job.__doc__.split()[0] in help_text
        assert name in parser.format_help()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_cli_saves_and_prints_job_result(spark, awkward_dir, out, capsys):
    main(["payment_totals", "--data-dir", awkward_dir, "--save", str(out)])
    assert "net_discount" in capsys.readouterr().out
    assert_same_rows(
        read_parquet_records(spark, out),
        run_sql_definition(awkward_dir, "payment_totals"),
    )
