"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from tallyloom import cli
from tests.support import collect_sorted_rows, read_output_table


def test_options_are_parsed_using_job_parameter_types():
    args = cli.build_parser().parse_args(
        [
            "amounts_in_range_on_dates",
            "--input",
            "in",
            "--above",
            "1.5",
            "--dates",
            "2015-04-29",
            "2018-07-20",
        ]
    )
    assert (args.above, args.dates) == (
        Decimal("1.5"),
        [date(2015, 4, 29), date(2018, 7, 20)],
    )
    assert "below" not in args


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.JOBS_BY_NAME:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_job_accepts_json_rule_table_and_writes_result(spark, awkward_dir, output_dir):
    tiers = '{"1": ["Flat", 100, 0.5]}'
    cli.main(
        [
            "insurance_pricing",
            "--input",
            awkward_dir,
            "--output",
            output_dir,
            "--tiers",
            tiers,
        ]
    )
    result = read_output_table(spark, output_dir, "results/insurance_pricing")
    assert collect_sorted_rows(result.select("client_id", "category", "price")) == [
        (11, "Flat", 130),
        (12, "Flat", 130),
    ]


def test_prints_result_when_output_is_omitted(spark, awkward_dir, capsys):
    cli.main(
        ["transaction_id_search", "--input", awkward_dir, "--pattern", "HALF-cent-_"]
    )
    assert "half-cent-2" in capsys.readouterr().out
