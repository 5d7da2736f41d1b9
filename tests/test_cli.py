import re
from pathlib import Path

import pytest

from chargelake import cli
from chargelake.jobs import discover_jobs
from tests.support import values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_options_are_parsed_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["star_batch_restart", "data", "--runs", "3"]).runs == 3
    assert (
        parse(["stream_star_load", "data", "--files-per-batch", "5"]).files_per_batch
        == 5
    )
    assert parse(["stage_address_parts", "data", "--no-keep-parts"]).keep_parts is False


def test_result_is_previewed_or_saved_in_full(spark, odd_dir, lake, capsys):
    cli.main(["setting_summary", odd_dir, "--output-dir", lake])
    assert "avg_cash_price" in capsys.readouterr().out
    cli.main(
        [
            "code_trace_layers",
            odd_dir,
            "--codes",
            "10060",
            "00000",
            "--save-result",
            f"{lake}/trace",
        ]
    )
    assert (
        values(spark.read.parquet(f"{lake}/trace"), "cpt_code")
        == ["00000"] * 4 + ["10060"] * 4
    )


def test_readme_lists_every_job():
    documented_names = set(
        re.findall(
            r"`(\w+)`",
            (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8"),
        )
    )
    assert discover_jobs().keys() <= documented_names
