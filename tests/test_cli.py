"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from shelflens import cli
from tests.support.checks import assert_dataframe_rows


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


def test_job_accepts_options_and_saves_result(spark, awkward, tmp_path):
    run(
        spark,
        "search_one_text",
        awkward.folder,
        "--query",
        "blue boots",
        "--k",
        "5",
        "--save",
        f"{tmp_path}/hits",
    )
    hits_df = spark.read.parquet(f"{tmp_path}/hits").drop("bs64")
    assert_dataframe_rows(
        hits_df, None, awkward.corpus.ranking(awkward.encode("blue boots"), 5)
    )


def test_streaming_job_accepts_files_per_batch_and_prints_result(
    spark, open_shop, capsys
):
    run(
        spark,
        "stream_current_stock",
        open_shop("lone").folder,
        "--files-per-batch",
        "1",
    )
    assert "in stock" in capsys.readouterr().out


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert (
            capsys.readouterr().out.startswith(f"usage: shelflens {job}")
            and job in parser.format_help()
        )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert cli.discover_jobs().keys() <= set(re.findall(r"`(\w+)`", readme))
