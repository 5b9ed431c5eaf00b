"""Tests for the corpus reports CLI."""

import pytest
from pyspark.errors import AnalysisException

from heritally.llm import cli, queries
from tests.support import to_multiset


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(report.__name__ in stdout for report in cli.REPORTS)


def test_writes_report_and_refuses_to_overwrite(spark, sample_dir, tmp_path):
    argv = [
        "repetition_quality",
        "--tables",
        sample_dir,
        "--output",
        f"{tmp_path}/report",
    ]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert to_multiset(spark.read.parquet(argv[-1])) == to_multiset(
        queries.repetition_quality(spark, sample_dir)
    )
