"""Test the command-line interface."""

import inspect

import pytest

from heritally import cli, schemas
from heritally.session import session_settings


def test_command_options_match_job_signatures():
    for job, parameters in (cli.BATCH_JOBS | cli.STREAMING_JOBS).values():
        signature = inspect.signature(job).parameters
        required = {
            name
            for name, parameter in signature.items()
            if parameter.default is parameter.empty
        }
        assert (
            required - {"spark", "settings", "output_dir"}
            <= set(parameters.split())
            <= set(signature)
        )


def test_prints_help_and_query_list(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    cli.main(["queries"])
    stdout = capsys.readouterr().out
    assert "windowed-leaderboard" in stdout and "photo_coverage_by_region" in stdout


def test_query_result_is_written_and_printed(spark, sample_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "photo_coverage_by_region",
            "--tables",
            sample_dir,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == 27
    assert "percentage" in capsys.readouterr().out


def test_export_files_are_ingested_and_streamed(spark, sample_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        ",".join(schemas.UPLOAD_FILE.names),
        "a.jpg,Ann,2022-10-01,80-1;80-2" + "," * 11,
        "b.jpg,Bo",
    ]
    (input_dir / "export.csv").write_text("\n".join(lines))
    output_args = ["--output", f"{tmp_path}/out"]

    cli.main(["ingest-upload-files", "--lines", str(input_dir), *output_args])
    path_args = [
        "--input",
        str(input_dir),
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        *output_args,
    ]
    gazetteer_args = ["--gazetteer", f"{sample_dir}/populated_places.parquet"]
    cli.main(
        [
            "cumulative-leaderboard",
            *path_args,
            *gazetteer_args,
            "--until-idle",
            "--files-per-batch",
            "1",
        ]
    )

    quarantine = spark.read.parquet(f"{tmp_path}/out/checked/verdict=quarantine")
    assert quarantine.select("line_no", "status").collect() == [(3, "short")]
    leaderboard = spark.read.parquet(f"{tmp_path}/out/cumulative")
    assert leaderboard.select("author", "monuments_pictured").collect() == [("Ann", 2)]


@pytest.mark.parametrize("option", [[], ["--csv-option", "multiLine", "false"]])
def test_disabling_multiline_makes_csv_splittable(spark, tmp_path, option):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        ",".join(schemas.UPLOAD_FILE.names),
        *["a.jpg,Ann,2022-10-01,80-391-0001" + "," * 11] * 300,
    ]
    (input_dir / "export.csv").write_text("\n".join(lines))
    stream_args = [
        "pairs-archive",
        "--input",
        str(input_dir),
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--until-idle",
    ]

    for command in (["validate-uploads", "--uploads", str(input_dir)], stream_args):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
            cli.main([*command, "--output", f"{tmp_path}/{command[0]}", *option])
        part_files = [
            str(file) for file in (tmp_path / command[0]).rglob("part-*.parquet")
        ]
        assert len(part_files) == (4 if option else 1)
        assert spark.read.parquet(*part_files).count() == 300
