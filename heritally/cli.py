"""Command-line interface. Master, memory and other Spark settings come from ``spark-submit`` or its defaults."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heritally.functions.times import DEFAULT_DELAY, DEFAULT_WINDOW
from heritally.jobs import history, intake, linking, upkeep
from heritally.plans.registry import all_queries
from heritally.schemas import Language, Level
from heritally.sinks.keyed_table import DEFAULT_BUCKETS
from heritally.sinks.parquet import preview, save
from heritally.sources import csv_files
from heritally.streaming import activity, archive, leaderboards, relinking, standings
from heritally.streaming.runtime import StreamSettings

# Maps each subcommand to its job function and the job parameters exposed as CLI options.
BATCH_JOBS = {
    "link-outcomes": (linking.store_link_outcomes, "catalog crosswalk gazetteer mode"),
    "ingest-upload-files": (intake.ingest_upload_files, "lines mode by_header"),
    "validate-uploads": (intake.validate_uploads, "uploads mode"),
    "validate-catalog": (intake.validate_catalog, "catalog gazetteer mode"),
    "merge-exports": (upkeep.merge_exports, "exports buckets"),
    "merge-catalog-edits": (upkeep.merge_catalog_edits, "catalog edits buckets"),
    "fill-catalog-images": (upkeep.fill_catalog_images, "catalog uploads mode"),
    "backfill-windows": (history.backfill_windows, "uploads gazetteer window language"),
    "summarize-windows": (history.summarize_windows, "uploads"),
}

STREAMING_JOBS = {
    "windowed-leaderboard": (
        leaderboards.start_windowed_leaderboard,
        "gazetteer window delay language",
    ),
    "cumulative-leaderboard": (
        leaderboards.start_cumulative_leaderboard,
        "gazetteer language",
    ),
    "exact-leaderboard": (standings.start_exact_leaderboard, ""),
    "first-photos": (standings.start_first_photos, "catalog"),
    "live-coverage": (standings.start_live_coverage, "linked"),
    "pairs-archive": (archive.start_pairs_archive, ""),
    "distinct-uploads": (archive.start_distinct_uploads, ""),
    "sliding-activity": (activity.start_sliding_activity, "delay"),
    "author-sessions": (activity.start_author_sessions, "delay"),
    "relink-edits": (relinking.start_relinking, "catalog crosswalk gazetteer language"),
}

_OPTIONS = {
    "window": {"default": DEFAULT_WINDOW, "help": "length of a window (%(default)s)"},
    "delay": {
        "default": DEFAULT_DELAY,
        "help": "how long to wait for late uploads (%(default)s)",
    },
    "language": {
        "default": Language.EN,
        "type": Language,
        "choices": list(Language),
        "help": "of area names",
    },
    "level": {
        "default": 1,
        "type": int,
        "choices": range(len(Level)),
        "help": "0 country to 4 settlement",
    },
    "mode": {
        "default": "errorifexists",
        "choices": ["errorifexists", "overwrite"],
        "help": "if output exists",
    },
    "by_header": {
        "action": "store_true",
        "help": "follow the header of files whose columns are reordered",
    },
    "buckets": {
        "default": DEFAULT_BUCKETS,
        "type": int,
        "help": "of a new keyed table (%(default)s)",
    },
}

_CSV_OPTION = {
    "action": "append",
    "default": [],
    "nargs": 2,
    "metavar": ("NAME", "VALUE"),
    "help": "for Spark's CSV reader; 'multiLine false' lets several tasks read a file without line breaks in values",
}

# Inputs that are read as CSV unless their path ends in ".parquet". All others are Parquet.
_CSV_READERS = {
    "catalog": partial(csv_files.read_catalog, keep_adm2=True),
    "crosswalk": csv_files.read_crosswalk,
    "gazetteer": csv_files.read_gazetteer,
    "uploads": csv_files.read_uploads,
    "lines": lambda spark, path, **_options: csv_files.read_lines(spark, path),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="heritally", description=_strip_backticks(__doc__)
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, job: Callable, parameters: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=_strip_backticks(inspect.getdoc(job)),
        )
        subparser.set_defaults(run=handler, job=job, parameters=parameters.split())
        for parameter in parameters.split():
            table_option = {
                "required": True,
                "help": "CSV, or *.parquet" if parameter in _CSV_READERS else "Parquet",
            }
            subparser.add_argument(
                "--" + parameter.replace("_", "-"),
                **_OPTIONS.get(parameter, table_option),
            )
        return subparser

    add_command("queries", _list_queries, _list_queries)
    query_parser = add_command("query", _run_query, _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="folder of Parquet tables"
    )
    query_parser.add_argument("--output", help="new Parquet folder for the result")
    query_parser.add_argument(
        "--show", type=int, default=20, help="rows to print (%(default)s)"
    )

    report_parser = add_command(
        "link-and-report",
        _run_link_report,
        linking.link_and_report,
        "language level mode",
    )
    for table_option in ("catalog", "crosswalk", "gazetteer"):
        report_parser.add_argument(f"--{table_option}", required=True, help="CSV")
    report_parser.add_argument("--output", required=True)
    report_parser.add_argument("--csv-option", **_CSV_OPTION)

    for name, (job, parameters) in BATCH_JOBS.items():
        batch_parser = add_command(name, _run_batch_job, job, parameters)
        batch_parser.add_argument("--output", required=True)
        batch_parser.add_argument("--csv-option", **_CSV_OPTION)

    for name, (job, parameters) in STREAMING_JOBS.items():
        stream_parser = add_command(name, _run_streaming_job, job, parameters)
        for dir_option in ("input", "output", "checkpoint"):
            stream_parser.add_argument(f"--{dir_option}", required=True)
        stream_parser.add_argument(
            "--format",
            default="csv",
            choices=["csv", "parquet"],
            help="of the input files",
        )
        stream_parser.add_argument(
            "--until-idle", action="store_true", help="stop when no new file is left"
        )
        stream_parser.add_argument(
            "--files-per-batch",
            type=int,
            help="read at most so many files in one batch",
        )
        stream_parser.add_argument(
            "--state-partitions", type=int, help="fixed by the first run"
        )
        stream_parser.add_argument("--buckets", **_OPTIONS["buckets"])
        stream_parser.add_argument("--csv-option", **_CSV_OPTION)
    return parser


def _list_queries(_args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(all_queries().items()):
        print(f"{name:32} {_get_docstring_summary(query)}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query against a directory of tables."""
    result_df = all_queries()[args.name](_get_spark_session(), args.tables)
    preview(save(result_df, args.output) if args.output else result_df, args.show)


def _run_link_report(args: argparse.Namespace) -> None:
    paths = (args.catalog, args.crosswalk, args.gazetteer, args.output)
    args.job(
        _get_spark_session(),
        *paths,
        **_resolve_job_arguments(args),
        **dict(args.csv_option),
    )


def _run_batch_job(args: argparse.Namespace) -> None:
    args.job(output_dir=args.output, **_resolve_job_arguments(args))


def _run_streaming_job(args: argparse.Namespace) -> None:
    rate_limit_options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    settings = StreamSettings(
        args.input,
        args.output,
        args.checkpoint,
        input_format=args.format,
        reader_options=dict(args.csv_option) | rate_limit_options,
        until_idle=args.until_idle,
        state_partitions=args.state_partitions,
        buckets=args.buckets,
    )
    args.job(
        _get_spark_session(), settings, **_resolve_job_arguments(args)
    ).awaitTermination()


def _resolve_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    cli_values = {name: getattr(args, name) for name in args.parameters}
    return {
        name: value if name in _OPTIONS else _read(name, value, args)
        for name, value in cli_values.items()
    }


def _read(name: str, path: str, args: argparse.Namespace) -> DataFrame:
    if name in _CSV_READERS and not path.rstrip("/").endswith(".parquet"):
        return _CSV_READERS[name](_get_spark_session(), path, **dict(args.csv_option))
    return _get_spark_session().read.parquet(path)


def _get_docstring_summary(function: Callable) -> str:
    return _strip_backticks(inspect.getdoc(function)).partition("\n")[0]


def _strip_backticks(docstring: str) -> str:
    return docstring.replace("``", "")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("heritally").getOrCreate()
