"""Run a corpus report over a folder of Parquet tables. Spark settings come from spark-submit or its defaults."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from heritally.llm import queries
from heritally.sinks.parquet import save

REPORTS = (
    queries.archived_captures,
    queries.page_main_texts,
    queries.document_languages,
    queries.repetition_quality,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and write it as Parquet. Fails without overwriting if the output folder already exists."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(args.report.__name__).getOrCreate()
    save(args.report(spark, args.tables), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m heritally.llm.cli", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of documents, benchmark and pages"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(report=report)
    return parser


if __name__ == "__main__":
    main()
