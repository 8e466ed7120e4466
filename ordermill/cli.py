"""Command-line interface. Run ``python -m ordermill --help`` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.cleaning.customers import LENIENT_RULES, STRICT_RULES, CustomerRules
from ordermill.errors import InputError
from ordermill.plans.analysis_job import publish_report_records, run_analysis
from ordermill.plans.cleaning_job import run_cleaning
from ordermill.plans.full_run import raw_to_reports
from ordermill.plans.ingest import ingest_exports
from ordermill.registry import QUERIES
from ordermill.session import build_session
from ordermill.sources.tables import write_table

_JOBS = {
    "clean": "clean customers.csv and orders.csv",
    "analyze": "write the four reports from the cleaned tables and products.csv",
    "run": "clean and analyze, redoing only what is unfinished or out of date",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if (
        getattr(options, "store", None)
        and "output" not in inspect.signature(QUERIES[options.name]).parameters
    ):
        parser.error(
            f"{options.name} keeps no tables of its own; use --save to store its result"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        _run(build_session(options.master), options).show(options.show, truncate=60)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    match options.command:
        case "clean":
            return run_cleaning(
                spark,
                options.raw,
                options.processed,
                _rules(options),
                options.multi_line,
            )
        case "analyze":
            return run_analysis(spark, options.processed, options.raw)
        case "run":
            return raw_to_reports(
                spark,
                options.raw,
                options.processed,
                _rules(options),
                options.multi_line,
            )
        case "publish":
            return publish_report_records(spark, options.processed, options.published)
        case "ingest":
            return ingest_exports(spark, options.raw, options.data, options.multi_line)
        case _:
            result = QUERIES[options.name](
                spark, options.data, *([options.store] if options.store else [])
            )
            return write_table(result, options.save) if options.save else result


def _rules(options: argparse.Namespace) -> CustomerRules:
    rules = STRICT_RULES if options.strict else LENIENT_RULES
    return rules.with_times_of_day() if options.signup_times else rules


def _add_single_line_option(subparser: argparse.ArgumentParser) -> None:
    help_text = "no cell holds a line break, so each export can be read by many tasks"
    subparser.add_argument(
        "--single-line", dest="multi_line", action="store_false", help=help_text
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Clean, audit and report on retail order exports."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless the Spark configuration names one"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, help_text in _JOBS.items():
        job = subparsers.add_parser(name, help=help_text)
        job.add_argument("raw", help="folder of the raw CSV exports")
        job.add_argument("processed", help="folder of the cleaned tables and reports")
        if name != "analyze":
            job.add_argument(
                "--strict", action="store_true", help="use the strict customer rules"
            )
            job.add_argument(
                "--signup-times",
                action="store_true",
                help="accept a time of day after signup dates",
            )
            _add_single_line_option(job)

    publish = subparsers.add_parser(
        "publish", help="write the stored reports as JSON lines"
    )
    publish.add_argument("processed", help="folder of the stored reports")
    publish.add_argument("published", help="folder for the JSON records")

    ingest = subparsers.add_parser(
        "ingest",
        help="store the raw CSV exports as Parquet tables for the named queries",
    )
    ingest.add_argument("raw", help="folder of the raw CSV exports")
    ingest.add_argument("data", help="folder for the input tables")
    _add_single_line_option(ingest)

    query = subparsers.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that `list` prints",
    )
    query.add_argument("data", help="folder of the input tables")
    query.add_argument(
        "--save", metavar="PATH", help="write the result there as Parquet"
    )
    query.add_argument(
        "--store",
        metavar="PATH",
        help="where a job keeps its own tables; reuse it to continue the job",
    )

    subparsers.add_parser("list", help="list the named queries")
    return parser
