"""Command-line interface. Run ``python -m ordermill.llm --help`` for usage."""

import argparse
import inspect
from collections.abc import Sequence

from ordermill.llm import queries
from ordermill.session import build_session
from ordermill.sources.tables import write_table

QUERIES = (
    queries.token_counts,
    queries.nearest_embeddings,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.near_duplicates,
    queries.sentence_pieces,
    queries.license_notices,
    queries.source_mix,
    queries.quality_verdicts,
    queries.shard_assignments,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a directory of input tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="ordermill.llm",
        description="Measure, filter and arrange a training corpus.",
    )
    subparsers = parser.add_subparsers(metavar="operator", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument("output", help="folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    subparsers.choices["token_counts"].add_argument(
        "--cache-dir", help="where counts are kept from run to run"
    )

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    write_table(query(build_session(), **options), output)


if __name__ == "__main__":
    main()
