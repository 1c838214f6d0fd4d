"""Run one corpus query: ``python -m hashmark.llm QUERY CORPUS_FOLDER [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hashmark.llm import queries
from hashmark.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.shard_manifest,
    queries.near_duplicate_components,
    queries.token_round_trip,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.repeated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given in ``argv``, which defaults to the process arguments."""
    parser = argparse.ArgumentParser(
        prog="hashmark.llm", description="Reports on a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "corpus", help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    options = parser.parse_args(argv)
    result_df = options.query(
        SparkSession.getActiveSession() or build_session(), options.corpus
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
