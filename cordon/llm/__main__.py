"""Command-line interface for the corpus operators: ``python -m cordon.llm QUERY DATA_DIR OUT_DIR``."""

import argparse
from collections.abc import Sequence

from cordon.llm import queries
from cordon.session import build_session
from cordon.sources.outputs import OutputFolder

QUERIES = (
    queries.quality_rules,
    queries.license_labels,
    queries.suffix_array_dedup,
    queries.packed_sequences,
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.secret_findings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cordon.llm", description="Run a query over a corpus and store its result."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument("out_dir")
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit, or local"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    OutputFolder(spark, args.out_dir).write_parquet(
        args.name, args.query(spark, args.data_dir)
    ).show()


if __name__ == "__main__":
    main()
