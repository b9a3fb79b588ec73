"""Run a corpus operator on the tables in a folder and write its report as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tidetable.llm import queries
from tidetable.llm.documents import CORPUS_SETTINGS
from tidetable.session import build_session

REPORTS = (
    queries.deduplicated_lines,
    queries.repeated_passages,
    queries.near_duplicate_components,
    queries.document_fingerprints,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.chat_training_texts,
    queries.unigram_token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="python -m tidetable.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", metavar="REPORT", required=True)
    for report in REPORTS:
        report_parser = subparsers.add_parser(report.__name__, help=report.__doc__)
        report_parser.add_argument(
            "--input", required=True, help="the folder that holds the tables"
        )
        report_parser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
        report_parser.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    spark = build_session(f"tidetable {arguments.command}", CORPUS_SETTINGS)
    arguments.report(spark, arguments.input).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
