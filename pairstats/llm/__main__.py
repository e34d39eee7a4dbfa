"""Run one corpus query: ``python -m pairstats.llm QUERY --data FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pairstats.llm.bpe import token_digests
from pairstats.llm.conversations import conversation_repairs
from pairstats.llm.language import predicted_languages
from pairstats.llm.likelihood import language_model_scores
from pairstats.llm.mixing import source_mixture
from pairstats.llm.near_duplicates import near_duplicate_classes
from pairstats.llm.periodic import periodic_runs
from pairstats.llm.pii import personal_data_spans
from pairstats.llm.quality import quality_verdicts
from pairstats.llm.repeats import repeated_passages
from pairstats.llm.search import nearest_vectors
from pairstats.llm.secret_scan import secret_spans
from pairstats.llm.sharding import document_shards
from pairstats.session import get_session
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.tables import write_table

QUERIES = (
    predicted_languages,
    quality_verdicts,
    language_model_scores,
    periodic_runs,
    near_duplicate_classes,
    repeated_passages,
    personal_data_spans,
    secret_spans,
    conversation_repairs,
    source_mixture,
    token_digests,
    document_shards,
    nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its result to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="pairstats.llm", description="Report on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = get_session(f"pairstats {args.query.__name__}")
    FileSystem(spark, args.output).require_absent(args.output)
    write_table(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
