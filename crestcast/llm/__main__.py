"""CLI for the corpus operators: ``python -m crestcast.llm NAME --data --output``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from crestcast.llm import queries
from crestcast.session import build_session
from crestcast.sources.storage import write_table

_JOBS = (
    queries.page_articles,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.periodic_runs,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.packed_sequences,
    queries.document_shards,
    queries.conversation_audits,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on a data directory and write its result as ``<NAME>.parquet``."""
    parser = ArgumentParser(prog="python -m crestcast.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write into")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result_df = options.job(build_session(f"crestcast {options.name}"), options.data)
    write_table(result_df, options.output, options.name).show(truncate=40)


if __name__ == "__main__":
    main()
