"""Run one of the built-in training-data queries: ``python -m tallyloom.llm NAME TABLES OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyloom.llm import queries
from tallyloom.session import get_session
from tallyloom.sources.results import write_result

QUERIES = {
    query.__name__: query
    for query in (
        queries.bpe_round_trip,
        queries.benchmark_contamination,
        queries.page_main_text,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.url_verdicts,
        queries.document_shards,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.personal_data,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet to a new path."""
    parser = ArgumentParser(
        "tallyloom.llm", description="Spark jobs that prepare training data."
    )
    parser.add_argument(
        "name", choices=list(QUERIES), metavar="name", help=", ".join(QUERIES)
    )
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="the folder to write, which must not exist")
    args = parser.parse_args(argv)
    result = QUERIES[args.name](get_session(f"tallyloom {args.name}"), args.tables)
    write_result(result, args.output, "errorifexists")


if __name__ == "__main__":
    main()
