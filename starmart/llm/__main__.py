"""Run one corpus operator on a directory of tables, and write its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from starmart.llm import queries
from starmart.session import session_builder

JOBS = (
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_overlaps,
    queries.personal_data,
    queries.document_languages,
    queries.piece_round_trip,
    queries.url_verdicts,
    queries.warc_round_trip,
    queries.chat_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(
        prog="python -m starmart.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in jobs.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument(
        "folder", help="holds documents.parquet and the other corpus tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    result = jobs[arguments.job](session_builder().getOrCreate(), arguments.folder)
    result.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
