"""Run a text job on a directory of corpus tables and save its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from cardsift.llm import jobs
from cardsift.session import get_session
from cardsift.sources.sinks import publish_table

TEXT_JOBS = {
    job.__name__: job
    for job in (
        jobs.document_languages,
        jobs.quality_scores,
        jobs.quality_rule_verdicts,
        jobs.toxicity_scores,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.personal_data_report,
        jobs.token_digests,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the job's result to ``OUT/JOB`` and show its first rows."""
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in TEXT_JOBS.items()
    )
    parser = ArgumentParser(
        "cardsift.llm",
        None,
        __doc__,
        jobs_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", choices=TEXT_JOBS)
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument("out", metavar="OUT")
    args = parser.parse_args(argv)
    publish_table(
        TEXT_JOBS[args.job](get_session(), args.data_dir), f"{args.out}/{args.job}"
    ).show()


if __name__ == "__main__":
    main()
