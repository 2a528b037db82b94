"""``python -m millweir.llm <job> <data_dir> <output>``: run one corpus job and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millweir.llm import jobs
from millweir.session import build_session

_REPORT_JOBS = (
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.personal_data,
    jobs.licenses,
    jobs.secret_candidates,
    jobs.secrets,
    jobs.language_model_scores,
    jobs.source_mix,
)
_REWRITE_JOBS = (
    jobs.without_repeated_passages,
    jobs.without_personal_data,
    jobs.without_secrets,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named in ``argv``. ``token_ids`` writes a token store; all other jobs write a Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m millweir.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*_REPORT_JOBS, *_REWRITE_JOBS, jobs.token_ids):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = spark or build_session(args.job.__name__)
    if args.job is jobs.token_ids:
        jobs.token_ids(spark, args.data_dir, args.output)
    else:
        args.job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
