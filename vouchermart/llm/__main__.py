"""Run a corpus operator on a source directory and write the result to a table named after it."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from vouchermart.llm import queries
from vouchermart.session import build_session
from vouchermart.storage import publish

JOBS = {
    job.__name__: job
    for job in (
        queries.token_round_trip,
        queries.repeated_sentence_removal,
        queries.near_duplicate_groups,
        queries.license_labels,
        queries.repeated_byte_removal,
        queries.personal_data_spans,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.nearest_neighbours,
        queries.training_batches,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    parser = argparse.ArgumentParser(prog="vouchermart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--source", required=True, help="folder of the source tables"
        )
        command.add_argument(
            "--target", required=True, help="folder of the table that is written"
        )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(f"vouchermart {args.job}"), args.source)
    print(f"{args.job}: {publish(result, args.job, args.target).count()} rows")


if __name__ == "__main__":
    main()
