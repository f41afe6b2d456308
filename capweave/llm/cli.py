"""The command line of the corpus jobs: list them, or run one."""

from __future__ import annotations

from collections.abc import Sequence

from capweave import cli
from capweave.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command-line arguments) and run the requested command."""
    parser, _ = cli.create_job_parser(
        "capweave.llm", __doc__, {job.__name__: job for job in JOBS}
    )
    cli.run_command(parser, argv)
