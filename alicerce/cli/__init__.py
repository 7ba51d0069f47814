"""Command-line interface. Each command runs one job and exits with status 1 on failure."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from alicerce.cli import analysis, proposals, rates, streams
from alicerce.errors import JobError
from alicerce.session import build_session

log = logging.getLogger("alicerce")

COMMANDS = [*rates.COMMANDS, *proposals.COMMANDS, *streams.COMMANDS, *analysis.COMMANDS]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="alicerce", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    command = args.command
    try:
        command.run(build_session(f"alicerce {command.name}"), args)
    except (JobError, AnalysisException, FileExistsError) as exc:
        log.error("%s: %s", command.name, str(exc).strip().splitlines()[0])
        return 1
    return 0
