"""The `threadmill` CLI, with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

import threadmill
from threadmill.cli import batch, models, streams
from threadmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(prog="threadmill", description=threadmill.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in (
        *batch.command.registered,
        *streams.command.registered,
        *models.command.registered,
    ):
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option.flag, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    args.run(build_session(f"threadmill {args.command}"), args)
