"""Command-line interface with one subcommand per standalone job."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from windrow.cli.arguments import build_parser
from windrow.cli.commands import UsageError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("windrow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"windrow {args.command.__name__}"
    ).getOrCreate()
    try:
        args.command(spark, args)
    except UsageError as error:
        parser.error(str(error))
