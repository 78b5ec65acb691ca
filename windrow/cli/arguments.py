"""The subcommands and their arguments."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date, datetime

from windrow.cli import commands
from windrow.functions.times import MINUTE
from windrow.jobs.catch_up import CatchUp
from windrow.jobs.compaction import Compaction
from windrow.jobs.fetching import FetchJob
from windrow.operators.edits import DEFAULT_WINDOW_SECONDS
from windrow.operators.hits import DEFAULT_PARAMETER
from windrow.plans.catalog import discover_queries
from windrow.plans.defaults import CONSUMER_GROUP
from windrow.streaming.pace import Pace
from windrow.streaming.run import StreamRun

_DESCRIPTION = """
    Windowed counts and sums over access logs and edit events. Spark itself is configured as usual,
    through spark-submit or spark-defaults.conf. An argument @FILE stands for the arguments in that
    file, one per line, which keeps connector passwords out of process listings.
"""


def _start(text: str) -> str | datetime:
    return (
        text
        if text in ("oldest", "newest", "checkpoint")
        else datetime.fromisoformat(text)
    )


def _positive(text: str) -> int:
    if int(text) <= 0:
        raise ArgumentTypeError(f"{text} is not above 0")
    return int(text)


def _not_negative(text: str) -> int:
    if int(text) < 0:
        raise ArgumentTypeError(f"{text} is below 0")
    return int(text)


def _not_empty(text: str) -> str:
    if not text:
        raise ArgumentTypeError("must not be empty")
    return text


def _option(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_source(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="input file or folder")
    _add_file_format_args(parser)


def _add_live_source(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--source", help="input file or folder")
    where.add_argument(
        "--source-connector", help="read JSON messages through this Spark connector"
    )
    _add_connector_args(parser, "--source-option")
    _add_file_format_args(parser)
    _add_intake(parser)


def _add_connector_args(parser: ArgumentParser, flag: str) -> None:
    parser.add_argument(
        flag, type=_option, action="append", default=[], metavar="NAME=VALUE"
    )


def _add_file_format_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source-format", default="parquet", choices=["parquet", "orc", "json"]
    )


def _add_intake(parser: ArgumentParser) -> None:
    limit = parser.add_mutually_exclusive_group()
    limit.add_argument(
        "--files-per-cycle", type=_positive, help="intake limit of a stream"
    )
    limit.add_argument(
        "--bytes-per-cycle", type=_positive, help="the same in bytes of whole files"
    )


def _add_target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--path", required=True, type=_not_empty, help="request path to count"
    )
    parser.add_argument(
        "--key",
        default=DEFAULT_PARAMETER,
        type=_not_empty,
        help="parameter to count by (id)",
    )
    parser.add_argument("--window-seconds", type=_positive, default=MINUTE)


def _add_edit_window(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window-seconds", type=_positive, default=DEFAULT_WINDOW_SECONDS
    )


def _add_closing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--delay-seconds", type=_not_negative, help="how long a window stays open"
    )
    parser.add_argument(
        "--final", action="store_true", help="drain, and close the last window too"
    )


def _add_checkpoint_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )


def _add_stream_run(parser: ArgumentParser) -> None:
    _add_checkpoint_args(parser)
    parser.add_argument(
        "--interval-seconds", type=float, default=StreamRun.interval_seconds
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop when the backlog is done"
    )


def _add_pace(parser: ArgumentParser) -> None:
    _add_checkpoint_args(parser)
    parser.add_argument("--pause-seconds", type=float, default=Pace.pause_seconds)
    parser.add_argument(
        "--max-cycles", type=_positive, help="stop after so many cycles"
    )


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _add_destination(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--folder", help="publish to this folder")
    where.add_argument("--connector", help="publish through this Spark connector")
    _add_connector_args(parser, "--option")


def _add_table(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of the table to write")


def _add_positions(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--positions", required=required, help="folder of the position table"
    )
    parser.add_argument(
        "--exported-positions", help="Parquet positions to open a new table with"
    )
    parser.add_argument("--group", default=CONSUMER_GROUP, help="consumer group")


def _add_time(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--time",
        required=True,
        type=datetime.fromisoformat,
        help="ISO time, by default UTC",
    )


def _add_days(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days", nargs=2, type=date.fromisoformat, help="first and last day to replace"
    )
    parser.add_argument(
        "--arrived",
        nargs=2,
        type=datetime.fromisoformat,
        help="read only what came in this time",
    )


def _add_strict(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on a bad log, don't skip it"
    )


def build_parser() -> ArgumentParser:
    """The parser for all subcommands; the chosen one's function ends up in ``command``."""
    parser = ArgumentParser(
        prog="windrow", description=_DESCRIPTION, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for add_group in groups:
            add_group(subparser)
        return subparser

    live = (_add_live_source, _add_destination, _add_stream_run)
    counting = add(commands.count_hits, *live, _add_target, _add_strict)
    counting.add_argument(
        "--start",
        type=_start,
        help="oldest, newest, checkpoint (with --positions) or an ISO time",
    )
    _add_positions(counting, required=False)
    counting.add_argument(
        "--reports", help="folder for one row per batch (in the checkpoint)"
    )
    counting.add_argument(
        "--idle-seconds",
        type=_not_negative,
        help="wait for the slowest shard, unless so long idle",
    )
    counting.add_argument(
        "--allow-disorder",
        action="store_true",
        help="go on if a batch lands after a later one",
    )

    summing = add(commands.sum_edits, *live, _add_edit_window, _add_closing)
    summing.add_argument(
        "--clock", choices=["arrival", "wall", "edit"], default="arrival"
    )

    feeding = add(commands.sum_feed, *live, _add_edit_window, _add_closing)
    feeding.add_argument(
        "--quarantine", required=True, help="folder for lines that are no edits"
    )

    resetting = add(
        commands.reset_offsets, _add_source, _add_positions, _add_time, _add_output
    )
    resetting.add_argument("--shards", required=True, help="the Parquet list of shards")
    resetting.add_argument(
        "--all-shards", action="store_true", help="not only the first shard"
    )

    add(commands.lag, _add_source, _add_positions, _add_output)

    pacing = add(
        commands.catch_up, _add_source, _add_intake, _add_table, _add_pace, _add_output
    )
    pacing.add_argument(
        "--batches-per-cycle", type=_positive, default=CatchUp.batches_per_cycle
    )

    fetching = add(commands.fetch, _add_source, _add_table, _add_pace, _add_output)
    fetching.add_argument(
        "--groups-per-fetch", type=_positive, default=FetchJob.groups_per_fetch
    )
    fetching.add_argument(
        "--fetches-per-cycle", type=_positive, default=FetchJob.fetches_per_cycle
    )

    add(
        commands.resume,
        _add_source,
        _add_intake,
        _add_target,
        _add_positions,
        _add_table,
    )
    add(commands.replay, _add_source, _add_intake, _add_target, _add_time, _add_table)
    add(
        commands.backfill_hits,
        _add_source,
        _add_target,
        _add_table,
        _add_days,
        _add_strict,
    )
    add(commands.backfill_edits, _add_source, _add_edit_window, _add_table, _add_days)

    loading = add(commands.ingest_logs, _add_table, _add_stream_run)
    loading.add_argument(
        "--source", required=True, help="folder in which JSON files land"
    )
    loading.add_argument("--files-per-cycle", type=_positive, help="intake limit")

    add(commands.ingest_feed, _add_live_source, _add_table, _add_stream_run)

    merging = add(commands.compact, _add_output)
    merging.add_argument(
        "--folder", required=True, help="folder that a live job publishes to"
    )
    merging.add_argument(
        "--first-open-day",
        required=True,
        type=date.fromisoformat,
        help="first day to leave alone",
    )
    merging.add_argument("--file-bytes", type=_positive, default=Compaction.file_bytes)

    querying = add(commands.query, _add_output)
    querying.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    querying.add_argument(
        "--data-dir", required=True, help="folder that holds the tables"
    )
    return parser
