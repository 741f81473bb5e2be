"""Command-line interface for running archive jobs and streaming services."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from moodline import catalog, defaults
from moodline.operators.windows import Windows
from moodline.session import build_session
from moodline.sources import landing
from moodline.sources.lexicons import load_scorer
from moodline.sources.topics import FolderTopics, KafkaTopics, StartPosition
from moodline.streaming import monitor, slides, stages
from moodline.streaming.runner import RunConfig

SERVICES = {
    "monitor": monitor.start_monitor,
    "ingest": stages.start_ingest,
    "score": stages.start_scoring,
    "average": slides.start_slides,
    "running-average": stages.start_averaging,
    "deliver": stages.start_delivery,
    "timeline": stages.start_timeline,
    "chart": stages.start_chart,
}

_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``2s``, ``15m``, ``1h`` or ``1d``."""
    if not (match := re.fullmatch(rf"([\d.]+)({'|'.join(_UNITS)})", text)):
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: float(match[1])})


def start_position(text: str) -> StartPosition:
    """Parse ``earliest``, ``latest`` or an ISO timestamp (UTC unless it specifies an offset)."""
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# argparse settings for each supported keyword parameter type.
_OPTION_TYPES = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    timedelta: {"type": duration},
    timedelta | None: {"type": duration},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    str | Sequence[str]: {"nargs": "+"},
    StartPosition: {"type": start_position},
}


def _options(function: Callable) -> dict[str, dict]:
    """Return ``add_argument`` kwargs for optional keyword-only parameters of supported types."""
    hints = typing.get_type_hints(function)
    return {
        name: {
            **_OPTION_TYPES[hints[name]],
            "default": default,
            "help": f"default: {default}",
        }
        for name, default in (function.__kwdefaults__ or {}).items()
        if hints[name] in _OPTION_TYPES
    }


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=function)
    for option, settings in _options(function).items():
        parser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def _add_service(subparsers, name: str, start: Callable) -> None:
    parser = _add_command(subparsers, name, start)
    params = inspect.signature(start).parameters
    parser.add_argument(
        "--state", required=True, help="shared folder for checkpoint and tables"
    )
    parser.add_argument("--interval", type=duration, default=defaults.BATCH_INTERVAL)
    parser.add_argument(
        "--once", action="store_true", help="stop at the end of the input"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed by the first start")
    if "lines" in params:
        parser.add_argument(
            "--feed", required=True, help="folder in which the feed lands"
        )
        parser.add_argument(
            "--feed-format", choices=landing.FORMATS, default=landing.FORMATS[0]
        )
    if "source" in params or "sink" in params:
        transport = parser.add_mutually_exclusive_group(required=True)
        transport.add_argument(
            "--kafka", metavar="SERVERS", help="brokers, as host:port,..."
        )
        transport.add_argument(
            "--topics-folder", help="folder that stands in for the brokers"
        )
    if "scorer" in params:
        parser.add_argument(
            "--lexicon", help="Parquet or tab-separated; default: starter words"
        )
        parser.add_argument("--rule-words", help="Parquet; default: starter words")
    if "windows" in params:
        parser.add_argument("--window", type=duration, default=defaults.WINDOW)
        parser.add_argument("--slide", type=duration, help="default: the window")
        parser.add_argument(
            "--max-delay", type=duration, help="drop later rows, to bound state"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, deriving command options from each function's keyword parameters."""
    parser = argparse.ArgumentParser("moodline", description=__doc__)
    mode_subparsers = parser.add_subparsers(dest="mode", required=True)

    run_parser = mode_subparsers.add_parser("run", help="run a job over an archive")
    job_subparsers = run_parser.add_subparsers(metavar="JOB", required=True)
    for name, job in catalog.jobs().items():
        job_parser = _add_command(job_subparsers, name, job)
        job_parser.add_argument(
            "data_dir", help="folder with the archive's Parquet tables"
        )
        job_parser.add_argument(
            "--save", help="new folder for the result; default: show some rows"
        )

    live_parser = mode_subparsers.add_parser("live", help="keep a service running")
    service_subparsers = live_parser.add_subparsers(metavar="SERVICE", required=True)
    for name, start in SERVICES.items():
        _add_service(service_subparsers, name, start)
    return parser


def _print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    for (line,) in batch.select(
        to_json(struct("*"), {"timeZone": "UTC"})
    ).toLocalIterator():
        print(line)


def _start_service(
    spark: SparkSession, args: argparse.Namespace, options: dict
) -> StreamingQuery:
    def create_transport() -> KafkaTopics | FolderTopics:
        if args.kafka:
            return KafkaTopics(spark, args.kafka)
        return FolderTopics(spark, args.topics_folder)

    providers = {
        "run": lambda: RunConfig(
            args.state, None if args.once else args.interval, args.state_partitions
        ),
        "lines": lambda: landing.stream_feed(spark, args.feed, args.feed_format),
        "source": create_transport,
        "sink": create_transport,
        "scorer": lambda: load_scorer(spark, args.lexicon, args.rule_words),
        "windows": lambda: Windows(args.window, args.slide, args.max_delay),
        "callback": lambda: _print_rows,
        "subscriber": lambda: _print_rows,
    }
    params = inspect.signature(args.function).parameters
    return args.function(
        **{name: factory() for name, factory in providers.items() if name in params},
        **options,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    options = {name: getattr(args, name) for name in _options(args.function)}
    logging.basicConfig(format="%(message)s")
    logging.getLogger("moodline").setLevel(logging.INFO)
    spark = build_session()
    if args.mode == "live":
        _start_service(spark, args, options).awaitTermination()
    elif args.save:
        args.function(spark, args.data_dir, **options).write.parquet(args.save)
    else:
        args.function(spark, args.data_dir, **options).show(truncate=60)
