"""Find word and hashtag trends in streams and tables of short posts."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import replace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tagtide import catalog
from tagtide.functions.clock import HOUR, MINUTE, TREND_WINDOWS, Windowing
from tagtide.functions.geo import Box
from tagtide.operators.messages import POSTS_TOPIC
from tagtide.operators.ranking import TOP
from tagtide.operators.selection import DEFAULT_SELECTION, Selection
from tagtide.session import session_builder
from tagtide.sources.live import as_feed_lines, read_socket_stream, read_text_stream
from tagtide.sources.retention import find_obsolete_paths
from tagtide.sources.tables import (
    BATCH_BYTES,
    FEED_LINES,
    FEED_SELECTIONS,
    POSTS,
    SOCKET_LINES,
    Table,
)
from tagtide.sources.topics import FolderLog, KafkaLog, MessageLog
from tagtide.streaming import (
    deliveries,
    episodes,
    estimates,
    fan_out,
    feeders,
    lifetime,
    loads,
    trends,
)
from tagtide.streaming.job import Folders, StreamJob
from tagtide.streaming.reports import Report, ReportCallback, print_report
from tagtide.streaming.transports import LineReceiver

_SOCKET = "socket://"
_TEXT = "text:"
_FEEDER = "feeder:"
_KAFKA = "kafka://"
_INPUTS = (
    f"Parquet PATH, {_TEXT}PATH, {_FEEDER}PATH, {_SOCKET}HOST:PORT or {_KAFKA}SERVERS"
)
# Options that apply to every streaming job.
_COMMON_OPTIONS = {
    "command",
    "job",
    "input",
    "checkpoint",
    "output",
    "once",
    "show",
    "rows",
}


class _TrackedArgs:
    """Wrapper around parsed arguments that tracks which ones have been accessed."""

    def __init__(self, args: argparse.Namespace):
        self.values = vars(args)
        self.consulted = set(_COMMON_OPTIONS)

    def __getattr__(self, name: str) -> object:
        self.consulted.add(name)
        return self.values[name]

    def ignored(self) -> list[str]:
        """Return the options that have non-default values but were never accessed."""
        defaults = vars(
            _build_parser().parse_args(["stream", self.job, "input", "checkpoint"])
        )
        provided = (
            name for name, value in self.values.items() if value != defaults[name]
        )
        return [
            f"--{name.replace('_', '-')}"
            for name in provided
            if name not in self.consulted
        ]


class StreamJobBuilder:
    """Builds a job's sources and configuration from the `tagtide stream` arguments."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._receiver: LineReceiver | None = None
        self._inputs: dict[str, DataFrame] = {}
        self.args = _TrackedArgs(args)
        self.folders = Folders(
            args.checkpoint, args.output or f"{args.checkpoint}/output"
        )

    def job(self) -> StreamJob:
        """Build the selected job, exiting if any provided option would be ignored."""
        job = STREAM_JOBS[self.args.job](self)
        if self._receiver:
            job.fed_by(self._receiver)
        if self._inputs and self.args.preview:
            for name, stream in self._inputs.items():
                job.with_preview(name, stream)
        if ignored := self.args.ignored():
            raise SystemExit(
                f"the job {self.args.job} takes no {', '.join(ignored)} here"
            )
        return job

    @property
    def selection(self) -> Selection:
        """The filter that determines which posts a feeder forwards."""
        return _build_selection(self.args) or DEFAULT_SELECTION

    @property
    def windowing(self) -> Windowing:
        """The window size and slide for a sliding-window job."""
        return self.args.window or TREND_WINDOWS

    @property
    def options(self) -> trends.TrendOptions:
        """The configuration for a trend job."""
        args = self.args
        return trends.TrendOptions(args.window, args.top, self.show, args.max_lateness)

    @property
    def console(self) -> feeders.Console:
        """Feeder console settings: always log error counts, and print every entry with `--echo`."""
        return feeders.Console(
            self.args.echo, feeders.print_entry if self.args.echo else None
        )

    @property
    def show(self) -> ReportCallback:
        """A callback that prints a report and the result of any `--sql` query on its window."""
        statement = self.args.sql

        def print_with_sql_result(report: Report) -> None:
            print_report(report)
            if statement:
                report.sql(statement).show(self.args.rows, truncate=False)

        return print_with_sql_result

    def lines(self) -> DataFrame:
        """Read the input as timestamped lines."""
        lines_df = self._plain_lines()
        return self._input(
            "lines", self._parquet(SOCKET_LINES) if lines_df is None else lines_df
        )

    def feed(self) -> DataFrame:
        """Read the input as raw JSON feed lines."""
        lines_df = self._plain_lines()
        feed_df = (
            self._parquet(FEED_LINES) if lines_df is None else as_feed_lines(lines_df)
        )
        return self._input("feed", feed_df)

    def posts(self) -> DataFrame:
        """Read the input as posts."""
        return self._input("posts", self._parquet(POSTS))

    def messages(self, location: str) -> DataFrame:
        """Subscribe to the configured topic. It is consumed once, so it has no separate preview."""
        return self.log(location).subscribe(self._spark, self.args.topic)

    def selections(self) -> DataFrame:
        """Read the table of saved feed filters given by `--selections`."""
        return FEED_SELECTIONS.read_checked(self._spark, self.required("selections"))

    def log(self, location: str) -> MessageLog:
        """Return the Kafka or file-based message log at `location`."""
        if location.startswith(_KAFKA):
            return KafkaLog(location.removeprefix(_KAFKA), self.args.group)
        return FolderLog(location, self.args.batch_bytes)

    def required(self, option: str) -> str:
        """Return the value of a required option, exiting if it is missing."""
        if getattr(self.args, option) is None:
            raise SystemExit(f"the job {self.args.job} needs --{option}")
        return getattr(self.args, option)

    def _input(self, name: str, stream: DataFrame) -> DataFrame:
        self._inputs[name] = stream
        return stream

    def _parquet(self, table: Table) -> DataFrame:
        return table.follow(self._spark, self.args.input, self.args.batch_bytes)

    def _plain_lines(self) -> DataFrame | None:
        """Read a text, feeder or socket source as timestamped lines. Return None for Parquet."""
        location = self.args.input
        batch_bytes = self.args.batch_bytes
        if location.startswith(_TEXT):
            return read_text_stream(
                self._spark, location.removeprefix(_TEXT), batch_bytes
            )
        if location.startswith(_FEEDER):
            feeder_path = location.removeprefix(_FEEDER)
            return feeders.follow_fed_lines(self._spark, feeder_path, batch_bytes)
        if location.startswith(_SOCKET):
            address = urlsplit(location)
            socket_df = read_socket_stream(self._spark, address.hostname, address.port)
            landing_dirs = Folders.under(f"{self.args.checkpoint}/received")
            self._receiver = LineReceiver(socket_df, landing_dirs)
            return self._receiver.follow()
        return None


STREAM_JOBS: dict[str, Callable[[StreamJobBuilder], StreamJob]] = {
    "words": lambda b: trends.WordTrends(b.lines(), b.folders, b.options),
    "hashtags": lambda b: trends.HashtagTrends(b.lines(), b.folders, b.options),
    "distinct-hashtags": lambda b: trends.DistinctHashtagTrends(
        b.lines(), b.folders, b.options
    ),
    "topic-words": lambda b: trends.TopicWordTrends(
        b.messages(b.args.input), b.folders, b.options, b.args.topic
    ),
    "feed-to-lines": lambda b: feeders.LineFeeder(
        b.feed(), b.folders, b.selection, b.console
    ),
    "feed-to-topic": lambda b: feeders.TopicFeeder(
        b.feed(),
        b.folders,
        b.selection,
        b.args.topic,
        ascii_only=not b.args.utf8,
        log=b.args.log and b.log(b.args.log),
        console=b.console,
    ),
    "feed-to-hashtags": lambda b: feeders.hashtag_trends_of_feed(
        b.feed(), b.folders, b.selection, b.options, b.console
    ),
    "feed-to-words": lambda b: feeders.word_trends_of_feed(
        b.feed(), b.folders, b.selection, b.options, b.console
    ),
    "all-reports": lambda b: fan_out.FanOutReports(
        b.lines(), b.folders, b.windowing, b.args.top, print_report, b.args.max_lateness
    ),
    "live-reports": lambda b: loads.LiveReports(
        b.posts(), b.folders, b.windowing, b.args.top, print_report, b.args.max_lateness
    ),
    "bounded-lateness": lambda b: loads.BoundedLatenessTrends(
        b.posts(),
        b.folders,
        MINUTE if b.args.max_lateness is None else b.args.max_lateness,
        b.windowing,
        b.args.top,
        print_report,
    ),
    "merged-sources": lambda b: fan_out.MergedSourceTrends(
        b.lines(),
        b.messages(b.required("log")),
        b.folders,
        b.args.topic,
        b.windowing,
        b.args.top,
        b.args.max_lateness,
    ),
    "selection-trends": lambda b: fan_out.SelectionTrends(
        b.posts(), b.selections(), b.folders, b.args.top, b.args.max_lateness
    ),
    "totals": lambda b: lifetime.RunningTotals(b.lines(), b.folders),
    "lifetime-leaders": lambda b: lifetime.LifetimeLeaders(
        b.lines(), b.folders, b.windowing.slide, b.args.top, b.show
    ),
    "revised-counts": lambda b: deliveries.RevisedCounts(
        b.posts(), b.folders, b.windowing, b.args.max_lateness
    ),
    "grace-period": lambda b: deliveries.GracePeriodTrends(
        b.posts(), b.folders, b.args.grace, b.windowing, b.args.top, b.args.max_lateness
    ),
    "count-once": lambda b: deliveries.DeduplicatedTrends(
        b.posts(), b.folders, b.windowing, b.args.top
    ),
    "spells": lambda b: episodes.HashtagSessions(b.lines(), b.folders),
    "share-alerts": lambda b: episodes.ShareAlerts(
        b.lines(),
        b.folders,
        windowing=b.windowing,
        on_alert=episodes.print_alert,
        max_lateness=b.args.max_lateness,
    ),
    "distinct-sketches": lambda b: estimates.DistinctHashtagSketches(
        b.lines(), b.folders, b.windowing, b.args.max_lateness
    ),
    "heavy-words": lambda b: estimates.HeavyHitterWords(
        b.lines(), b.folders, max_lateness=b.args.max_lateness
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.command(args)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in catalog.queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = catalog.queries()[args.name]
    accepted = list(inspect.signature(query).parameters)[2:]
    provided = {
        "windowing": args.window,
        "selection": _build_selection(args),
        **dict(args.set),
    }
    if "output" in accepted:
        provided["output"] = args.output
    parameters = {name: value for name, value in provided.items() if value is not None}
    if unknown := sorted(parameters.keys() - set(accepted)):
        raise SystemExit(
            f"{args.name} takes no {', '.join(unknown)}; it takes {accepted}"
        )

    result_df = query(
        session_builder(args.name).getOrCreate(), args.data_dir, **parameters
    )
    if args.output and "output" not in accepted:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    job = StreamJobBuilder(session_builder(args.job).getOrCreate(), args).job()
    if args.once:
        job.catch_up()
    if args.once or args.show:
        job.result().show(args.rows, truncate=False)
        return
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: job.stop())
    job.run()


def _list_obsolete(args: argparse.Namespace) -> None:
    spark = session_builder("obsolete").getOrCreate()
    for path in find_obsolete_paths(spark, args.folder, args.keep_hours * HOUR):
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    add_arg("--output", help="folder for the results")
    add_arg("--rows", type=int, default=20, help="rows of a result to show")
    add_arg(
        "--window",
        type=_windowing,
        metavar="SIZE/SLIDE",
        help="in seconds, such as 30/10",
    )
    add_arg("--lang", action="append", default=[], help="select posts in this language")
    add_arg(
        "--term", action="append", default=[], help="select posts that hold this text"
    )
    add_arg(
        "--box",
        action="append",
        default=[],
        type=_parse_box,
        help="select posts in --box=W,S,E,N",
    )
    add_arg(
        "--match-all", action="store_true", help="a post needs both a term and a box"
    )

    parser = argparse.ArgumentParser(prog="tagtide", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    query = commands.add_parser(
        "query", parents=[common_parser], help="run a query on stored tables"
    )
    query.set_defaults(command=_run_query)
    add_arg = query.add_argument
    add_arg(
        "name", choices=catalog.queries(), metavar="name", help="see `tagtide list`"
    )
    add_arg("data_dir", help="folder that holds the tables")
    add_arg(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        help="a parameter, such as k=5",
    )

    stream = commands.add_parser(
        "stream", parents=[common_parser], help="run a job until it is stopped"
    )
    stream.set_defaults(command=_run_stream)
    add_arg = stream.add_argument
    add_arg("job", choices=STREAM_JOBS)
    add_arg("input", help=_INPUTS)
    add_arg("checkpoint", help="folder for the job's progress; give it again to resume")
    add_arg(
        "--once", action="store_true", help="stop after the input that is there now"
    )
    add_arg("--show", action="store_true", help="only show the result so far")
    add_arg(
        "--preview",
        action="store_true",
        help="print the first input rows of every batch",
    )
    add_arg(
        "--echo", action="store_true", help="print a feeder's selected texts and errors"
    )
    add_arg("--top", type=int, default=TOP, help="length of the top lists")
    add_arg(
        "--sql", help="run this on the table `words` or `hashtags` with every report"
    )
    add_arg(
        "--max-lateness",
        type=int,
        metavar="SECONDS",
        help="forget windows older than this",
    )
    add_arg(
        "--grace",
        type=int,
        default=60,
        metavar="SECONDS",
        help="for the grace-period job",
    )
    add_arg(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="most input to take at once",
    )
    add_arg("--topic", default=POSTS_TOPIC, help="the topic to read or write")
    add_arg("--group", default="tagtide", help="the Kafka consumer group")
    add_arg(
        "--log", help=f"folder or {_KAFKA}SERVERS, for feed-to-topic and merged-sources"
    )
    add_arg(
        "--utf8",
        action="store_true",
        help="let feed-to-topic publish texts outside ASCII",
    )
    add_arg("--selections", help="table of standing requests, for selection-trends")

    obsolete = commands.add_parser(
        "obsolete", help="list what a job's tables no longer need"
    )
    obsolete.set_defaults(command=_list_obsolete)
    obsolete.add_argument("folder", help="a table, or a job's output folder")
    obsolete.add_argument(
        "--keep-hours", type=float, default=24, help="spare what was used since"
    )
    return parser


def _build_selection(args: argparse.Namespace) -> Selection | None:
    if not (args.lang or args.box or args.term):
        return replace(DEFAULT_SELECTION, match_all=True) if args.match_all else None
    return Selection(
        tuple(args.lang), tuple(args.box), tuple(args.term), args.match_all
    )


def _windowing(text: str) -> Windowing:
    return Windowing(*map(int, text.split("/")))


def _parse_box(text: str) -> Box:
    return Box(*map(float, text.split(",")))


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
