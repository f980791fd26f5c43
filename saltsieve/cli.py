"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries.

Each subcommand's options are generated from its job function's signature to keep the two in sync.
"""

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from saltsieve import schemas
from saltsieve.jobs import (
    archive,
    chained,
    counting,
    event_time,
    exact_dedup,
    filter_dedup,
    heavy_keys,
    landing,
    publishing,
    readers,
    recovery,
    regrouping,
    rescaling,
    upserts,
)
from saltsieve.plans.catalog import QUERIES
from saltsieve.session import build_session
from saltsieve.sources import topics
from saltsieve.sources.tables import Table
from saltsieve.sources.topics import BrokerTopic, FolderTopic, Topic
from saltsieve.streaming.job import Run, StreamJob

JOBS = {
    "publish-load": publishing.publish_load,
    "publish-archive": publishing.publish_archive,
    "forward-log": publishing.forward_log,
    "window-partials": counting.start_window_partials,
    "window-totals": counting.start_window_totals,
    "estimated-totals": counting.start_estimated_totals,
    "wall-clock-totals": counting.start_wall_clock_totals,
    "event-time-totals": event_time.start_event_time_totals,
    "hot-platforms": counting.start_hot_platform_watch,
    "heavy-keys": heavy_keys.start_heavy_key_watch,
    "regroup-partials": regrouping.start_regrouping,
    "upsert-partials": upserts.start_partial_upsert,
    "late-correction": upserts.start_late_correction,
    "record-dedup": exact_dedup.start_record_dedup,
    "user-dedup": exact_dedup.start_user_dedup,
    "daily-user-dedup": exact_dedup.start_daily_user_dedup,
    "expiring-dedup": exact_dedup.start_expiring_dedup,
    "user-filter-dedup": filter_dedup.start_user_filter_dedup,
    "growing-filter-dedup": filter_dedup.start_growing_filter_dedup,
    "rotating-filter-dedup": filter_dedup.start_rotating_filter_dedup,
    "dedup-then-count": chained.start_dedup_then_count,
    "filter-then-count": chained.start_filter_then_count,
    "dedup-memory": upserts.start_seen_pairs_upsert,
    "land-views": landing.start_landing,
    "copy-log": readers.start_log_copy,
    "take-over": readers.start_takeover,
    "catch-up": recovery.start_backlog_catch_up,
    "replay-repairs": recovery.replay_repairs,
    "repartition-dedup": rescaling.repartition_user_dedup,
    "enlarge-filter": rescaling.enlarge_user_filter,
    "backfill": archive.backfill_window_totals,
    "balance-archive": archive.write_balanced_archive,
}

# Schemas of table-valued job parameters: primary sources and side inputs.
_SOURCE_TABLES = {
    "views": schemas.PAGE_VIEWS_SCHEMA,
    "partials": schemas.PARTIALS,
    "log": schemas.MESSAGES_SCHEMA,
}
_SIDE_TABLES = {
    "history": schemas.SEEN_VIEWS_SCHEMA,
    "commits": schemas.COMMITS_SCHEMA,
    "repairs": schemas.REPAIRS_SCHEMA,
}

_OPTION_HELP = {
    "capacity": "how many keys the filter is sized for",
    "clock": "arrival or wall (default: arrival in a folder, wall on a broker)",
    "commits": "table of the commits of reader groups",
    "count": "how many views to make",
    "error": "share of all messages by which a count may be too high",
    "error_rate": "false-positive rate of the filter when it is full",
    "expiry_ms": "how long a passed view is remembered",
    "groups": "number of outputs",
    "history": "table of what earlier dedup runs have seen",
    "interval_seconds": "least time between the starts of two batches",
    "lines": "folder that also gets the results as text lines",
    "list_users": "list the users of each total instead of only counting them",
    "min_views": "fewest views in a window that are worth reporting",
    "once": "take what the source holds now, then stop",
    "output": "folder of the results",
    "period_ms": "how long each filter is in use",
    "platform": "the platform of all views",
    "preview": "lines of each batch to show on the console",
    "progress": "folder of the job's memory; a later start continues from it",
    "quarantine": "folder of rejected input, by default <output>_quarantine",
    "reader_group": "the reader group",
    "repairs": "table of payloads that replace rejected ones",
    "rows_per_file": "most rows that a file may hold",
    "salts": "over how many salts a platform is spread",
    "sent": "folder that records what a broker has been sent, so that a rerun skips it",
    "share": "share of all messages from which a key is reported",
    "single_writer": "write the lines of each batch to one file",
    "skip_invalid": "pass over bad messages instead of setting them aside",
    "state_partitions": "tasks that share the state; kept from then on",
    "strict": "fail on a bad or late row instead of setting it aside",
    "until": "ISO time, UTC unless it says otherwise; later arrivals wait for the next start",
    "window_ms": "length of a window",
    "workers": "workers among which an unsalted count would be shared",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and block until its job finishes."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        if args.command == "query":
            _run_query(spark, args)
        else:
            _run_job(spark, JOBS[args.command], args)
    except (ValueError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        "saltsieve", description="Count and deduplicate page views on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            conflict_handler="resolve",
        )
        topic_name = topics.DEDUP_TOPIC if "dedup" in name else topics.VIEW_TOPIC
        for parameter in _get_job_parameters(job):
            _add_parameter_options(job_parser, parameter, topic_name)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--save", help="new folder for the whole result, instead of showing rows"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> None:
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows)


def _run_job(spark: SparkSession, job: Callable, args: Namespace) -> None:
    job_kwargs = {
        parameter.name: _build_job_argument(parameter.name, args)
        for parameter in _get_job_parameters(job)
    }
    for table in _get_input_tables(job_kwargs):
        table.check(spark)
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamJob):
        result.wait()
    elif result is not None:
        print(f"{result} messages stored")


def _get_input_tables(job_kwargs: dict) -> list[Table]:
    source_topics = [job_kwargs.get("topic"), *job_kwargs.get("topics", {}).values()]
    topic_tables = [
        topic.table for topic in source_topics if isinstance(topic, FolderTopic)
    ]
    return topic_tables + [
        argument for argument in job_kwargs.values() if isinstance(argument, Table)
    ]


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _add_parameter_options(
    parser: ArgumentParser, parameter: inspect.Parameter, topic_name: str
) -> None:
    """Add the CLI options that ``_build_job_argument`` reads for one job parameter."""
    if parameter.name == "run":
        for run_parameter in _get_job_parameters(Run):
            _add_scalar_option(parser, run_parameter)
        parser.add_argument(
            "--batch-size",
            type=int,
            help="most bytes of a folder, or broker messages, at once",
        )
    elif parameter.name == "topic":
        _add_topic_options(parser, "--source", topic_name)
        parser.add_argument("--reader-group", help="reader group on the broker")
        parser.add_argument(
            "--start",
            choices=[topics.EARLIEST, topics.LATEST],
            help="where a new reader begins (default: earliest in a folder, latest on a broker)",
        )
    elif parameter.name == "target":
        _add_topic_options(parser, "--output", topic_name)
        parser.add_argument(
            "--partitions",
            type=int,
            default=topics.NUM_PARTITIONS,
            help="partitions of a topic folder",
        )
    elif parameter.name == "topics":
        parser.add_argument(
            "--source",
            nargs=2,
            action="append",
            required=True,
            metavar=("NAME", "FOLDER"),
            help="a topic folder and the name to store it under; may be repeated",
        )
    elif parameter.name in _SOURCE_TABLES:
        parser.add_argument(
            "--source", required=True, help=f"table of the {parameter.name}"
        )
    else:
        _add_scalar_option(parser, parameter)


def _add_topic_options(
    parser: ArgumentParser, folder_option: str, topic_name: str
) -> None:
    location_group = parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(folder_option, help="folder of the topic")
    location_group.add_argument(
        "--broker", help="address of the Kafka broker that has the topic"
    )
    parser.add_argument(
        "--topic", default=topic_name, help=f"its name (default: {topic_name})"
    )


def _add_scalar_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    param_types = getattr(parameter.annotation, "__args__", [parameter.annotation])
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    options = {
        "default": default,
        "required": required,
        "help": _OPTION_HELP[parameter.name],
    }
    if default:
        options["help"] += f" (default: {default})"
    if bool in param_types:
        options["action"] = BooleanOptionalAction
    elif param_types[0] in (int, float):
        options["type"] = param_types[0]
    elif datetime in param_types:
        options["type"] = _parse_timestamp
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_job_argument(name: str, args: Namespace):
    if name == "run":
        return Run(**{field.name: getattr(args, field.name) for field in fields(Run)})
    if name == "topic":
        return _build_source_topic(args)
    if name == "target":
        return _build_target_topic(args)
    if name == "topics":
        batch_size = args.batch_size
        return {
            source: FolderTopic(path, bytes_per_batch=batch_size)
            for source, path in args.source
        }
    if name in _SOURCE_TABLES:
        return Table(
            args.source, _SOURCE_TABLES[name], True, getattr(args, "batch_size", None)
        )
    value = getattr(args, name)
    if name in _SIDE_TABLES and value:
        return Table(value, _SIDE_TABLES[name], nested=True)
    return value


def _build_source_topic(args: Namespace) -> Topic:
    if args.broker:
        start = args.start or topics.LATEST
        batch_size = args.batch_size or topics.MESSAGES_PER_BATCH
        return BrokerTopic(
            args.broker, start, args.topic, args.reader_group, batch_size
        )
    start = args.start or topics.EARLIEST
    return FolderTopic(args.source, start, args.topic, bytes_per_batch=args.batch_size)


def _build_target_topic(args: Namespace) -> Topic:
    if args.broker:
        return BrokerTopic(args.broker, name=args.topic)
    return FolderTopic(args.output, name=args.topic, partitions=args.partitions)
