"""Command-line interface: run a streaming job until it is stopped, or run a built-in plan.

Required options can also be set as environment variables, e.g. ``--input-path`` as
``MILLRACE_INPUT_PATH``. All missing options are reported before Spark starts.
"""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import SettingsError, require_settings
from millrace.jobs import (
    REPLICATION_TRIGGER,
    start_enrichment,
    start_ingestion,
    start_replication,
)
from millrace.plans import (
    caching,
    enrichment,
    ingestion,
    monitoring,
    replication,
    reporting,
    tables,
)
from millrace.session import build_session
from millrace.sinks.bulk import create_table
from millrace.sinks.documents import ConnectorSink
from millrace.sources.dimension import StoredDimension
from millrace.sources.json_files import JsonFields
from millrace.streaming.cache import Adaptive, Expiring, OnChange, Pinned, RefreshPolicy
from millrace.streaming.metrics import RunRecorder

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingestion,
    enrichment,
    caching,
    replication,
    tables,
    monitoring,
    reporting,
)
_REFRESH_POLICIES = {"forever": Pinned, "until-changed": OnChange, "adaptive": Adaptive}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def available_plans() -> dict[str, Plan]:
    """Return the built-in plans, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(options: Namespace) -> None:
    locations = _get_required_options(
        options, "input_path", "output", "checkpoint_path"
    )
    start_ingestion(
        _create_session(options), **locations, **_json_settings(options)
    ).awaitTermination()


def _enrich(options: Namespace) -> None:
    locations = _get_required_options(
        options, "input_path", "dimension", "output", "checkpoint_path"
    )
    spark, recorder = _create_session(options), None
    dimension = StoredDimension.table(
        spark, locations.pop("dimension"), options.dimension_format
    )
    if options.metrics_path:
        recorder = RunRecorder(
            spark,
            options.metrics_path,
            options.workload,
            "cached" if options.hold else "uncached",
            table_bytes=dimension.listing().size_bytes,
            watch_dimension=True,
        )
    start_enrichment(
        spark,
        **locations,
        **_json_settings(options),
        dimension=dimension,
        keys=options.keys,
        hold=options.hold,
        budget_bytes=options.budget_bytes,
        max_memory_pct=options.max_memory_pct,
        memory_log_path=options.memory_log_path,
        recorder=recorder,
    ).awaitTermination()


def _replicate(options: Namespace) -> None:
    if options.connector:
        secrets = {env_var: os.environ.get(env_var) for _, env_var in options.secret}
        locations = _get_required_options(
            options, "source_path", "checkpoint_path", **secrets
        )
        secret_options = {name: secrets[env_var] for name, env_var in options.secret}
        locations["collection"] = ConnectorSink(
            options.connector, dict(options.option) | secret_options
        )
    else:
        locations = _get_required_options(
            options, "source_path", "collection", "checkpoint_path"
        )
    spark = _create_session(options)
    recorder = None
    progress_path = None
    if options.metrics_path:
        recorder = RunRecorder(
            spark, options.metrics_path, options.workload, "uncached"
        )
        progress_path = f"{options.metrics_path}/progress.parquet"
    start_replication(
        spark,
        **locations,
        keys=options.keys,
        order_by=options.order_by,
        arrives_in_order=options.arrives_in_order,
        rejects_path=options.rejects_path,
        recorder=recorder,
        progress_path=progress_path,
        commit_time=options.commit_time,
        source_format=options.source_format,
        source_options=dict(options.source_option),
        trigger=options.trigger,
    ).awaitTermination()


def _run_plan(options: Namespace) -> None:
    _get_required_options(options, "data_dir")
    result_df = available_plans()[options.name](
        _create_session(options), options.data_dir
    )
    if options.output:
        create_table(result_df, options.output)
    else:
        result_df.show(truncate=40)


def _list_plans(options: Namespace) -> None:
    for name, plan in available_plans().items():
        print(f"{name:34}{inspect.getdoc(plan).splitlines()[0]}")


def _get_required_options(
    options: Namespace, *names: str, **extra_required: str | None
) -> dict[str, object]:
    values = {
        name: getattr(options, name) or os.environ.get(_env_var_name(name))
        for name in names
    }
    require_settings(**values, **extra_required)
    return values


def _env_var_name(name: str) -> str:
    return f"MILLRACE_{name.upper()}"


def _create_session(options: Namespace) -> SparkSession:
    return build_session(master=options.master, settings=dict(options.conf))


def _json_settings(options: Namespace) -> dict[str, object]:
    return {
        "fields": JsonFields(
            options.fields, options.strict, options.hints, options.infer
        ),
        "output_format": options.output_format,
        "output_options": dict(options.output_option),
        "source_options": dict(options.source_option),
        "quarantine_path": options.quarantine_path,
        "trigger": options.trigger,
    }


def _policy(text: str) -> RefreshPolicy | None:
    if text == "never":
        return None
    return (
        _REFRESH_POLICIES[text]()
        if text in _REFRESH_POLICIES
        else Expiring(float(text))
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="millrace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set it"
    )
    _add_key_value_option(parser, "--conf", "NAME=VALUE", "a Spark setting")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], summary: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        return subparser

    _add_json_options(
        add_command("ingest", _ingest, "land arriving JSON files in a typed table")
    )
    _add_enrich_options(
        add_command("enrich", _enrich, "join arriving JSON files to a dimension")
    )
    _add_replicate_options(
        add_command("replicate", _replicate, "upsert a growing table by key")
    )
    add_command("plans", _list_plans, "list the ready-made plans")
    plan_parser = add_command("plan", _run_plan, "run a ready-made plan")
    plan_parser.add_argument("name", choices=available_plans(), metavar="NAME")
    plan_parser.add_argument(
        "--data-dir", help="folder of the tables that it reads (required)"
    )
    plan_parser.add_argument(
        "--output", help="new table for the result; without it the top is shown"
    )
    return parser


def _add_key_value_option(
    parser: ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _add_stream_options(parser: ArgumentParser, trigger: str | None) -> None:
    parser.add_argument("--checkpoint-path", help="where progress is kept (required)")
    parser.add_argument(
        "--trigger", default=trigger, help="an interval, or available_now"
    )
    _add_key_value_option(
        parser, "--source-option", "NAME=VALUE", "such as maxFilesPerTrigger=60"
    )


def _add_metrics_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--metrics-path", help="folder in which to log the run and its batches"
    )
    parser.add_argument(
        "--workload", default="default", help="runs of a workload are compared"
    )


def _add_json_options(parser: ArgumentParser) -> None:
    parser.add_argument("--input-path", help="folder in which files arrive (required)")
    parser.add_argument("--output", help="table to append to (required)")
    parser.add_argument(
        "--output-format", default="parquet", help="any installed format"
    )
    _add_key_value_option(
        parser, "--output-option", "NAME=VALUE", "a write option of that format"
    )
    _add_stream_options(parser, trigger=None)
    parser.add_argument("--quarantine-path", help="table for bad lines")
    parser.add_argument(
        "--fields", default="", help="declared fields, as in 'id string, n int'"
    )
    parser.add_argument(
        "--strict", nargs="+", default=(), help="fields whose value must fit"
    )
    parser.add_argument(
        "--hints", default="", help="types of fields that may appear later"
    )
    parser.add_argument(
        "--infer", default="always", help="always, first_batch or never"
    )


def _add_enrich_options(parser: ArgumentParser) -> None:
    _add_json_options(parser)
    parser.add_argument("--dimension", help="table to join to (required)")
    parser.add_argument("--dimension-format", default="parquet")
    parser.add_argument("--keys", nargs="+", default=["id"], help="join columns")
    policy_choices = ", ".join(["seconds", "never", *_REFRESH_POLICIES])
    parser.add_argument(
        "--hold", type=_policy, default=Expiring(), help=f"one of: {policy_choices}"
    )
    parser.add_argument(
        "--budget-bytes", type=int, help="stored size above which nothing is held"
    )
    parser.add_argument(
        "--max-memory-pct", type=float, help="cache use above which none is held"
    )
    parser.add_argument(
        "--memory-log-path", help="table for the memory readings of each batch"
    )
    _add_metrics_options(parser)


def _add_replicate_options(parser: ArgumentParser) -> None:
    parser.add_argument("--source-path", help="append-only table to copy (required)")
    parser.add_argument(
        "--collection", help="keyed table to write (required without a connector)"
    )
    _add_stream_options(parser, trigger=REPLICATION_TRIGGER)
    parser.add_argument("--source-format", default="parquet")
    parser.add_argument(
        "--keys", nargs="+", default=["id"], help="columns that name a document"
    )
    parser.add_argument(
        "--order-by", nargs="+", default=(), help="order of a key's versions"
    )
    parser.add_argument(
        "--arrives-in-order", action="store_true", help="the later batch wins"
    )
    parser.add_argument("--rejects-path", help="table for rows whose key is null")
    _add_metrics_options(parser)
    parser.add_argument(
        "--commit-time", help="column that measures progress, if not file times"
    )
    parser.add_argument(
        "--connector", help="Spark data source that upserts into a database"
    )
    _add_key_value_option(parser, "--option", "NAME=VALUE", "a connector option")
    _add_key_value_option(
        parser, "--secret", "NAME=VARIABLE", "a connector option from the environment"
    )
