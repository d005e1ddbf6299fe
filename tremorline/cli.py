"""Command-line interface. Run `python -m tremorline COMMAND --help` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from tremorline.errors import ConcurrentWriteError, EmptyInputError
from tremorline.operators.anomalies import Z_SCORE_THRESHOLD
from tremorline.operators.reputation import TrustedDomains
from tremorline.plans.ingest import catch_up, load_countries
from tremorline.plans.publish import refresh_dashboard
from tremorline.plans.run import preflight, run, run_alerting
from tremorline.queries.catalog import get_all_queries
from tremorline.schemas import MAP_LAYER_SCHEMA
from tremorline.session import build_session, tuned_for_small_files
from tremorline.settings import (
    ARTICLES_PER_COUNTRY,
    CONFLICT_CODES,
    DEFAULT_REPUTABLE_DOMAINS,
    RETENTION_DAYS,
    RUN_MODES,
    SLOTS_PER_BATCH,
    RootCodeRange,
    RunSettings,
)
from tremorline.sources.boundaries import read_geojson, parse_valid_boundaries
from tremorline.sources.feed import Feed
from tremorline.sources.manifest import parse_manifest, read_manifest
from tremorline.storage.store import OUTPUTS, Store
from tremorline.streaming.ingest import (
    make_dashboard_refresher,
    ingest_announced_files,
    ingest_landed_files,
)

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tremorline").setLevel(logging.INFO)
    start_time = datetime.now(UTC)
    try:
        arguments.job(spark or build_session(), arguments)
    except (ConcurrentWriteError, EmptyInputError) as error:
        logger.error("%s stopped: %s", arguments.command, error)
        return 1
    logger.info(
        "%s finished in %.1f seconds",
        arguments.command,
        (datetime.now(UTC) - start_time).total_seconds(),
    )
    return 0


def _setup(spark: SparkSession, arguments: Arguments) -> None:
    """Create a store's missing tables and labels, and optionally import map features or an existing event log."""
    store = _open_store(spark, arguments)
    store.set_up()
    if arguments.import_log:
        if not store.log.table.is_empty():
            raise SystemExit("--import-log needs a store whose log is empty")
        store.log.import_table(arguments.import_log)
    if arguments.map_features:
        store.load_map_features(
            spark.read.schema(MAP_LAYER_SCHEMA).parquet(arguments.map_features)
        )


def _check(spark: SparkSession, arguments: Arguments) -> None:
    """Show which pipeline steps would run, be skipped or abort."""
    boundaries_df = parse_valid_boundaries(read_geojson(spark, arguments.boundaries))
    manifest_df = parse_manifest(read_manifest(spark, arguments.manifest))
    preflight(
        boundaries_df,
        manifest_df,
        _open_store(spark, arguments).log.read(),
        _resolve_run_time(arguments),
    ).show()


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest the latest feed files, then publish the summary, map and article tables."""
    settings = _build_run_settings(
        arguments,
        slots=RUN_MODES.get(arguments.mode, arguments.slots),
        rebuild=arguments.rebuild,
        root_codes=RootCodeRange(*arguments.root_codes),
        retention_days=arguments.retention_days,
    )
    run(
        _open_store(spark, arguments),
        _build_feed(arguments),
        settings,
        TrustedDomains.of(spark, arguments.trusted),
    )


def _watch(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest the latest feed files into a rolling event log, and show raised, ongoing and cleared alerts."""
    store = _open_store(spark, arguments)
    settings = RunSettings(
        slots=RUN_MODES.get(arguments.mode, arguments.slots),
        root_codes=RootCodeRange(*arguments.root_codes),
        retention_days=arguments.retention_days,
    )
    run_alerting(store, _build_feed(arguments), settings, arguments.threshold)
    store.alerts.read().filter("alert_state != 'none'").orderBy("z_score").show(26 * 26)


def _catch_up(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill from the feed, committing after each batch. Rerun with the same run ID to resume."""
    catch_up(
        _open_store(spark, arguments),
        _build_feed(arguments),
        arguments.run_id,
        arguments.slots,
        arguments.slots_per_batch,
        RootCodeRange(*arguments.root_codes),
        arguments.max_batches,
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest files as they arrive, and refresh the dashboard tables after each micro-batch."""
    store = _open_store(spark, arguments)
    settings = _build_run_settings(
        arguments,
        root_codes=RootCodeRange(*arguments.root_codes),
        retention_days=arguments.retention_days,
    )
    trusted_domains = TrustedDomains.of(spark, arguments.trusted)
    refresh = make_dashboard_refresher(
        store, trusted_domains, settings, lambda: _resolve_run_time(arguments)
    )
    start_stream = ingest_landed_files
    if arguments.index_updates:
        start_stream = partial(
            ingest_announced_files, index_updates=arguments.index_updates
        )
    store.set_up()
    countries = load_countries(store, arguments.boundaries)
    with tuned_for_small_files(spark):
        stream = start_stream(
            store,
            arguments.landing,
            countries,
            settings,
            arguments.checkpoint,
            refresh,
            arguments.every,
        )
        stream.awaitTermination()


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Refresh the summary, map and article tables from the event log."""
    refresh_dashboard(
        _open_store(spark, arguments),
        TrustedDomains.of(spark, arguments.trusted),
        _build_run_settings(arguments),
    )


def _prune(spark: SparkSession, arguments: Arguments) -> None:
    """Delete events outside the retention period from the event log."""
    _open_store(spark, arguments).log.prune(arguments.retention_days)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the event log and skipped-files table, and print each table's obsolete folders."""
    store = _open_store(spark, arguments)
    store.log.compact()
    store.skipped_files.compact()
    for table in store.tables:
        for folder in table.obsolete_folders():
            print(folder)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a built-in job or report on a folder of Parquet tables."""
    query = get_all_queries()[arguments.name]
    if "clock" in inspect.signature(query).parameters:
        query = partial(query, clock=_resolve_run_time(arguments))
    result_df = query(spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _open_store(spark: SparkSession, arguments: Arguments) -> Store:
    return Store(spark, arguments.store, dict(arguments.location), arguments.log_grain)


def _resolve_run_time(arguments: Arguments) -> datetime:
    return arguments.clock or datetime.now(UTC)


def _build_feed(arguments: Arguments) -> Feed:
    return Feed(arguments.manifest, arguments.landing, arguments.boundaries)


def _build_run_settings(arguments: Arguments, **ingest_settings: object) -> RunSettings:
    return RunSettings(
        clock=_resolve_run_time(arguments),
        articles_per_country=arguments.articles,
        export_json=arguments.export_json,
        **ingest_settings,
    )


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number of 1 or more")
    return int(text)


def _add_store_options(command: Parser) -> None:
    command.add_argument(
        "--store", required=True, help="folder of the log and the published tables"
    )
    command.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("OUTPUT", "PATH"),
        help=f"keep one of {', '.join(OUTPUTS)} outside the store's folder",
    )
    command.add_argument(
        "--log-grain",
        choices=["month", "day"],
        default="month",
        help="period of a log folder",
    )


def _add_manifest_option(command: Parser) -> None:
    command.add_argument(
        "--manifest", required=True, help="the feed's index, a text file"
    )


def _add_boundaries_option(command: Parser) -> None:
    command.add_argument(
        "--boundaries",
        required=True,
        help="GeoJSON file with the properties COUNTRY and ISO",
    )


def _add_ingest_options(command: Parser) -> None:
    _add_boundaries_option(command)
    command.add_argument(
        "--landing", required=True, help="folder of the downloaded ZIP files"
    )
    command.add_argument(
        "--root-codes",
        nargs=2,
        type=_parse_positive_int,
        default=(CONFLICT_CODES.lowest, CONFLICT_CODES.highest),
        metavar=("LOWEST", "HIGHEST"),
        help="the kinds of action to keep (default: %(default)s)",
    )


def _add_size_options(command: Parser) -> None:
    size_group = command.add_mutually_exclusive_group()
    size_group.add_argument(
        "--mode", choices=RUN_MODES, help="a preset number of slots"
    )
    size_group.add_argument(
        "--slots",
        type=_parse_positive_int,
        help="how many of the newest 15-minute slots to read",
    )


def _add_clock_option(command: Parser) -> None:
    command.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="time to take as now; UTC unless it has a zone",
    )


def _add_publish_options(command: Parser) -> None:
    _add_clock_option(command)
    command.add_argument(
        "--trusted",
        nargs="*",
        default=DEFAULT_REPUTABLE_DOMAINS,
        help="the reputable domains",
    )
    command.add_argument(
        "--articles",
        type=_parse_positive_int,
        default=ARTICLES_PER_COUNTRY,
        help="articles per country",
    )
    command.add_argument(
        "--export-json", action="store_true", help="also export JSON attribute records"
    )


def _build_parser() -> Parser:
    parser = Parser(
        prog="tremorline",
        description="Tone and escalation analytics for geolocated news events.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        job: Callable[[SparkSession, Arguments], None],
        *options: Callable[[Parser], None],
    ) -> Parser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for add_options in options:
            add_options(command)
        return command

    command = add_command("setup", _setup, _add_store_options)
    command.add_argument(
        "--map-features", help="Parquet table with objectid, iso and country_name"
    )
    command.add_argument(
        "--import-log",
        help="Parquet table of events, one row per id, to start the log from",
    )

    add_command(
        "check",
        _check,
        _add_store_options,
        _add_manifest_option,
        _add_boundaries_option,
        _add_clock_option,
    )

    feed_options = (_add_store_options, _add_manifest_option, _add_ingest_options)

    command = add_command(
        "run", _run, *feed_options, _add_size_options, _add_publish_options
    )
    command.add_argument(
        "--rebuild", action="store_true", help="discard the log, summary and labels"
    )
    command.add_argument(
        "--retention-days",
        type=_parse_positive_int,
        help="also prune the log to this many days",
    )

    command = add_command("watch", _watch, *feed_options, _add_size_options)
    command.add_argument(
        "--retention-days",
        type=_parse_positive_int,
        default=RETENTION_DAYS,
        help="days to keep",
    )
    command.add_argument(
        "--threshold",
        type=float,
        default=Z_SCORE_THRESHOLD,
        help="deviations below the norm that alert",
    )

    command = add_command("catch-up", _catch_up, *feed_options)
    command.add_argument("--run-id", required=True, help="any name for this catch-up")
    command.add_argument(
        "--slots",
        type=_parse_positive_int,
        default=RUN_MODES["weekly"],
        help="slots to reach back",
    )
    command.add_argument(
        "--slots-per-batch",
        type=_parse_positive_int,
        default=SLOTS_PER_BATCH,
        help="slots per commit",
    )
    command.add_argument(
        "--max-batches", type=_parse_positive_int, help="stop after this many batches"
    )

    command = add_command(
        "stream", _stream, _add_store_options, _add_ingest_options, _add_publish_options
    )
    command.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    command.add_argument(
        "--index-updates",
        help="folder of new index lines to follow in place of the landing folder",
    )
    command.add_argument(
        "--every",
        help="an interval such as '15 minutes'; without it, stop once caught up",
    )
    command.add_argument(
        "--retention-days",
        type=_parse_positive_int,
        help="also prune the log to this many days",
    )

    add_command("publish", _publish, _add_store_options, _add_publish_options)

    command = add_command("prune", _prune, _add_store_options)
    command.add_argument(
        "--retention-days",
        type=_parse_positive_int,
        default=RETENTION_DAYS,
        help="days to keep",
    )

    add_command("compact", _compact, _add_store_options)

    queries = get_all_queries()
    command = add_command("query", _query, _add_clock_option)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--data", required=True, help="folder of NAME.parquet tables, or of a store"
    )
    command.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return parser
