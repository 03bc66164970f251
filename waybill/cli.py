"""Command-line interface. Each job is a subcommand that a scheduler can run and retry on failure."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.folder import Folder
from waybill.functions.times import to_utc
from waybill.jobs.collect import publish_new_orders
from waybill.jobs.database import DatabaseLanding, collect_in_database
from waybill.jobs.extract import OrderLog, append_order_log
from waybill.jobs.flow import OrderPipeline
from waybill.jobs.land import Landing, archive_landing, land_topic
from waybill.jobs.load import (
    BACKFILL_TIME_COLUMNS,
    backfill_range,
    run_incremental_load,
)
from waybill.jobs.recover import recover_missed_rows
from waybill.jobs.static_data import refresh_dimension
from waybill.jobs.upkeep import compact_by_month, repair_sinks
from waybill.operators.csv_lines import parse_lines
from waybill.operators.curation import curate_orders
from waybill.operators.increments import filter_time_range
from waybill.plans.catalog import discover_queries
from waybill.schemas import (
    CATEGORY_DICTIONARY_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    REJECTED_RECORD_SCHEMA,
)
from waybill.session import get_session
from waybill.sources.csv_files import read_lines, write_dimension
from waybill.sources.database import DatabaseTable, read_jdbc_increment
from waybill.sources.marketplace import Marketplace
from waybill.sources.topic import BrokerTopic, Topic
from waybill.storage.cursor import INITIAL_CURSOR, Cursor, Increment
from waybill.storage.sinks import (
    LOAD_DATE_COL,
    AppendOnlyStore,
    ConnectorSink,
    CuratedStore,
    FolderSink,
    WarehouseSink,
)
from waybill.storage.tables import BATCH_ID_COL, BatchTable, SnapshotTable
from waybill.streaming import alerts, views
from waybill.streaming import flow as streams
from waybill.streaming.runner import AVAILABLE_NOW, EVERY_FIVE_MINUTES, Interval

Arguments = argparse.Namespace
VIEWS = {
    "arrivals": views.ArrivalWindows,
    "sessions": views.CollectorSessions,
    "stalled": views.StalledOrders,
    "scorecard": views.LiveScorecard,
}


def _instant(text: str) -> datetime:
    return to_utc(int(text) if text.isdigit() else text)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_TIMESTAMP_KWARGS = {"type": _instant, "metavar": "TIME"}
_DURATION_KWARGS = {"type": _seconds, "metavar": "SECONDS"}
_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
OPTIONS = {
    "data": {"help": "folder that holds the marketplace's tables as <name>.parquet"},
    "output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
    "work-dir": {
        "help": "folder in which the query keeps what it stores, instead of scratch"
    },
    "set": {
        **_KEY_VALUE_KWARGS,
        "help": "a time or number that the query takes, such as since=2024-03-01",
    },
    "source": {"help": "CSV file, or folder of CSV files"},
    "target": {"help": "folder to write to"},
    "root": {"help": "folder for the tables and cursors of all stages"},
    "state": {"help": "folder for this job's cursor or checkpoint"},
    "log": {"help": "folder of the order log"},
    "topic": {"help": "folder of the message topic, or with --bus its name"},
    "bus": {"help": "Spark connector of a message broker, such as kafka"},
    "bus-option": {
        **_KEY_VALUE_KWARGS,
        "help": "an option of that connector, such as its servers",
    },
    "landing": {
        "help": "folder of the landing table, or the jdbc: URL of its database"
    },
    "table": {
        "default": "order_landing",
        "help": "name of the landing table in the database",
    },
    "load-column": {
        "default": "load_timestamp",
        "help": "the database's column of load times",
    },
    "jdbc-option": {
        **_KEY_VALUE_KWARGS,
        "help": "one of Spark's JDBC options, such as user",
    },
    "warehouse": {"help": "name of the warehouse table in Spark's catalog"},
    "warehouse-location": {"help": "folder for the warehouse table's files"},
    "warehouse-format": {
        "help": "Spark data source of an outside warehouse that takes appends"
    },
    "warehouse-option": {
        **_KEY_VALUE_KWARGS,
        "help": "an option of that data source, such as table or path",
    },
    "database": {
        "help": "jdbc: or sqlite: URL of the database with the log and the landing table"
    },
    "log-table": {
        "default": "order_log",
        "help": "name of the log table in the database",
    },
    "multiline": {"action": "store_true", "help": "quoted fields may hold line breaks"},
    "chunk-size": {"type": int, "help": "most messages in one file of the topic"},
    "folder": {"help": "Parquet folder of curated rows"},
    "log-time": {
        **_TIMESTAMP_KWARGS,
        "help": "log time of the extract, which also names the load",
    },
    "now": {**_TIMESTAMP_KWARGS, "help": "records logged later wait for the next run"},
    "since": {
        **_TIMESTAMP_KWARGS,
        "help": "start of the range, left out; ISO text or epoch seconds",
    },
    "until": {**_TIMESTAMP_KWARGS, "help": "end of the range, included"},
    "clock": {"choices": BACKFILL_TIME_COLUMNS, "default": BACKFILL_TIME_COLUMNS[0]},
    "view": {"choices": VIEWS},
    "every": {
        **_DURATION_KWARGS,
        "default": EVERY_FIVE_MINUTES,
        "help": "how often to look for new rows",
    },
    "look-back": {
        **_DURATION_KWARGS,
        "help": "look for redeliveries only among rows loaded this recently",
    },
    "once": {"action": "store_true", "help": "take what has arrived, then stop"},
    "max-files": {
        "type": int,
        "help": "most files, or with --bus messages, to pull at a time",
    },
}
_STORE_OPTIONS = "warehouse warehouse-location folder state"
_WAREHOUSE_OPTIONS = "warehouse warehouse-location warehouse-format warehouse-option"
_TOPIC_OPTIONS = "chunk-size bus bus-option"
_DATABASE_OPTIONS = "table load-column jdbc-option"


def _build_curated_store(spark: SparkSession, args: Arguments) -> CuratedStore:
    warehouse = WarehouseSink(spark, args.warehouse, args.warehouse_location)
    return CuratedStore(warehouse, FolderSink(spark, args.folder), args.state)


def _build_store(
    spark: SparkSession, args: Arguments
) -> CuratedStore | AppendOnlyStore:
    if args.warehouse_format and not args.warehouse:
        external_sink = ConnectorSink(
            args.warehouse_format, dict(args.warehouse_option)
        )
        return AppendOnlyStore(
            external_sink, FolderSink(spark, args.folder), args.state
        )
    if args.warehouse_format or not (args.warehouse and args.warehouse_location):
        raise SystemExit(
            "give either --warehouse and --warehouse-location, or --warehouse-format"
        )
    return _build_curated_store(spark, args)


def _build_topic(spark: SparkSession, args: Arguments) -> Topic | BrokerTopic:
    if args.bus:
        return BrokerTopic(spark, args.topic, args.bus, dict(args.bus_option))
    return Topic(spark, args.topic, args.chunk_size)


def _cursor(spark: SparkSession, args: Arguments) -> Cursor:
    return Cursor(spark, f"{args.state}/cursor")


def _get_rejects_table(spark: SparkSession, args: Arguments) -> BatchTable:
    return BatchTable(spark, f"{args.state}/rejects", REJECTED_RECORD_SCHEMA)


def _read_landing(
    spark: SparkSession, args: Arguments, since: datetime | None = None
) -> DataFrame:
    if not args.landing.startswith("jdbc:"):
        records = Landing.at(spark, args.landing).records.existing()
        return records.read_after("load_timestamp", since) if since else records.read()
    table = DatabaseTable(args.landing, args.table, dict(args.jdbc_option))
    landing_df = read_jdbc_increment(
        spark, table, since or INITIAL_CURSOR, clock=args.load_column
    )
    return landing_df.withColumnRenamed(args.load_column, "load_timestamp")


def _get_load_watermark(spark: SparkSession, args: Arguments) -> datetime:
    """Return the load's high-water mark. Exit if a load was interrupted or none has completed."""
    cursor = _cursor(spark, args)
    if cursor.interrupted():
        raise SystemExit("a load was interrupted: run it again first")
    if cursor.position() == INITIAL_CURSOR:
        raise SystemExit(f"no load has finished under {args.state}")
    return cursor.position()


def _check_state_not_shared(
    spark: SparkSession, args: Arguments, conflicting_dir: str
) -> None:
    """Exit if the batch and streaming loads would share state, as their batch IDs are independent."""
    if Folder(spark, args.state).exists(conflicting_dir):
        raise SystemExit(
            f"{args.state} holds a {conflicting_dir}: use either load or stream-curate on it"
        )


def _get_trigger_interval(args: Arguments) -> Interval:
    return AVAILABLE_NOW if args.once else args.every


def _print_increment(increment: Increment | None) -> None:
    if increment:
        print(
            f"run {increment.run_no}: after {increment.since} up to {increment.until}"
        )
    else:
        print("nothing new")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    query_fn = discover_queries()[args.name]
    params = {
        name: int(value) if value.isdigit() else value for name, value in args.set
    }
    if args.work_dir:
        params["work_dir"] = args.work_dir
    if unknown := set(params) - set(inspect.signature(query_fn).parameters):
        raise SystemExit(f"{args.name} takes no {', '.join(sorted(unknown))}")
    result_df = query_fn(spark, args.data, **params)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)


def load_extract(spark: SparkSession, args: Arguments) -> None:
    """Append order CSV files to the order log, quarantining invalid lines."""
    log = OrderLog.at(spark, args.log)
    counts = append_order_log(
        read_lines(spark, args.source), log, args.log_time, args.multiline
    )
    print(
        f"{counts.accepted} lines accepted, {counts.rejected} rejected, {counts.skipped} skipped"
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish new valid records from the order log to the topic."""
    cursor = _cursor(spark, args)
    log = OrderLog.at(spark, args.log).records.existing()
    topic = _build_topic(spark, args)
    rejects = _get_rejects_table(spark, args)
    log_df = log.read_after("log_time", cursor.position())
    _print_increment(publish_new_orders(log_df, topic, rejects, cursor, args.now))


def land(spark: SparkSession, args: Arguments) -> None:
    """Consume pending messages into the landing table."""
    landing = Landing.at(spark, args.landing, look_back=args.look_back)
    batch_count = land_topic(Topic(spark, args.topic), landing)
    print(f"pulls landed: {batch_count}")


def recover(spark: SparkSession, args: Arguments) -> None:
    """Add late-arriving log rows missed by the publish cursor to the landing table."""
    log_df = OrderLog.at(spark, args.log).records.existing().read()
    watermark = _cursor(spark, args).position()
    recovered_df = recover_missed_rows(
        log_df, Landing.at(spark, args.landing), watermark
    )
    print(f"rows recovered: {recovered_df.count()}")


def load(spark: SparkSession, args: Arguments) -> None:
    """Incrementally curate landing rows into the warehouse table and the Parquet folder."""
    _check_state_not_shared(spark, args, "checkpoint")
    store = _build_store(spark, args)
    cursor = _cursor(spark, args)
    _print_increment(
        run_incremental_load(
            _read_landing(spark, args, cursor.position()), store, cursor
        )
    )


def collect(spark: SparkSession, args: Arguments) -> None:
    """Publish and ingest new records using database-backed log and landing tables."""
    log_table, landing_table = (
        DatabaseTable(args.database, name, dict(args.jdbc_option))
        for name in (args.log_table, args.table)
    )
    landing = DatabaseLanding(
        landing_table,
        BatchTable(spark, f"{args.state}/unusable", REJECTED_MESSAGE_SCHEMA),
    )
    topic = Topic(spark, args.topic, args.chunk_size)
    rejects = _get_rejects_table(spark, args)
    _print_increment(
        collect_in_database(
            log_table, topic, landing, rejects, _cursor(spark, args), args.now
        )
    )


def archive(spark: SparkSession, args: Arguments) -> None:
    """Archive landing rows up to a cutoff time, capped at the load's high-water mark."""
    until = archive_landing(
        Landing.at(spark, args.landing), _cursor(spark, args), args.until
    )
    print(f"archived up to {until}")


def run_flow(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline on order CSV files: load-extract, publish, land and load."""
    pipeline = OrderPipeline(spark, args.root, args.warehouse)
    _print_increment(pipeline.run(read_lines(spark, args.source), args.log_time))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Reprocess a historical time range. Later loads do not duplicate its rows."""
    _check_state_not_shared(spark, args, "checkpoint")
    backfill_range(
        _read_landing(spark, args),
        _build_curated_store(spark, args),
        args.since,
        args.until,
        args.clock,
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Detect and repair missing or duplicate rows in the curated sinks."""
    watermark = _get_load_watermark(spark, args)
    loaded_df = filter_time_range(
        _read_landing(spark, args), None, watermark, "load_timestamp"
    )
    report_df = repair_sinks(
        curate_orders(loaded_df), _build_curated_store(spark, args)
    )
    report_df.filter("missing_rows + surplus_rows > 0").orderBy(
        "sink", LOAD_DATE_COL
    ).show(1000)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the curated Parquet folder by purchase month."""
    curated_df = FolderSink(spark, args.folder).read().drop(BATCH_ID_COL, LOAD_DATE_COL)
    target = SnapshotTable(spark, args.target)
    compact_by_month(curated_df, target)
    print(target.location(target.version()))


def stream_land(spark: SparkSession, args: Arguments) -> None:
    """Stream log records through the topic into the landing table."""
    _, consumer = streams.stream_to_landing(
        OrderLog.at(spark, args.log).records.stream(),
        _build_topic(spark, args),
        Landing.at(spark, args.landing, look_back=args.look_back),
        _get_rejects_table(spark, args),
        f"{args.state}/checkpoint",
        _get_trigger_interval(args),
        args.max_files,
    )
    if args.once:
        consumer.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def stream_curate(spark: SparkSession, args: Arguments) -> None:
    """Curate the landing stream into the warehouse table and the Parquet folder."""
    _check_state_not_shared(spark, args, "cursor")
    landing_stream = Landing.at(spark, args.landing).records.stream()
    store = _build_store(spark, args)
    checkpoint = f"{args.state}/checkpoint"
    streams.stream_curate(
        landing_stream, store, checkpoint, _get_trigger_interval(args)
    ).awaitTermination()


def watch(spark: SparkSession, args: Arguments) -> None:
    """Maintain a streaming view of the landing table."""
    static_dfs = ()
    if args.view == "scorecard":
        if not args.data:
            raise SystemExit(
                "the scorecard needs --data, for the sellers and the reviews"
            )
        marketplace = Marketplace(spark, args.data)
        static_dfs = (marketplace.sellers, marketplace.reviews)
    view = VIEWS[args.view](spark, args.target, *static_dfs)
    landing_stream = Landing.at(spark, args.landing).records.stream()
    view.start(landing_stream, _get_trigger_interval(args)).awaitTermination()
    view.read().show(50)


def alert_on_lag(spark: SparkSession, args: Arguments) -> None:
    """Stream alerts for log records that do not reach the landing table within five minutes."""
    monitor = alerts.LagMonitor(
        Landing.at(spark, args.landing).records, args.target, args.state
    )
    monitor.start(
        OrderLog.at(spark, args.log).records.stream(), args.every
    ).awaitTermination()


def refresh_dictionary(spark: SparkSession, args: Arguments) -> None:
    """Republish the category dictionary if the source CSV differs from the current snapshot."""
    parsed_df = parse_lines(read_lines(spark, args.source), CATEGORY_DICTIONARY_SCHEMA)
    target = SnapshotTable(spark, args.target)
    changes_df = refresh_dimension(
        parsed_df.select(*CATEGORY_DICTIONARY_SCHEMA.names), target
    )
    changes_df.groupBy("change_type").count().show()


def export_static(spark: SparkSession, args: Arguments) -> None:
    """Export the buyer and geolocation dimensions as CSV."""
    marketplace = Marketplace(spark, args.data)
    write_dimension(marketplace.buyers, f"{args.target}/buyers")
    write_dimension(marketplace.geo_points, f"{args.target}/geo_points")


# Maps each command handler to its (required, optional) options.
COMMANDS: dict[Callable[[SparkSession, Arguments], None], tuple[str, str]] = {
    query: ("data", "output work-dir set"),
    load_extract: ("source log", "log-time multiline"),
    publish: ("log topic state", f"now {_TOPIC_OPTIONS}"),
    land: ("topic landing", "look-back"),
    recover: ("log landing state", ""),
    collect: ("database topic state", "log-table table jdbc-option now chunk-size"),
    load: ("landing folder state", f"{_WAREHOUSE_OPTIONS} {_DATABASE_OPTIONS}"),
    archive: ("landing state until", ""),
    run_flow: ("source root warehouse log-time", ""),
    backfill: (f"landing {_STORE_OPTIONS} since until", f"clock {_DATABASE_OPTIONS}"),
    repair: (f"landing {_STORE_OPTIONS}", _DATABASE_OPTIONS),
    compact: ("folder target", ""),
    stream_land: (
        "log topic landing state",
        f"every once max-files look-back {_TOPIC_OPTIONS}",
    ),
    stream_curate: ("landing folder state", f"{_WAREHOUSE_OPTIONS} every once"),
    watch: ("view landing target", "data every once"),
    alert_on_lag: ("log landing target state", "every"),
    refresh_dictionary: ("source target", ""),
    export_static: ("data target", ""),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    for handler, (required, optional) in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is query:
            subparser.add_argument("name", choices=discover_queries(), metavar="NAME")
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.run:
        args.run(get_session(f"waybill {args.run.__name__}"), args)
        return
    for name, query_fn in discover_queries().items():
        print(f"{name:<35}{inspect.getdoc(query_fn).splitlines()[0]}")
