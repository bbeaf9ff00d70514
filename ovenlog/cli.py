"""Command-line interface with one subcommand per job, plus ``query`` to run any plan.

Cluster settings come from ``spark-submit``. Job failures propagate as exceptions, so the process exits
with a non-zero status and a scheduler can retry it.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ovenlog.functions.dates import DATE_PATTERNS
from ovenlog.jobs import (
    compaction,
    corrections,
    daily,
    history,
    ingest,
    monitor,
    repairs,
    reporting,
    withdrawal,
)
from ovenlog.operators.control_limits import THREE_SIGMA, LimitRule
from ovenlog.operators.summaries import build_dashboard_views
from ovenlog.plans.catalog import discover_plans
from ovenlog.schemas import LOGS
from ovenlog.session import build_session
from ovenlog.sources.dataset import Dataset
from ovenlog.sources.drop_folder import (
    MIN_FILE_AGE,
    DropFolder,
    capture_drop_folder,
    open_drop_folder,
)
from ovenlog.sources.warehouse import Warehouse, is_warehouse
from ovenlog.streaming.arrivals import WATCH_INTERVAL, watch_drop_folder

Command = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], None]

# Options of ``query`` that are forwarded to the plan as keyword arguments.
QUERY_PARAMETERS = ("day", "period", "skus", "sku", "start", "weeks", "cutoff")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    if args.command == "plans":
        print(_describe_plans(args.plan))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ovenlog").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand's help text."""
    parser = ArgumentParser(
        prog="ovenlog",
        description="Production, quality and delivery analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_groups: Options
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    import_parser = add_command("import", _import, _warehouse_options)
    import_parser.add_argument(
        "source",
        help="folder with production_metrics.parquet and store_deliveries.parquet",
    )
    add_command("ingest", _ingest, _warehouse_options, _drop_folder_options)
    add_command("correct", _correct, _warehouse_options, _drop_folder_options)
    add_command("capture", _capture, _warehouse_options, _drop_folder_options)
    repair_parser = add_command("repair", _repair, _warehouse_options)
    repair_parser.add_argument("destination", help="folder for the CSV files")
    repair_parser.add_argument(
        "--after-batch",
        type=int,
        default=0,
        help="the last batch that was already repaired",
    )
    add_command("reload", _reload, _warehouse_options, _date_options)
    withdraw_parser = add_command("withdraw", _withdraw, _warehouse_options)
    withdraw_parser.add_argument(
        "file_ids", type=int, nargs="+", metavar="FILE_ID", help="as in the ledger"
    )
    compact_parser = add_command("compact", _compact, _warehouse_options)
    compact_parser.add_argument(
        "--file-mb",
        type=int,
        default=compaction.TARGET_FILE_BYTES // 2**20,
        help="size of a merged file",
    )

    add_command("monitor", _monitor, _warehouse_options, _rule_options)
    add_command("report", _report, _warehouse_options).add_argument(
        "--day", type=date.fromisoformat, help="another day"
    )
    add_command("backfill", _backfill, _warehouse_options)
    add_command(
        "daily", _daily, _warehouse_options, _drop_folder_options, _rule_options
    )

    watch_parser = add_command(
        "watch", _watch, _warehouse_options, _drop_folder_options, _rule_options
    )
    watch_parser.add_argument(
        "--interval",
        default=WATCH_INTERVAL,
        help="time between looks (default: %(default)s)",
    )

    add_command(
        "dashboard",
        _dashboard,
        _warehouse_options,
        _sku_filter_options,
        _output_options,
    )
    add_command("export", _export, _warehouse_options).add_argument(
        "destination", help="folder for the CSV files"
    )

    query_parser = add_command("query", _query, _sku_filter_options, _output_options)
    query_parser.add_argument(
        "plan",
        choices=discover_plans(),
        metavar="plan",
        help="one of those that 'plans' lists",
    )
    query_parser.add_argument("data_dir", help="a dataset folder or a warehouse")
    query_parser.add_argument("--sku", help="the SKU whose history to show")
    query_parser.add_argument(
        "--start", type=date.fromisoformat, help="first date of a calendar"
    )
    query_parser.add_argument("--weeks", type=int, help="length of a calendar")
    query_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first date after the training rows or the first run",
    )

    plans_parser = subparsers.add_parser(
        "plans", help="List the plans that 'query' can run, or explain one."
    )
    plans_parser.add_argument(
        "plan", nargs="?", choices=discover_plans(), metavar="plan"
    )
    return parser


def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from historical data. Non-empty tables are skipped."""
    source = Dataset(spark, args.source)
    history.import_history(
        Warehouse(spark, args.warehouse), {log: source.log(log) for log in LOGS}
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load and archive pending files, keeping the first row for each date and SKU."""
    folder, warehouse = _open_for_loading(spark, args)
    ingest.load_pending_files(folder, warehouse)
    ingest.archive_loaded_files(folder, warehouse)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Upsert pending production files as corrections and archive them, keeping the last row for each key."""
    folder, warehouse = _open_for_loading(spark, args)
    corrections.apply_corrections(folder, warehouse)
    ingest.archive_loaded_files(folder, warehouse)


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Snapshot pending files into the warehouse as raw lines for plans to audit, without loading them."""
    folder, _ = _open_for_loading(spark, args)
    capture_drop_folder(folder, Dataset(spark, args.warehouse))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Export quarantined lines with repairable dates as CSV files for re-ingestion."""
    repairs.export_repairs(
        _open_existing_warehouse(spark, args), args.destination, args.after_batch
    )


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload quarantined lines that now pass validation, either as is or after date repair."""
    repairs.reload_quarantine(
        Warehouse(
            spark, _open_existing_warehouse(spark, args).folder, args.date_patterns
        )
    )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back loaded files from the log tables, as if they had never been ingested."""
    withdrawal.withdraw_files(
        _open_existing_warehouse(spark, args),
        spark.createDataFrame(pa.table({"file_id": args.file_ids})),
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each month of both log tables."""
    compaction.compact_tables(
        _open_existing_warehouse(spark, args), args.file_mb * 2**20
    )


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Check every SKU against its control limit and publish the new alerts."""
    monitor.monitor_warehouse(_open_existing_warehouse(spark, args), _rule(args))


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the daily report, by default for the latest day."""
    warehouse = _open_existing_warehouse(spark, args)
    reporting.publish_daily_report(
        warehouse.production.read(),
        warehouse.outbox,
        args.day or warehouse.latest_day(),
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the report metrics and worst SKUs for every stored day."""
    warehouse = _open_existing_warehouse(spark, args)
    reporting.backfill_reports(warehouse.production.read(), warehouse.outbox)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Ingest, monitor and report, resuming from where the last run stopped."""
    daily.run_daily_operations(*_open_for_loading(spark, args), rule=_rule(args))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Watch the drop folder and trigger the daily job when files arrive."""
    watch_drop_folder(
        *_open_for_loading(spark, args), _rule(args), args.interval
    ).awaitTermination()


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the day, period and cumulative views."""
    production_df = _open_existing_warehouse(spark, args).production.read()
    _write_or_show(
        build_dashboard_views(production_df, args.day, args.period, args.skus), args
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export both log tables as CSV files that can be ingested from a drop folder."""
    warehouse = _open_existing_warehouse(spark, args)
    history.export_history(
        spark, {log: warehouse.log(log).read() for log in LOGS}, args.destination
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a plan without modifying its input directory."""
    plan = discover_plans()[args.plan]
    plan_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in QUERY_PARAMETERS and value is not None
    }
    if unsupported := plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} takes no --{min(unsupported)}.")
    _write_or_show(plan(spark, args.data_dir, **plan_kwargs), args)


def _describe_plans(plan_name: str | None) -> str:
    docstrings = {name: inspect.getdoc(plan) for name, plan in discover_plans().items()}
    return (
        docstrings[plan_name]
        if plan_name
        else "\n".join(
            f"{name:28} {text.splitlines()[0]}" for name, text in docstrings.items()
        )
    )


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables and the outbox"
    )


def _drop_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--drop", required=True, help="folder that receives the CSV files"
    )
    parser.add_argument(
        "--archive",
        required=True,
        help="folder for loaded files, on the same file system",
    )
    parser.add_argument(
        "--settle",
        type=float,
        default=MIN_FILE_AGE.total_seconds(),
        help="seconds that a file must lie unchanged",
    )
    _date_options(parser)


def _date_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-patterns",
        nargs="+",
        default=DATE_PATTERNS,
        metavar="PATTERN",
        help="such as d/M/yyyy, best first",
    )


def _rule_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sigmas",
        type=float,
        default=THREE_SIGMA.sigmas,
        help="distance of the limit from the mean",
    )
    parser.add_argument(
        "--min-points",
        type=int,
        default=THREE_SIGMA.min_points,
        help="rows a SKU needs for a limit",
    )


def _sku_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="day to show, and up to which to accumulate",
    )
    parser.add_argument(
        "--period",
        type=_parse_period,
        metavar="START[,END]",
        help="dates of the period, both included",
    )
    parser.add_argument("--skus", nargs="*", metavar="SKU", help="the SKUs to keep")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse or exit if it is missing, so a mistyped path does not look like a plant with no issues."""
    if not is_warehouse(spark, args.warehouse):
        raise SystemExit(f"Nothing has been loaded into {args.warehouse}.")
    return Warehouse(spark, args.warehouse)


def _open_for_loading(
    spark: SparkSession, args: Namespace
) -> tuple[DropFolder, Warehouse]:
    folder = open_drop_folder(
        spark, args.drop, args.archive, timedelta(seconds=args.settle)
    )
    return folder, Warehouse(spark, args.warehouse, args.date_patterns)


def _rule(args: Namespace) -> LimitRule:
    return LimitRule(args.sigmas, args.min_points)


def _parse_period(text: str) -> tuple[date, date]:
    start, _, end = text.partition(",")
    return date.fromisoformat(start), date.fromisoformat(end or start)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)
