"""Command-line interface, with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getmodule

from pyspark.sql import DataFrame, SparkSession

from spendtrail.archive.erase import erase_customers
from spendtrail.archive.erase_sources import SourceFolders, erase_from_sources
from spendtrail.archive.migrate import migrate_archive
from spendtrail.archive.retention import (
    RETENTION_DAYS,
    PERIOD_MONTHS,
    expire_snapshots,
    list_expired_folders,
)
from spendtrail.functions.dates import snapshot_date
from spendtrail.operators.customer_log import build_log
from spendtrail.plans.audience import export_audience
from spendtrail.plans.backfill import backfill
from spendtrail.plans.crawl import crawl
from spendtrail.plans.daily import publish_daily
from spendtrail.plans.edits import CorrectableLog, merge_edits
from spendtrail.plans.export import export_legacy
from spendtrail.plans.incremental import IncrementalLog
from spendtrail.plans.nightly import publish_cleansed
from spendtrail.plans.outlet import ingest_exports
from spendtrail.plans.validate import validate_lines
from spendtrail.registry import discover_queries, get_query_parameters, parse_arguments
from spendtrail.schema import HORIZONS
from spendtrail.session import build_session
from spendtrail.sources.batches import BatchTable
from spendtrail.sources.catalog import (
    create_archive_view,
    create_snapshot_table,
    recover_partitions,
    resolve_backing_table,
    get_table_location,
)
from spendtrail.sources.line_items import read_line_items, read_query
from spendtrail.sources.portable import write_portable_ddl
from spendtrail.sources.snapshots import list_partition_dates, has_snapshots
from spendtrail.sources.text_files import read_text_lines
from spendtrail.streaming.customer_log import CustomerLogStream
from spendtrail.streaming.edit_matching import EditMatchStream
from spendtrail.streaming.landing import LandingStream
from spendtrail.streaming.maturity import MaturityStream
from spendtrail.streaming.spells import BuyingSpellStream
from spendtrail.streaming.weekly_revenue import WeeklyRevenueStream
from spendtrail.workspace import save_table, make_unique_name

# Maps each streaming command to its job class and CLI options, in constructor argument order.
_STREAMS = {
    "stream-log": (CustomerLogStream, "--inbox", "--folder", "--run-date"),
    "stream-landing": (LandingStream, "--inbox", "--folder"),
    "stream-revenue": (WeeklyRevenueStream, "--inbox", "--folder"),
    "stream-maturity": (MaturityStream, "--inbox", "--folder", "--run-date"),
    "stream-spells": (BuyingSpellStream, "--inbox", "--folder", "--run-date"),
    "stream-edits": (EditMatchStream, "--inbox", "--edit-inbox", "--folder"),
}


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.sql:
        return read_query(spark, args.sql, dict(args.param), dict(args.column))
    return read_line_items(
        spark, args.source, args.source_format, dict(args.column), dict(args.option)
    )


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _create_table(spark: SparkSession, args: Namespace) -> None:
    """Create the snapshot table if it does not exist."""
    create_snapshot_table(spark, args.table, args.folder, args.horizons, args.format)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build the customer log and publish it as the snapshot for the day before the run date."""
    settings = {
        "horizons": args.horizons,
        "strict": args.strict,
        "single_file": args.single_file,
    }
    settings["report_table"] = f"{args.table}_reports"
    publish_daily(
        spark, _lines(spark, args), args.folder, args.table, args.run_date, **settings
    )


def _publish_cleansed(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate reloaded lines, apply corrections, validate, resolve email changes, apply erasures, and publish."""
    feed_dfs = map(spark.read.parquet, (args.edits, args.changes, args.requests))
    report_df = publish_cleansed(
        _lines(spark, args), *feed_dfs, args.folder, args.table, args.run_date
    )
    _print_rows(report_df.orderBy("stage_no"))


def _export_audience(spark: SparkSession, args: Namespace) -> None:
    """Export the changes to the advertising audience since the previous export."""
    changes_df = export_audience(
        _lines(spark, args), spark.read.parquet(args.requests), args.folder, args.batch
    )
    _print_rows(changes_df.groupBy("action").count())


def _export_ddl(spark: SparkSession, args: Namespace) -> None:
    """Export the DDL for a CSV snapshot table and its partitions, for use in other SQL engines."""
    dates = list_partition_dates(spark, args.folder)
    print(
        *write_portable_ddl(
            spark, args.out, args.table, args.folder, dates, args.horizons
        ),
        sep=";\n",
        end=";\n",
    )


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a state table that were superseded by compaction, so a retention policy can delete them."""
    for path in BatchTable(spark, args.folder).superseded():
        print(path)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill snapshots for run dates without a successful daily run."""
    job_runs_df = spark.read.parquet(args.job_runs)
    backfill(
        _lines(spark, args),
        job_runs_df,
        args.folder,
        args.table,
        args.since,
        args.run_date,
        args.horizons,
    )


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Register snapshot partitions that are missing from the catalog."""
    if args.folder:
        if not has_snapshots(spark, args.folder, args.format):
            raise SystemExit(f"There are no {args.format} snapshots in {args.folder}")
        if args.old_files:
            create_archive_view(spark, args.table, args.folder, args.horizons)
        else:
            _create_table(spark, args)
    for partition_date, file_count in sorted(
        recover_partitions(spark, args.table).items()
    ):
        print(f"{partition_date}: {file_count} files")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old snapshot partitions, keeping one per period, and list the folders that can be deleted."""
    retention_policy = args.run_date, args.keep_days, args.period
    _print_rows(expire_snapshots(spark, args.table, *retention_policy, args.dry_run))
    for path in list_expired_folders(spark, args.table, *retention_policy):
        print(path)


def _export_legacy(spark: SparkSession, args: Namespace) -> None:
    """Export the customer log in the legacy file layout."""
    log_df = build_log(_lines(spark, args), args.run_date)
    export_legacy(log_df, args.folder, snapshot_date(args.run_date), args.single_file)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a numbered batch of sales lines into the incremental customer log."""
    log = IncrementalLog(spark, args.folder, args.horizons, args.view)
    if not log.apply(_lines(spark, args), args.batch, args.run_date):
        print(f"Batch {args.batch} had been applied before; nothing changed")


def _merge_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge a feed of corrections into the sales lines and write the result."""
    merge_edits(_lines(spark, args), spark.read.parquet(args.edits), args.folder)


def _correct_log(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored log for customers whose lines were edited. The first run initialises the log."""
    lines_df = _lines(spark, args)
    log = CorrectableLog(spark, args.folder, args.run_date, args.view)
    log.initialise(lines_df)
    log.refresh(lines_df, spark.read.parquet(args.edits), args.batch).groupBy(
        "change_kind"
    ).count().show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate sales lines and split them into accepted and quarantined rows."""
    validate_lines(_lines(spark, args), args.folder, args.strict)


def _ingest_outlet(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of outlet CSV exports as typed sales lines."""
    ingest_exports(read_text_lines(spark, args.files), args.folder)


def _migrate_archive(spark: SparkSession, args: Namespace) -> None:
    """Migrate the legacy CSV files in FILES/snapshots to a Parquet table, repairing order counts."""
    migrate_archive(
        read_text_lines(spark, args.files), args.folder, args.table
    ).groupBy("reason").count().show()


def _crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl a directory tree of CSV files and catalog the tables found."""
    columns_df = crawl(
        read_text_lines(spark, args.files), args.folder, args.table_prefix
    )
    _print_rows(columns_df.orderBy("table_name", "column_no"))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase customers from every snapshot of a table, including unregistered partitions."""
    _recover(spark, args)
    report_df = erase_customers(spark, args.table, spark.read.parquet(args.requests))
    report_path = f"{get_table_location(spark, resolve_backing_table(spark, args.table))}/_erasures/{make_unique_name('report')}"
    _print_rows(save_table(report_df, report_path).orderBy("partition_date"))
    print(f"The report is stored in {report_path}")


def _erase_sources(spark: SparkSession, args: Namespace) -> None:
    """Erase customers from the source tables and raw files, and write a receipt for each request to FOLDER."""
    sources = SourceFolders(*(getattr(args, name) for name in SourceFolders._fields))
    _print_rows(
        erase_from_sources(
            spark, sources, spark.read.parquet(args.requests), args.folder
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    job_class, *options = _STREAMS[args.command]
    option_values = (
        getattr(args, option.removeprefix("--").replace("-", "_")) for option in options
    )
    job = job_class(spark, *option_values, args.view)
    active_queries = job.start(args.interval)
    # Poll the queries round-robin so that a failure in any of them is raised.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
    if isinstance(job, MaturityStream):
        job.advance_to(args.run_date)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of shop tables."""
    query = discover_queries()[args.name]
    query_kwargs = parse_arguments(query, dict(args.set))
    if args.run_date:
        if "as_of" not in get_query_parameters(query):
            raise SystemExit(f"{args.name} takes no run date")
        query_kwargs["as_of"] = args.run_date
    result_df = query(spark, args.data, **query_kwargs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)


def _print_queries() -> None:
    for name, query in discover_queries().items():
        parameters = ", ".join(get_query_parameters(query))
        print(f"{name}: {query.__doc__}" + (f" [{parameters}]" if parameters else ""))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_KEY_VALUE_OPTION = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        help="table of sales lines, or their path if --source-format is given",
    )
    source_group.add_argument("--sql", help="query that selects the sales lines")
    parser.add_argument(
        "--source-format", help="parquet, csv, json, orc or any other Spark format"
    )
    parser.add_argument(
        "--option", help="reader option of --source", **_KEY_VALUE_OPTION
    )
    parser.add_argument(
        "--param", help="value of a :NAME parameter in --sql", **_KEY_VALUE_OPTION
    )
    parser.add_argument(
        "--column",
        help="sales column NAME is the source's column VALUE",
        **_KEY_VALUE_OPTION,
    )


_SHARED_OPTIONS = {
    "--folder": {"required": True, "help": "where the job's output is stored"},
    "--table": {"required": True, "help": "name of the snapshot table"},
    "--files": {"required": True, "help": "folder of CSV files to read"},
    "--inbox": {
        "required": True,
        "help": "folder in which Parquet files of sales lines arrive",
    },
    "--edit-inbox": {
        "required": True,
        "help": "folder in which Parquet files of edits arrive",
    },
    "--edits": {
        "required": True,
        "help": "Parquet table of corrections to sales lines",
    },
    "--changes": {"required": True, "help": "Parquet table of changes of address"},
    "--requests": {"required": True, "help": "Parquet table of erasure requests"},
    "--view": {"help": "name under which the catalog shows the job's current rows"},
    "--batch": {
        "type": int,
        "required": True,
        "help": "number of this batch, from 1; must grow from run to run",
    },
    "--interval": {
        "help": "time between batches, such as '5 minutes'; without it the job catches up and ends"
    },
    "--run-date": {"type": date.fromisoformat, "required": True, "help": "yyyy-mm-dd"},
    "--horizons": {"type": int, "nargs": "+", "default": HORIZONS, "metavar": "DAYS"},
    "--format": {
        "choices": ("csv", "parquet", "orc"),
        "default": "csv",
        "help": "file format of a new table",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed date, quantity or price",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one file; only for small logs",
    },
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the subcommand's handler as `run`."""
    parser = ArgumentParser(
        prog="spendtrail", description="Customer value analytics on Apache Spark"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", help="Spark setting", **_KEY_VALUE_OPTION)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable,
        *options: str,
        reads_lines: bool = False,
        summary: str = "",
    ) -> ArgumentParser:
        summary = summary or handler.__doc__
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        if reads_lines:
            _add_source_options(command)
        for option in options:
            command.add_argument(option, **_SHARED_OPTIONS[option])
        return command

    target_options = ("--folder", "--table", "--horizons")
    add_command("create-table", _create_table, *target_options, "--format")
    add_command(
        "publish",
        _publish,
        *target_options,
        "--run-date",
        "--strict",
        "--single-file",
        reads_lines=True,
    )
    feed_options = ("--edits", "--changes", "--requests")
    add_command(
        "publish-cleansed",
        _publish_cleansed,
        *feed_options,
        "--folder",
        "--table",
        "--run-date",
        reads_lines=True,
    )
    add_command(
        "export-audience",
        _export_audience,
        "--requests",
        "--folder",
        "--batch",
        reads_lines=True,
    )
    add_command("export-ddl", _export_ddl, *target_options).add_argument(
        "--out", required=True, help="SQL file to write"
    )
    add_command("superseded", _list_superseded, "--folder")
    command = add_command(
        "backfill", _backfill, *target_options, "--run-date", reads_lines=True
    )
    command.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="first run date to check",
    )
    command.add_argument(
        "--job-runs", required=True, help="Parquet record of runs: started_at, outcome"
    )
    recover_command = add_command(
        "recover", _recover, "--table", "--horizons", "--format"
    )
    command = add_command("expire", _expire, "--table", "--run-date")
    command.add_argument(
        "--keep-days",
        type=int,
        default=RETENTION_DAYS,
        help="days before the run date that all stay",
    )
    command.add_argument(
        "--period",
        choices=PERIOD_MONTHS,
        default="quarter",
        help="the last date of each stays",
    )
    command.add_argument(
        "--dry-run", action="store_true", help="only report the verdicts"
    )
    add_command(
        "export-legacy",
        _export_legacy,
        "--folder",
        "--run-date",
        "--single-file",
        reads_lines=True,
    )
    add_command(
        "upsert",
        _upsert,
        "--folder",
        "--run-date",
        "--batch",
        "--horizons",
        "--view",
        reads_lines=True,
    )
    add_command("merge-edits", _merge_edits, "--edits", "--folder", reads_lines=True)
    add_command(
        "correct-log",
        _correct_log,
        "--edits",
        "--folder",
        "--run-date",
        "--batch",
        "--view",
        reads_lines=True,
    )
    add_command("validate", _validate, "--folder", "--strict", reads_lines=True)
    add_command("ingest-outlet", _ingest_outlet, "--files", "--folder")
    add_command("migrate-archive", _migrate_archive, "--files", "--folder", "--table")
    command = add_command("crawl", _crawl, "--files", "--folder")
    command.add_argument(
        "--table-prefix", required=True, help="start of the names of the tables found"
    )
    erase_command = add_command(
        "erase", _erase, "--table", "--horizons", "--format", "--requests"
    )
    for command in (recover_command, erase_command):
        command.add_argument(
            "--folder",
            help="the table's folder, in case the catalog does not know the table",
        )
        command.add_argument(
            "--old-files",
            action="store_true",
            help="the folder's CSV files are another writer's",
        )
    command = add_command("erase-sources", _erase_sources, "--requests", "--folder")
    for source in SourceFolders._fields:
        command.add_argument(
            f"--{source.replace('_', '-')}", required=True, metavar="FOLDER"
        )
    for name, (job_class, *options) in _STREAMS.items():
        add_command(
            name,
            _stream,
            *options,
            "--interval",
            "--view",
            summary=getmodule(job_class).__doc__,
        )
    subparsers.add_parser(
        "list", help="Print the named queries with their purposes and parameters."
    )
    command = add_command("query", _query)
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    command.add_argument(
        "--data",
        required=True,
        help="folder with order_lines.parquet and the other shop tables",
    )
    command.add_argument("--run-date", type=date.fromisoformat, help="yyyy-mm-dd")
    command.add_argument(
        "--set",
        help="value of one of the query's parameters; lists are split at commas",
        **_KEY_VALUE_OPTION,
    )
    command.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _print_queries()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendtrail").setLevel(logging.INFO)
    args.run(build_session(args.master, dict(args.conf)), args)
