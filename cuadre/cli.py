"""Load account books into a warehouse and report on them."""

import argparse
import logging
import secrets
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cuadre import schemas
from cuadre.audits.loads import unreconciled_months
from cuadre.operators.date_order import recover_dates
from cuadre.plans import budgets, ingest, maintenance, publishing
from cuadre.queries import all_queries
from cuadre.reports.views import build_report_views
from cuadre.runtime import small_file_defaults
from cuadre.sources import raw_zone, sheets
from cuadre.sources.history_export import export_history
from cuadre.sources.landing import land_uploads
from cuadre.sources.layouts import LAYOUTS
from cuadre.sources.snapshot import read_table, read_tables
from cuadre.sources.warehouse import BASE_TABLES, Warehouse, create_warehouse
from cuadre.streaming.ingest import ingest_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_PATH_ARG_HELP = {
    "warehouse": "location of the warehouse",
    "landing": "folder in which uploads wait",
    "raw_zone": "folder of the archive",
    "checkpoint": "folder in which the stream keeps its progress",
    "staging": "folder with upload_events.parquet and export_rows.parquet",
    "sheets": "folder with one <libro_id>.csv per book",
}


def create(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse's tables."""
    if Warehouse.exists(spark, args.warehouse) and not args.replace:
        raise SystemExit(
            f"there is a warehouse at {args.warehouse}; pass --replace to start it afresh"
        )
    history = (
        {name: read_table(spark, args.history, name) for name in BASE_TABLES}
        if args.history
        else None
    )
    create_warehouse(spark, args.warehouse, history, args.shards)
    if args.database:
        publishing.deploy_database(spark, args.warehouse, args.database)


def deploy(spark: SparkSession, args: Arguments) -> None:
    """Put the tables and the seven report views in a database of the catalog, for other sessions to query."""
    publishing.deploy_database(spark, args.warehouse, args.database)


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the stored history as workbooks that can be corrected and uploaded again."""
    return export_history(
        Warehouse.open(spark, args.warehouse).entry_tables(), args.folder
    )


def upload(spark: SparkSession, args: Arguments) -> None:
    """Send a book's exports from this machine to the landing folder. Later files win shared months."""
    uploads = [
        (
            secrets.randbits(63),
            args.book,
            path.name,
            datetime.now(UTC).replace(tzinfo=None),
            path.read_bytes(),
        )
        for path in args.files
    ]
    land_uploads(spark.createDataFrame(uploads, schemas.UPLOADED_FILES), args.landing)


def archive(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive the landed files, each workbook with a CSV copy of its first sheet."""
    return raw_zone.archive_landing(spark, args.landing, args.raw_zone)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the new and overwritten workbooks, replacing the months that they cover."""
    ingest.ingest_landing(spark, args.landing, args.warehouse, args.slashed_dates)


def load_staged(spark: SparkSession, args: Arguments) -> None:
    """Load uploads whose rows are already staged as Parquet."""
    events, rows = read_tables(spark, args.staging, "upload_events", "export_rows")
    rows = recover_dates(rows) if args.slashed_dates else rows
    ingest.ingest_export_rows(Warehouse.open(spark, args.warehouse), events, rows)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Load the workbooks that landed since the last run, and with --interval keep doing so."""
    ingest_stream(
        spark,
        args.landing,
        args.warehouse,
        args.checkpoint,
        interval=args.interval,
        max_bytes_per_batch=args.max_bytes_per_batch,
        slashed_dates=args.slashed_dates,
    ).awaitTermination()


def close(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the new workbooks, then store every book's monthly statement."""
    return publishing.close_months(spark, args.landing, args.warehouse)


def load_budgets(spark: SparkSession, args: Arguments) -> None:
    """Merge budget sheets into the budget table."""
    job = budgets.load_budget_sheets if args.append else budgets.upsert_budgets
    job(
        Warehouse.open(spark, args.warehouse),
        sheets.read_budget(sheets.scan_sheet_files(spark, args.sheets)),
    )


def delete_months(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clear months of one book from the ledger and both side tables."""
    months = spark.createDataFrame(
        [(args.book, month.year, month.month) for month in args.months],
        schemas.BOOK_MONTH_KEYS,
    )
    report = maintenance.delete_months(Warehouse.open(spark, args.warehouse), months)
    return report.filter(report.libro_id == args.book)


def verify(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the months that a load left unfinished. Running that load again mends them."""
    warehouse = Warehouse.open(spark, args.warehouse)
    return unreconciled_months(
        warehouse.entry_tables(), warehouse.read("month_sources")
    )


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove the older loads of months that hold several."""
    return maintenance.repair_double_loads(Warehouse.open(spark, args.warehouse))


def backfill_tags(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse the tags of all stored comments again."""
    return maintenance.backfill_tags(Warehouse.open(spark, args.warehouse))


def reshard(spark: SparkSession, args: Arguments) -> None:
    """Rewrite all tables for another number of ledger partitions per month."""
    Warehouse.open(spark, args.warehouse).reshard(args.shards)


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders that no table uses any more. They may be removed once no job is reading them."""
    for folder in Warehouse.open(spark, args.warehouse).superseded_folders():
        print(folder)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a statement over the tables, the seven report views and any sheets."""
    warehouse = Warehouse.open(spark, args.warehouse)
    for name in LAYOUTS:
        warehouse.read(name).createOrReplaceTempView(name)
    for name, statement in build_report_views("historico", "presupuesto").items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")
    if args.budget_sheets:
        publishing.serve_budget_sheets(warehouse.read("historico"), args.budget_sheets)
    publishing.register_sheet_views(spark, args.goal_sheets, args.tag_sheets)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named report, audit or model. A job that writes is tried out on a scratch copy."""
    return all_queries()[args.name](spark, args.source)


def _month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cuadre", description=__doc__)
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing its top",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *places: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.description = command.__doc__
        options.set_defaults(command=command)
        for place in places:
            options.add_argument(place, help=_PATH_ARG_HELP[place])
        return options

    options = add(create, "warehouse")
    options.add_argument(
        "--history", help="snapshot folder or warehouse to fill the tables from"
    )
    options.add_argument(
        "--shards",
        type=int,
        help="partitions per month; by default chosen from the history",
    )
    options.add_argument(
        "--database",
        help="also put the tables and report views in this catalog database",
    )
    options.add_argument(
        "--replace", action="store_true", help="replace existing tables"
    )

    add(deploy, "warehouse").add_argument("database")
    add(export, "warehouse").add_argument("folder", help="new folder for the workbooks")

    options = add(upload, "landing")
    options.add_argument("book", type=int)
    options.add_argument("files", type=Path, nargs="+")

    add(archive, "landing", "raw_zone")

    loads = [
        add(load, "landing", "warehouse"),
        add(load_staged, "staging", "warehouse"),
    ]
    watching = add(watch, "landing", "warehouse", "checkpoint")
    watching.add_argument("--interval", help='such as "1 minute"')
    watching.add_argument("--max-bytes-per-batch", type=int)
    for options in [*loads, watching]:
        options.add_argument(
            "--slashed-dates",
            action="store_true",
            help="accept unambiguous dates like 25/03/2025",
        )

    add(close, "landing", "warehouse")
    add(load_budgets, "sheets", "warehouse").add_argument(
        "--append", action="store_true", help="add, do not merge"
    )

    options = add(delete_months, "warehouse")
    options.add_argument("book", type=int)
    options.add_argument("months", type=_month, nargs="+", metavar="YYYY-MM")

    add(verify, "warehouse")
    add(repair, "warehouse")
    add(backfill_tags, "warehouse")
    add(reshard, "warehouse").add_argument("shards", type=int)
    add(superseded, "warehouse")

    options = add(sql, "warehouse")
    options.add_argument("statement")
    options.add_argument(
        "--budget-sheets",
        help=f"instead of the stored budgets, a {_PATH_ARG_HELP['sheets']}",
    )
    options.add_argument("--goal-sheets", help=_PATH_ARG_HELP["sheets"])
    options.add_argument("--tag-sheets", help=_PATH_ARG_HELP["sheets"])

    options = add(query)
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:30}{job.__doc__}" for name, job in all_queries().items()
    )
    options.add_argument("name", choices=all_queries(), metavar="name")
    options.add_argument("source", help="snapshot folder or warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cuadre").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("cuadre")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with small_file_defaults(spark):
        result = args.command(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=40)
