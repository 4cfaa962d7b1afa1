"""Warehouse access for the ledger, its two auxiliary tables, budgets and job-maintained tables."""

import logging
import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.runtime import Result, small_file_defaults, run_concurrently
from cuadre.schemas import BOOK_MONTH_KEYS, ENTRY_TABLES
from cuadre.sources import catalog
from cuadre.sources.layouts import LAYOUTS
from cuadre.sources.tables import Table

log = logging.getLogger(__name__)

BASE_TABLES = (*ENTRY_TABLES, "presupuesto")

# With several years of history, this gives a few million rows per shard per month.
_LEDGER_ROWS_PER_SHARD = 200_000_000
_MAX_SHARDS = 1024


def estimate_num_shards(ledger_row_count: int) -> int:
    """Estimate the number of shards from the ledger's row count."""
    return min(
        max(math.ceil(ledger_row_count / _LEDGER_ROWS_PER_SHARD), 1), _MAX_SHARDS
    )


class Warehouse:
    """A set of tables under one location. Each table supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str, shards: int = 1):
        self.spark = spark
        self.location = location
        self.shards = shards

    @classmethod
    def exists(cls, spark: SparkSession, location: str) -> bool:
        return cls(spark, location).table("historico").version().number > 0

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the existing warehouse at ``location``."""
        ledger_version = cls(spark, location).table("historico").version()
        if not ledger_version.number:
            raise FileNotFoundError(
                f"no warehouse at {location}; create its tables first"
            )
        return cls(spark, location, ledger_version.shards)

    def table(self, name: str) -> Table:
        """Return a table by name.

        Non-ledger tables are much smaller, so they use the square root of the shard count to avoid small files.
        """
        shards = (
            self.shards if name == "historico" else math.ceil(math.sqrt(self.shards))
        )
        return Table(self.spark, f"{self.location}/{name}", LAYOUTS[name], shards)

    def table_names(self) -> list[str]:
        """List the tables that have been created or written to."""
        return [name for name in LAYOUTS if self.table(name).version().number]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the current version of a table; see :meth:`Table.read`."""
        return self.table(name).read(near)

    def entry_tables(self, near: DataFrame | None = None) -> dict[str, DataFrame]:
        """Read the ledger and both auxiliary tables, keyed by table name."""
        return self.each(ENTRY_TABLES, lambda name, table: table.read(near))

    def each(
        self, names: Iterable[str], action: Callable[[str, Table], Result]
    ) -> dict[str, Result]:
        """Apply ``action`` to the named tables concurrently, propagating any storage error."""
        with small_file_defaults(self.spark):
            return run_concurrently(
                self.spark,
                {name: partial(action, name, self.table(name)) for name in names},
            )

    def create_tables(
        self, history: Mapping[str, DataFrame] | None = None
    ) -> dict[str, int]:
        """Create or replace the tables and load ``history``. Return the number of rows written per table.

        Tables written by earlier jobs refer to the old ledger, so they are truncated as well.
        """
        history = history or {}
        row_counts = self.each(
            history, lambda name, table: table.overwrite(history[name])
        )
        for name in {*BASE_TABLES, *self.table_names()} - history.keys():
            self.table(name).clear()
        return _log_row_counts(row_counts)

    def reshard(self, shards: int) -> None:
        """Rewrite all tables with a new shard count, leaving their data unchanged."""
        self.shards = shards
        _log_row_counts(
            self.each(
                self.table_names(), lambda name, table: table.overwrite(table.read())
            )
        )

    def register(self, database: str, names: Iterable[str] = BASE_TABLES) -> None:
        """Register tables in the catalog for SQL access, e.g. as ``database.historico``."""
        catalog.create_database(self.spark, database, self.location)
        self.each(names, lambda name, table: table.register(f"{database}.{name}"))

    def superseded_folders(self) -> list[str]:
        return [
            folder
            for name in LAYOUTS
            for folder in self.table(name).superseded_folders()
        ]

    def append_entries(self, entries: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append to entry tables, matching columns by name. Return the number of rows written per table."""
        return _log_row_counts(
            self.each(entries, lambda name, table: table.append(entries[name]))
        )

    def replace_months(
        self, entries: Mapping[str, DataFrame], months: DataFrame
    ) -> dict[str, int]:
        """Overwrite the given book months with ``entries``. An empty DataFrame clears those months in its table."""
        return _log_row_counts(
            self.each(
                entries,
                lambda name, table: table.merge(entries[name], BOOK_MONTH_KEYS, months),
            )
        )

    def delete_months(self, months: DataFrame) -> None:
        """Delete the given book months from the ledger and both auxiliary tables, ignoring missing months.

        Each month keeps its source record with a zero row count, so only a newer upload can repopulate it.
        """
        self.each(
            ENTRY_TABLES, lambda name, table: table.delete(BOOK_MONTH_KEYS, months)
        )
        month_sources = self.table("month_sources")
        affected_sources = month_sources.read(near=months).join(
            months, BOOK_MONTH_KEYS, "left_semi"
        )
        month_sources.merge(
            affected_sources.withColumns({"n_rows": F.lit(0), "settled": F.lit(True)}),
            BOOK_MONTH_KEYS,
        )


def create_warehouse(
    spark: SparkSession,
    location: str,
    history: Mapping[str, DataFrame] | None = None,
    shards: int | None = None,
) -> Warehouse:
    """Create or replace the tables at ``location`` and load ``history``, which is keyed by table name.

    By default, the shard count is estimated from the number of historical ledger rows.
    """
    history = history or {}
    if shards is None:
        shards = (
            estimate_num_shards(history["historico"].count())
            if "historico" in history
            else 1
        )
    warehouse = Warehouse(spark, location, shards)
    warehouse.create_tables(history)
    return warehouse


def _log_row_counts(row_counts: dict[str, int]) -> dict[str, int]:
    for name, row_count in row_counts.items():
        log.info("wrote %d rows to %s", row_count, name)
    return row_counts
