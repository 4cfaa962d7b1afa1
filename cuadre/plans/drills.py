"""Recovery drills that inject a storage failure midway through a load, run on a copy of real data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cuadre.plans.ingest import LoadResult, ingest_export_rows
from cuadre.sources.tables import Table
from cuadre.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class StorageOutage(OSError):
    """A simulated storage failure raised during a drill."""


class _UnavailableTable(Table):
    def append(self, rows: DataFrame) -> int:
        raise StorageOutage(f"cannot write {self.path}")

    def merge(
        self, rows: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> int:
        raise StorageOutage(f"cannot write {self.path}")


class PartialOutageWarehouse(Warehouse):
    """A warehouse in which writes to one table fail."""

    def __init__(self, warehouse: Warehouse, unreachable_table: str):
        super().__init__(warehouse.spark, warehouse.location, warehouse.shards)
        self._unreachable = unreachable_table

    def table(self, name: str) -> Table:
        table = super().table(name)
        return (
            _UnavailableTable(self.spark, table.path, table.layout)
            if name == self._unreachable
            else table
        )


def interrupt_load(
    warehouse: Warehouse, events: DataFrame, export_rows: DataFrame
) -> None:
    """Run a load that, if it has months to write, updates the ledger and mood tables but fails on the mileage table."""
    try:
        result = ingest_export_rows(
            PartialOutageWarehouse(warehouse, "kilometraje"), events, export_rows
        )
    except StorageOutage as exc:
        log.warning("the load stopped between its table writes: %s", exc)
    else:
        if not result.months.isEmpty():
            raise RuntimeError("the load did not report the storage failure")


def run_restart_drill(
    warehouse: Warehouse, events: DataFrame, export_rows: DataFrame
) -> LoadResult:
    """Interrupt a load, then restart it using only its input and the persisted state."""
    interrupt_load(warehouse, events, export_rows)
    return ingest_export_rows(
        Warehouse.open(warehouse.spark, warehouse.location), events, export_rows
    )
