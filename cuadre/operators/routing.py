"""Route rows to the three entry tables, and union those tables back into a single DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.operators.joins import union_all

# Maps each non-monetary account to its side table.
SIDE_ACCOUNTS = {"Personal": "emocional", "Kilometraje": "kilometraje"}


def destination(account_col: str = "cuenta") -> Column:
    """Return the name of the target table for each row's account."""
    side_tables = [
        F.when(F.col(account_col) == name, table)
        for name, table in SIDE_ACCOUNTS.items()
    ]
    return F.coalesce(*side_tables, F.lit("historico"))


def select_ledger_columns(entries: DataFrame) -> DataFrame:
    """Select the ledger columns in schema order."""
    return entries.select(*schemas.LEDGER.names)


def select_side_columns(entries: DataFrame) -> DataFrame:
    """Select the side table columns: the ledger columns without currency details and days worked."""
    return entries.select(*schemas.SIDE_TABLE.names)


def route_accounts(entries: DataFrame) -> dict[str, DataFrame]:
    """Split entries by target table. Each row goes to exactly one; rows with a null account go to the ledger."""
    account = F.col("cuenta")
    ledger = entries.filter(account.isNull() | ~account.isin(*SIDE_ACCOUNTS))
    side_tables = {
        table: select_side_columns(entries.filter(account == name))
        for name, table in SIDE_ACCOUNTS.items()
    }
    return {"historico": select_ledger_columns(ledger), **side_tables}


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding each row's source table name as ``tabla``."""
    return union_all(
        df.select(F.lit(name).alias("tabla"), "*") for name, df in tables.items()
    )
