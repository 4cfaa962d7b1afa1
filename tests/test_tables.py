"""Tests for warehouse tables and their catalog registration."""

from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.plans.budgets import write_budget
from cuadre.schemas import BOOK_MONTH_KEYS
from cuadre.sources.tables import ConcurrentWriteError
from cuadre.sources.warehouse import Warehouse, create_warehouse, estimate_num_shards
from tests.support.builders import budget, make_budgets_df, entry, make_ledger_df
from tests.support.compare import collect_rows

ROWS = [
    entry("2024-01-05", "Ocio", 1),
    entry("2024-02-05", "Ocio", 2),
    entry("2025-01-05", "Ocio", 3),
    entry(None, "Ocio", 4),
]


@pytest.fixture
def table(spark, warehouse):
    ledger_table = warehouse.table("historico")
    assert ledger_table.append(make_ledger_df(spark, *ROWS)) == 4
    return ledger_table


def amounts(df):
    return sorted(amount for (amount,) in collect_rows(df, "importe_soles"))


def months(spark, *book_months):
    return spark.createDataFrame(
        list(book_months), "libro_id bigint, anio bigint, mes bigint"
    )


def test_append_resolves_columns_by_name_and_keeps_duplicates(spark, table):
    reordered_df = make_ledger_df(spark, ROWS[0], ROWS[3]).select(
        *reversed(schemas.LEDGER.names), F.lit(9).alias("anio")
    )
    files_before = set(table.read().inputFiles())
    assert table.append(reordered_df) == 2
    assert files_before < set(table.read().inputFiles())
    assert table.read().schema == schemas.LEDGER
    assert amounts(table.read()) == [1, 1, 2, 3, 4, 4]
    assert amounts(table.read(near=months(spark, (1, 2024, 1)))) == [1, 1]


def test_append_rejects_missing_columns(spark, table):
    with pytest.raises(ValueError, match="lack the columns nota"):
        table.append(make_ledger_df(spark, *ROWS).drop("nota"))


def test_merge_rewrites_only_partitions_in_scope(spark, table):
    other_book_entries = [
        entry("2024-01-05", "Ocio", 10 * book_id, libro_id=book_id)
        for book_id in range(2, 12)
    ]
    table.append(make_ledger_df(spark, *other_book_entries))
    files_before = set(table.read().inputFiles())
    assert (
        table.merge(
            make_ledger_df(spark, entry("2024-01-09", "Ocio", 7)),
            BOOK_MONTH_KEYS,
            months(spark, (1, 2024, 1)),
        )
        == 1
    )
    assert amounts(table.read()) == [2, 3, 4, 7, *range(20, 120, 10)]
    assert (
        len(
            {
                Path(file).parent
                for file in files_before - set(table.read().inputFiles())
            }
        )
        == 1
    )


def test_delete_matches_scope_keys_with_narrower_integer_types(spark, warehouse):
    table = warehouse.table("historico")
    table.append(
        make_ledger_df(
            spark,
            *(
                entry("2024-01-05", "Ocio", book_id, libro_id=book_id)
                for book_id in range(12)
            ),
        )
    )
    for book_id in range(1, 6):
        table.delete(
            BOOK_MONTH_KEYS,
            spark.sql(f"SELECT {book_id} AS libro_id, 2024 AS anio, 1 AS mes"),
        )
    assert amounts(table.read()) == [0, *range(6, 12)]


def test_merge_rejects_out_of_scope_rows_without_overwriting_partitions(spark, table):
    with pytest.raises(ValueError, match="outside"):
        table.merge(
            make_ledger_df(spark, entry("2024-02-09", "Ocio", 7)),
            BOOK_MONTH_KEYS,
            months(spark, (1, 2024, 1)),
        )
    assert amounts(table.read()) == [1, 2, 3, 4]


def test_delete_months_preserves_other_years_and_null_dates(spark, warehouse, table):
    for scope_df in [
        months(spark),
        months(spark, (1, 2024, 1), (1, 1999, 2), (5, 2024, 2)),
        months(spark, (1, 2024, 1)),
    ]:
        warehouse.delete_months(scope_df)
    assert amounts(table.read()) == [2, 3, 4]


def test_reads_are_snapshot_isolated(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_ledger_df(spark, entry("2024-01-09", "Ocio", 7)))
    assert amounts(snapshot_df) == [1, 2, 3, 4]
    assert amounts(table.read()) == [7]


def test_superseded_folders_contain_exactly_the_unreferenced_files(spark, table):
    def list_parquet_files(*folders):
        return {file for folder in folders for file in Path(folder).rglob("*.parquet")}

    for write in (partial(table.merge, keys=["libro_id", "fecha"]), table.overwrite):
        write(make_ledger_df(spark, entry("2024-01-09", "Ocio", 7)))
        active_files = {
            Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()
        }
        assert (
            list_parquet_files(*table.superseded_folders())
            == list_parquet_files(table.path) - active_files
            != set()
        )


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        make_ledger_df(spark, *ROWS)
        .repartition(2)
        .withColumn("nota", F.raise_error("cuenta").cast("string"))
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert amounts(table.read()) == [1, 2, 3, 4]


def test_concurrent_write_conflict_raises_without_losing_updates(spark, table):
    def update_with_concurrent_append(df):
        table.append(make_ledger_df(spark, entry("2024-01-09", "Ocio", 7)))
        return df.withColumn("importe_soles", F.lit(0.0))

    with pytest.raises(ConcurrentWriteError):
        table.update(update_with_concurrent_append, months(spark, (1, 2024, 1)))
    assert amounts(table.read()) == [1, 2, 3, 4, 7]


def test_catalog_tables_reflect_subsequent_writes(spark, warehouse, table):
    warehouse.register("followed")
    period_schema = schemas.schema(anio=schemas.INT, mes=schemas.INT)
    shard_schema = schemas.schema(shard=schemas.INT)
    assert spark.table("followed.historico").schema == schemas.concat_schemas(
        schemas.LEDGER, period_schema, shard_schema
    )
    assert spark.table("followed.presupuesto").schema == schemas.concat_schemas(
        schemas.BUDGET, shard_schema
    )
    assert amounts(spark.table("followed.historico")) == [1, 2, 3, 4]

    reopened = Warehouse.open(spark, warehouse.location)
    reopened.append_entries(
        {
            "historico": make_ledger_df(
                spark, entry(None, "Ocio", 5), entry("2026-01-01", "Ocio", 6)
            )
        }
    )
    reopened.delete_months(months(spark, (1, 2024, 2)))
    assert amounts(spark.sql("SELECT * FROM followed.historico")) == [1, 3, 4, 5, 6]


def test_write_does_not_update_catalog_entry_reassigned_to_another_warehouse(
    spark, warehouse, table, tmp_path
):
    warehouse.register("moved")
    create_warehouse(spark, str(tmp_path / "other")).register("moved")
    table.append(make_ledger_df(spark, *ROWS))
    assert spark.table("moved.historico").isEmpty()


def test_register_does_not_drop_managed_table(spark, table):
    spark.range(3).write.saveAsTable("precious_files")
    with pytest.raises(ValueError, match="owns its data"):
        table.register("precious")
    assert spark.table("precious_files").count() == 3


def test_create_warehouse_replaces_existing_tables(spark, warehouse, table):
    write_budget(warehouse, make_budgets_df(spark, budget("2024-01-01", "Ocio", 1)))
    for _ in range(2):
        recreated = create_warehouse(
            spark,
            warehouse.location,
            {"historico": make_ledger_df(spark, *ROWS[:2])},
            shards=5,
        )
    assert amounts(recreated.read("historico")) == [1, 2]
    assert recreated.read("presupuesto").isEmpty()
    assert Warehouse.open(spark, warehouse.location).shards == 5


def test_opening_missing_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))


def test_budgets_are_partitioned_by_date_and_clustered_by_category(spark, warehouse):
    budgets_df = make_budgets_df(
        spark, *(budget("2024-03-01", name, 1) for name in "dbeac")
    ).drop("year_text", "month_text")
    write_budget(warehouse, budgets_df)
    (file,) = Path(warehouse.location).glob(
        "presupuesto/*/fecha=2024-03-01/*/*.parquet"
    )
    assert pq.ParquetFile(file).read()["categoria"].to_pylist() == list("abcde")
    stored_rows = collect_rows(
        warehouse.read("presupuesto"), "fecha", "year_text", "month_text"
    )
    assert set(stored_rows) == {(date(2024, 3, 1), "2024", "3")}


def test_shard_count_scales_with_row_count_up_to_limit():
    assert [
        estimate_num_shards(row_count) for row_count in (0, 10**6, 10**9, 10**13)
    ] == [1, 1, 5, 1024]
