"""Test the physical plan properties that determine whether a job scales."""

import re
from types import SimpleNamespace

import pytest

from cuadre.operators.joins import lookup_join
from cuadre.plans.publishing import VIEW_MEASURES, deploy_database
from cuadre.queries import all_queries
from cuadre.reports.refunds import match_refunds
from cuadre.runtime import small_file_defaults, materialize, new_scratch_path
from cuadre.sources.snapshot import read_table
from cuadre.sources.warehouse import create_warehouse
from tests.support.builders import entry, income, make_ledger_df
from tests.support.compare import assert_same_rows, collect_rows

READ_ONLY_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__.split(".")[1] in ("operators", "reports", "audits")
    or re.fullmatch("read_.*_sheets", name)
}
VIEW_REPORTS = {
    "mujeres_agg": "subcategory_share",
    "agregado": "budget_vs_actual",
    "acumulado": "budget_burn",
    "pago_por_hora": "hourly_pay",
    "costo_en_vida": "cost_in_hours",
    "ingresos_resumen": "income_summary",
    "inmuebles": "property_balance",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering the AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


@pytest.fixture(scope="module")
def sharded_database(spark, odd_snapshot, tmp_path_factory):
    """Register a warehouse, recreate it with a different shard count, and return the database name."""
    location = str(tmp_path_factory.mktemp("sharded"))
    create_warehouse(spark, location, shards=3)
    deploy_database(spark, location, "sharded")
    tables = {
        name: read_table(spark, odd_snapshot, name)
        for name in ("historico", "presupuesto")
    }
    create_warehouse(spark, location, tables, shards=8)
    assert spark.table("sharded.historico").count() == tables["historico"].count()
    return "sharded"


@pytest.mark.parametrize("name", sorted(READ_ONLY_QUERIES))
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    large, odd_snapshot, name
):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](large, odd_snapshot))
    assert not re.findall(
        "EvalPython|InPandas|InArrow|CartesianProduct|Broadcast|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name", ["incoming_entries", "read_goal_sheets", "goal_affordability"]
)
def test_codegen_for_widest_projections_stays_under_jit_limit(
    spark, odd_snapshot, name
):
    """The JVM does not JIT-compile methods larger than 8000 bytes, so they run interpreted."""
    df = READ_ONLY_QUERIES[name](spark, odd_snapshot)
    df.collect()
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        )
        < 8000
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(large, odd_snapshot):
    scans = re.findall(
        "FileScan.*historico.*",
        get_physical_plan(READ_ONLY_QUERIES["budget_vs_actual"](large, odd_snapshot)),
    )
    assert (
        len(scans) == 1
        and "EqualTo(ingreso_gasto,Gastos)" in scans[0]
        and "comentario" not in scans[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("keys", [["libro_id"], ["libro_id", "mes"]])
def test_skewed_partition_is_split_when_joining_table_to_its_aggregate(
    large, keys, how
):
    books = large.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "greatest(id, 30000) AS libro_id"
    )
    skewed_df = materialize(books.selectExpr("*", "libro_id % 12 AS mes"), "skewed")
    joined_df = lookup_join(skewed_df, skewed_df.groupBy(*keys).count(), keys, how)
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_sql_month_filter_prunes_partitions(spark, warehouse):
    ledger = make_ledger_df(
        spark, entry("2024-01-05", "Ocio", 1), entry("2024-02-05", "Ocio", 2)
    )
    warehouse.append_entries({"historico": ledger})
    warehouse.register("pruned")
    (file,) = spark.sql(
        "SELECT * FROM pruned.historico WHERE anio = 2024 AND mes = 2"
    ).inputFiles()
    assert "/anio=2024/mes=2/" in file


@pytest.mark.parametrize("view", VIEW_MEASURES)
def test_view_filtered_by_book_reads_single_shard(spark, sharded_database, view):
    view = f"{sharded_database}.{view}"
    book_df = spark.sql(f"SELECT * FROM {view} WHERE libro_id = 1")
    assert (
        len(
            {
                re.search("shard=[0-9]+", file)[0]
                for file in book_df.inputFiles()
                if "/historico/" in file
            }
        )
        == 1
    )
    assert_same_rows(
        book_df, [row for row in collect_rows(spark.table(view)) if row[0] == 1]
    )


@pytest.mark.parametrize(("view", "report"), VIEW_REPORTS.items())
def test_view_matches_report_schema_and_rows(
    spark, odd_snapshot, sharded_database, view, report
):
    actual = spark.table(f"{sharded_database}.{view}")
    expected = READ_ONLY_QUERIES[report](spark, odd_snapshot)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("view", ["acumulado", "costo_en_vida"])
def test_view_aggregation_avoids_sort_merge_join_and_global_sort(
    large, sharded_database, view
):
    plan = get_physical_plan(
        large.sql(f"SELECT count({VIEW_MEASURES[view]}) FROM {sharded_database}.{view}")
    )
    assert not re.findall("SortMergeJoin|rangepartitioning", plan)


def test_burn_view_scans_budgets_once_and_repartitions_before_aggregating(
    large, sharded_database
):
    """The scan is skewed: Spark packs the few large budget files into one task and the many small ones into the rest."""
    view_df = large.table(f"{sharded_database}.acumulado")
    view_df.collect()
    plan = get_physical_plan(view_df).partition("== Initial Plan ==")[0]
    plan_above_scan, _ = re.split("FileScan.*presupuesto_files.*", plan)
    assert "Aggregate" not in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [("cost_in_hours", "historico", 2), ("budget_burn", "presupuesto", 1)],
)
def test_plan_has_no_redundant_table_scans(large, odd_snapshot, name, table, scans):
    assert (
        len(
            re.findall(
                f"FileScan.*/{table}",
                get_physical_plan(READ_ONLY_QUERIES[name](large, odd_snapshot)),
            )
        )
        == scans
    )


def test_refund_windows_are_partitioned_by_band_for_hot_key(large):
    purchases = [
        entry("2024-01-05", "Ropa", amount, nota="Tienda")
        for amount in range(2, 2001, 2)
    ]
    refunds = [
        income("2024-01-06", "Reembolsos", amount, nota="tienda")
        for amount in range(1, 2001)
    ]
    matched_df = match_refunds(make_ledger_df(large, *purchases, *refunds)).select(
        "importe_soles", "n_candidates", "expense_soles"
    )
    assert all(
        "band" in spec
        for spec in re.findall(
            r"windowspecdefinition\(([^)]*)", get_physical_plan(matched_df)
        )
    )
    assert_same_rows(
        matched_df,
        [
            (amount, (2002 - amount) // 2, amount + amount % 2)
            for amount in range(1, 2001)
        ],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "rows").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_checkpoint_dir_is_required_except_in_local_mode():
    checkpoint_dirs = []

    def make_fake_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn"), "rows")
    assert new_scratch_path(make_fake_session("local[2]"), "rows").startswith(
        *checkpoint_dirs
    )


def test_small_file_defaults_respects_and_restores_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    original_conf = session.conf.getAll
    first_context = small_file_defaults(session)
    first_context.__enter__()
    with small_file_defaults(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get("spark.sql.files.openCostInBytes") == "1m"
        assert session.conf.getAll != original_conf
    assert session.conf.getAll == original_conf
