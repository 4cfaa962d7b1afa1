import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cuadre import runtime
from cuadre.sources.warehouse import create_warehouse
from tests.support.builders import entry, make_ledger_df
from tests.support.snapshots import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone observes DST and is neither UTC nor Lima, to expose time zone dependencies.

    Failed tasks are retried, as on a cluster. JIT compilation is limited to tier 1 because every job is short.
    """
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_snapshot():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "odd"])
def snapshot(request):
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create an empty warehouse with several shards, to cover books in both the same and different partitions."""
    return create_warehouse(spark, str(tmp_path / "ware house"), shards=3)


@pytest.fixture
def many_books(spark, monkeypatch):
    """Create a single-file ledger with the same expense for 20,000 books, and set a target of 1,000 rows per task."""
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 1_000, raising=False)
    ledger = spark.range(20_000).crossJoin(
        make_ledger_df(spark, entry("2024-01-05", "Comida", 10, nota="Pan"))
    )
    return runtime.materialize(
        ledger.withColumn("libro_id", F.col("id")).drop("id").coalesce(1), "ledger"
    )
