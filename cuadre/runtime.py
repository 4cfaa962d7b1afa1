"""Utilities for Spark sessions, scratch storage and job control."""

import math
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Key = TypeVar("Key")
Result = TypeVar("Result")

ROWS_PER_TASK = 250_000

# Number of active contexts using each default set by the library, keyed by session ID and config key.
_default_ref_counts: Counter[tuple[str, str]] = Counter()
_defaults_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cuadre-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, schema: StructType | None = None
) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared scratch storage, where they survive executor loss.

    This also gives Spark size statistics, so it can plan a broadcast join without first shuffling the other side.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition a small input before a fan-out or expensive step. By default, Spark sizes tasks by input bytes."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        at_least,
    )
    return rows.repartition(num_partitions, *keys)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and return a partition count that limits each task to roughly ``ROWS_PER_TASK`` rows.

    Intended for high-cardinality aggregations. A task holds all its groups in memory, and sizing partitions
    by compressed bytes, as Spark does, would give each task millions of groups.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that the user has not set.

    Contexts may be nested or concurrent. A key is unset only when the last context using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _defaults_lock:
        managed_keys = [
            key
            for key in defaults
            if _default_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
            _default_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_ref_counts[session_id, key] -= 1
                if not _default_ref_counts[session_id, key]:
                    del _default_ref_counts[session_id, key]
                    spark.conf.unset(key)


def small_file_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults tuned for many small files. They do not affect results.

    By default, Spark lists each path in a separate task, reads at most 32 files per task, and writes a
    small table in a single task regardless of its partition count.
    """
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    return session_defaults(spark, defaults)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and SQL config, but without the original's temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
