"""File I/O on any file system accessible to the cluster.

Small control files use the Hadoop FileSystem API with Spark's configuration. Objects that must keep
their exact name and bytes, which no Spark sink supports, are read and written directly on the executors.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.runtime import repartition_for_parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

_TEMP_FILE_PATTERN = re.compile(r"\.draft-[0-9a-f]{32}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, in ascending order."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    file_system, source = _get_fs_and_path(spark, path)
    if not file_system.rename(
        source, _get_fs_and_path(spark, f"{target_dir}/{posixpath.basename(path)}")[1]
    ):
        raise OSError(f"cannot move {path} into {target_dir}")


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


class ObjectStore:
    """Executor-side client for the objects under a fully qualified path."""

    def __init__(self, qualified_path: str):
        scheme, _, path = qualified_path.partition(":")
        uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
        is_local = scheme == "file"
        self._store, self._root = (
            (arrow_fs.LocalFileSystem(), path)
            if is_local
            else arrow_fs.FileSystem.from_uri(uri)
        )

    def entries(self, path: str, recursive: bool) -> Iterator[dict]:
        """List the entries of a subdirectory, or of the root if ``path`` is empty, skipping temporary files."""
        selector = arrow_fs.FileSelector(
            posixpath.join(self._root, path), allow_not_found=True, recursive=recursive
        )
        for entry in self._store.get_file_info(selector):
            if not _TEMP_FILE_PATTERN.fullmatch(entry.base_name):
                metadata = {
                    "path": entry.path[len(self._root) :].lstrip("/"),
                    "is_file": entry.is_file,
                }
                yield metadata | {
                    "length": entry.size,
                    "modified": (entry.mtime_ns or 0) // 1_000_000,
                }

    def read(self, path: str) -> bytes:
        with self._store.open_input_stream(
            f"{self._root}/{path}", compression=None
        ) as stream:
            return stream.readall()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a stream to a temporary file, renamed to ``path`` on success so readers never see a partial write."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        self._store.create_dir(posixpath.dirname(f"{self._root}/{path}"))
        with self._store.open_output_stream(
            f"{self._root}/{temp_path}", compression=None
        ) as stream:
            yield stream
        self._store.move(f"{self._root}/{temp_path}", f"{self._root}/{path}")

    def move(self, source: str, target: str) -> None:
        """Move an object idempotently: this is a no-op if an earlier task attempt already moved it."""
        source = f"{self._root}/{source}"
        target = f"{self._root}/{target}"
        self._store.create_dir(posixpath.dirname(target))
        if (
            self._store.get_file_info(source).is_file
            or not self._store.get_file_info(target).is_file
        ):
            self._store.move(source, target)


@contextmanager
def staging_folder(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Create a staging directory under ``parent_dir``, yield its name, and delete it recursively on exit."""
    name = f".staging-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, f"{parent_dir}/{name}")
    file_system.mkdirs(hadoop_path)
    try:
        yield name
    finally:
        file_system.delete(hadoop_path, True)


def _for_each_row(df: DataFrame, base_dir: str, action: Callable[..., None]) -> int:
    """Call ``action`` on the executors with an ``ObjectStore`` and each row's values; return the row count."""
    base_dir = qualify_path(df.sparkSession, base_dir)
    make_folder(df.sparkSession, base_dir)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(base_dir)
        for batch in batches:
            for values in zip(*batch.columns):
                action(store, *(value.as_py() for value in values))
            yield pa.record_batch({"done": [batch.num_rows]})

    return (
        df.mapInArrow(process_partition, "done bigint").agg(F.sum("done")).first()[0]
        or 0
    )


def write_objects(objects: DataFrame, base_dir: str) -> int:
    """Write each row's ``content`` to its relative ``path`` under ``base_dir``; return the number written.

    Writes are idempotent: a retried task overwrites the same objects.
    """

    def write_object(store: ObjectStore, path: str, content: bytes) -> None:
        with store.create(path) as stream:
            stream.write(content)

    return _for_each_row(objects.select("path", "content"), base_dir, write_object)


def move_objects(moves: DataFrame, base_dir: str) -> int:
    """Move each row's ``staged`` object to its ``path``, both relative to ``base_dir``; return the number moved."""
    return _for_each_row(moves.select("staged", "path"), base_dir, ObjectStore.move)


def list_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """List all files recursively with their relative ``path``, ``length`` and ``modified`` time (epoch milliseconds).

    The listing is distributed, so paths are never collected in one process. Unlike Spark's built-in listing, it
    includes empty files and names that start with ``_`` or ``.``.
    """
    if not exists(spark, base_dir):
        raise FileNotFoundError(base_dir)
    base_dir = qualify_path(spark, base_dir)

    def expand_directories(listing: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            store = ObjectStore(base_dir)
            for batch in batches:
                yield batch.filter(batch["is_file"])
                subdirs = (
                    row["path"] for row in batch.to_pylist() if not row["is_file"]
                )
                entries = (
                    entry
                    for path in subdirs
                    for entry in store.entries(path, recursive)
                )
                for chunk in batched(entries, 10_000):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)

        return listing.mapInArrow(
            expand_partition,
            "path string, is_file boolean, length bigint, modified bigint",
        )

    root_entry = spark.sql(
        "SELECT '' AS path, false AS is_file, bigint(null) AS length, bigint(null) AS modified"
    )
    all_entries = expand_directories(
        repartition_for_parallelism(
            expand_directories(root_entry, recursive=False), "path"
        ),
        recursive=True,
    )
    return all_entries.filter("is_file").drop("is_file")


def read_objects(listing: DataFrame, base_dir: str) -> DataFrame:
    """Read the file at each row's relative ``path`` into a ``content`` column, including hidden files."""
    base_dir = qualify_path(listing.sparkSession, base_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(base_dir)
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([store.read(path)], pa.binary())
                )

    return listing.mapInArrow(
        read_partition,
        schemas.concat_schemas(listing.schema, schemas.schema(content=schemas.BINARY)),
    )
