"""Versioned Parquet tables with copy-on-write partition replacement.

Overwriting a partition in place deletes its files before the new ones are committed: a crash at that
point loses other books' rows, and running reports lose their input. Instead, replacements are written to a
new folder, and a small version file then maps each partition to its folder::

    historico/write=5f0c.../anio=2025/mes=6/shard=0/part-....parquet
    historico/_versions/0000000007.json

Appends use Spark's native append mode on those folders. A DataFrame read from a table is a stable snapshot,
even if Spark recomputes it. :meth:`Table.superseded_folders` lists the folders an operator can clean up.
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.operators.joins import lookup_join, prefilter_by_keys, union_all
from cuadre.runtime import small_file_defaults, session_defaults
from cuadre.sources import catalog, files

# A merge compacts files below this size together with the new rows, so that small files do not accumulate.
SMALL_FILE_BYTES = 256 * 1024

# Keep input splits small: tasks sort the rows they copy, which take about 20x their on-disk size in memory.
_COPY_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this write became visible; retry it."""


@dataclass(frozen=True)
class Layout:
    """A table's schema, date partitions (column name to SQL expression) and sort order within files."""

    schema: StructType
    partitions: Mapping[str, str]
    sort_by: Sequence[str] = ()


def by_month(date_column: str) -> dict[str, str]:
    """Return year and month partition expressions for a date or timestamp column."""
    return {"anio": f"year({date_column})", "mes": f"month({date_column})"}


def partition_by_columns(*names: str) -> dict[str, str]:
    """Return identity partition expressions for existing table columns."""
    return {name: name for name in names}


def _new_write_folder() -> str:
    return f"write=w{uuid.uuid4().hex}"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table version. ``folders`` maps each partition to its write folder."""

    number: int = 0
    shards: int = 1
    catalog_name: str | None = None
    folders: Mapping[str, str] = field(default_factory=dict)


class Table:
    """A versioned table at ``path``, empty until it is first written.

    Tables with a ``libro_id`` column are also hash-partitioned by book into ``shards`` partitions per period, so
    updating one book's month rewrites only a fraction of that month. The shard count changes only when the whole
    table is replaced.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout, shards: int = 1):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._shards = shards

    def version(self) -> TableVersion:
        """Read the current version from storage, without caching. Its number is 0 if the table was never written."""
        # Version numbers are contiguous, so a binary search finds the latest without listing the folder.
        upper_bound = next(
            2**power for power in count() if self._lacks_version(2**power)
        )
        latest = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=self._lacks_version,
            )
            - 1
        )
        if not latest:
            return TableVersion(shards=self._shards)
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_path(latest)))
        )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, prune the scan to the partitions its rows map to."""
        version = self.version()
        partitions = (
            version.folders
            if near is None or not version.folders
            else self._partitions_of(near, version)
        )
        return (
            self._scan(version, partitions)
            .filter(self._shard_rule(version))
            .select(*self.layout.schema.names)
        )

    def overwrite(self, df: DataFrame) -> int:
        """Replace the whole table. Like the other writes, returns the number of rows added."""
        version = replace(self.version(), shards=self._shards)
        return self._rewrite(version, version.folders, df)

    def clear(self) -> None:
        """Truncate the table."""
        version = replace(self.version(), shards=self._shards)
        self._publish(version, {})

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as new files alongside the existing ones, matching columns by name."""
        version = self.version()
        new_folder = _new_write_folder()
        affected_partitions = self._partitions_of(self._conform(df), version)
        if not affected_partitions:
            return 0
        target_folders = {
            name: version.folders.get(name, new_folder) for name in affected_partitions
        }
        folder_lookup = pa.table(
            {
                "home": list(target_folders),
                "write": [
                    folder.removeprefix("write=") for folder in target_folders.values()
                ],
            }
        )
        partitioned_df = self._placed(self._conform(df), version).withColumn(
            "home", self._partition_name(version)
        )
        output_df = partitioned_df.join(
            self.spark.createDataFrame(folder_lookup), "home", "left"
        ).drop("home")
        n_added = self._write(
            output_df, self.path, ["write", *self._placement(version)]
        )
        self._publish(version, {**version.folders, **target_folders})
        return n_added

    def merge(
        self, df: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> int:
        """Upsert: delete the rows whose ``keys`` occur in ``scope`` (default: ``df``), then insert ``df``.

        ``scope`` must cover ``df`` and contain either the partition columns or their source columns.
        Only its partitions are read and rewritten. The merge is idempotent.
        Most retained rows are copied to the new files without a shuffle.
        """
        version = self.version()
        scope = self._placed(df if scope is None else scope, version)
        affected_partitions = self._partitions_of(scope, version)
        if not affected_partitions:
            return 0
        existing_df = self._scan(version, affected_partitions)
        passthrough_df = None
        is_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        if (
            affected_partitions & version.folders.keys()
            and not existing_df.filter(~is_small_file).isEmpty()
        ):
            candidates_df, passthrough_df = prefilter_by_keys(
                existing_df.filter(~is_small_file), scope, keys
            )
            existing_df = existing_df.filter(is_small_file).union(candidates_df)
        retained_df = lookup_join(existing_df, scope.select(*keys), keys, "left_anti")
        return self._rewrite(
            version, affected_partitions, df, retained_df, passthrough_df
        )

    def delete(self, keys: Sequence[str], scope: DataFrame) -> None:
        """Delete the rows whose ``keys`` occur in ``scope``."""
        if self.version().folders:
            self.merge(self._empty(), keys, scope)

    def update(
        self, transform: Callable[[DataFrame], DataFrame], near: DataFrame
    ) -> int:
        """Apply ``transform`` to the partitions that ``near`` maps to. It must not move rows between partitions."""
        version = self.version()
        affected_partitions = self._partitions_of(near, version)
        updated_df = transform(
            self._scan(version, affected_partitions).select(*self.layout.schema.names)
        )
        return (
            self._rewrite(version, affected_partitions, updated_df)
            if affected_partitions
            else 0
        )

    def register(self, name: str) -> None:
        """Register the table in the SQL catalog as ``name``. Later writes keep the catalog in sync."""
        version = self.version()
        if version.catalog_name != name:
            self._save(replace(version, catalog_name=name))
        storage_schema = self._placed(self._empty(), version).schema
        partition_by = list(self._placement(version))
        catalog.register(
            self.spark,
            name,
            self.path,
            storage_schema,
            partition_by,
            self._shard_rule(version),
        )
        catalog.sync_partition_locations(
            self.spark, name, self.path, {}, version.folders
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not reference. Call only when no write is in progress."""
        version = self.version()
        in_use = set(version.folders.values())
        unused = []
        for write_folder in map(
            posixpath.basename, files.glob_paths(self.spark, f"{self.path}/write=*")
        ):
            if write_folder in in_use:
                partitions = self._partitions_in(write_folder, version)
                unused += [
                    f"{write_folder}/{name}"
                    for name in partitions
                    if version.folders.get(name) != write_folder
                ]
            else:
                unused.append(write_folder)
        return sorted(f"{self.path}/{folder}" for folder in unused)

    def _conform(self, df: DataFrame) -> DataFrame:
        available = set(df.columns)
        if missing := [
            name for name in self.layout.schema.names if name not in available
        ]:
            raise ValueError(
                f"rows for {self.path} lack the columns {', '.join(missing)}"
            )
        return df.to(self.layout.schema)

    def _empty(self) -> DataFrame:
        return self.spark.range(0).limit(0).to(self.layout.schema)

    def _placement(self, version: TableVersion) -> dict[str, str]:
        has_book_id = "libro_id" in self.layout.schema.names
        shard = (
            {"shard": f"int(pmod(xxhash64(bigint(libro_id)), {version.shards}))"}
            if has_book_id
            else {}
        )
        return {**self.layout.partitions, **shard}

    def _shard_rule(self, version: TableVersion) -> str:
        """Return a predicate that holds for every row and lets Spark prune shards when filtering by book."""
        shard_expr = self._placement(version).get("shard")
        return f"shard = {shard_expr}" if shard_expr and version.shards > 1 else "true"

    def _placed(self, df: DataFrame, version: TableVersion) -> DataFrame:
        available = set(df.columns)
        missing = {
            name: F.expr(expr)
            for name, expr in self._placement(version).items()
            if name not in available
        }
        return df.withColumns(missing)

    def _partitions_of(self, df: DataFrame, version: TableVersion) -> set[str]:
        """Collect the partition names of ``df``. The result is bounded by periods times shards, not by row count."""
        partition_values = (
            self._placed(df, version).select(*self._placement(version)).distinct()
        )
        return {
            name
            for (name,) in partition_values.select(
                self._partition_name(version)
            ).collect()
        }

    def _partition_name(self, version: TableVersion) -> Column:
        parts = (
            f"'{name}=' || coalesce(string({name}), '{catalog.NULL_PARTITION}')"
            for name in self._placement(version)
        )
        return F.expr(f"concat_ws('/', {', '.join(parts)})")

    def _version_path(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _lacks_version(self, number: int) -> bool:
        return not files.exists(self.spark, self._version_path(number))

    def _partitions_in(self, write_folder: str, version: TableVersion) -> set[str]:
        pattern = "/".join(f"{name}=*" for name in self._placement(version))
        folders = files.glob_paths(self.spark, f"{self.path}/{write_folder}/{pattern}")
        return {folder.partition(f"/{write_folder}/")[2] for folder in folders}

    def _scan(self, version: TableVersion, partitions: Collection[str]) -> DataFrame:
        empty_df = self._placed(self._empty(), version)
        folders = [
            f"{self.path}/{version.folders[name]}/{name}"
            for name in partitions
            if name in version.folders
        ]
        if not folders:
            return empty_df
        with small_file_defaults(self.spark):
            return (
                self.spark.read.schema(empty_df.schema)
                .option("basePath", self.path)
                .parquet(*folders)
                .drop("write")
            )

    def _write(
        self,
        df: DataFrame,
        folder: str,
        partition_by: Sequence[str],
        passthrough_df: DataFrame | None = None,
    ) -> int:
        """Write partitioned Parquet files and return the number of rows added.

        Rebalancing produces one file for a small partition and splits a large one across tasks.
        ``passthrough_df`` skips the shuffle: it comes from the table's files, so it is already clustered by partition.
        All rows of ``df`` count as added, unless an ``is_new`` column flags a subset. Dropping that column costs
        a copy of each row.
        """
        observation = Observation()
        n_new = F.count("is_new" if "is_new" in df.columns else F.lit(1))
        output_df = (
            df.hint("rebalance", *partition_by)
            .observe(observation, n_new.alias("rows"))
            .drop("is_new")
        )
        if passthrough_df is not None:
            output_df = union_all([output_df, passthrough_df])
        sorted_df = output_df.sortWithinPartitions(*partition_by, *self.layout.sort_by)
        split_conf = {} if passthrough_df is None else _COPY_SPLIT_CONF
        with small_file_defaults(sorted_df.sparkSession), session_defaults(
            self.spark, split_conf
        ):
            sorted_df.write.mode("append").partitionBy(*partition_by).parquet(folder)
        return observation.get["rows"]

    def _rewrite(
        self,
        version: TableVersion,
        replaced_partitions: Collection[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
        passthrough_df: DataFrame | None = None,
    ) -> int:
        """Write the new, retained and passthrough rows to a new folder and commit it for ``replaced_partitions``."""
        write_folder = _new_write_folder()
        output_df = self._placed(self._conform(df), version)
        if retained_df is not None:
            output_df = union_all(
                [output_df.withColumn("is_new", F.lit(True)), retained_df]
            )
        n_added = self._write(
            output_df,
            f"{self.path}/{write_folder}",
            list(self._placement(version)),
            passthrough_df,
        )

        written_partitions = self._partitions_in(write_folder, version)
        unchanged_folders = {
            name: folder
            for name, folder in version.folders.items()
            if name not in replaced_partitions
        }
        if unexpected_partitions := unchanged_folders.keys() & written_partitions:
            raise ValueError(
                f"rows for {self.path} lie outside the partitions being replaced, in {min(unexpected_partitions)}"
            )
        self._publish(
            version, unchanged_folders | dict.fromkeys(written_partitions, write_folder)
        )
        return n_added

    def _publish(self, version: TableVersion, folders: Mapping[str, str]) -> None:
        is_registered = version.catalog_name and catalog.is_registered_at(
            self.spark, version.catalog_name, self.path
        )
        resharded = is_registered and version.shards != self.version().shards
        self._save(replace(version, folders=folders))
        if resharded:
            self.register(version.catalog_name)
        elif is_registered:
            catalog.sync_partition_locations(
                self.spark, version.catalog_name, self.path, version.folders, folders
            )

    def _save(self, version: TableVersion) -> None:
        next_version = replace(version, number=version.number + 1)
        try:
            path = self._version_path(next_version.number)
            files.create_text_atomically(
                self.spark, path, json.dumps(asdict(next_version), sort_keys=True)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from error
