"""Parquet tables with atomic writes: a failed or interrupted write leaves the table unchanged.

Spark's built-in overwrite deletes the old files before computing the new ones. Here each write goes
to a new folder and is committed, only once complete, by a small version record listing the folders
that make up the table.

Rows are replaced by key using merge-on-read: a write records the keys it supersedes instead of
rewriting files, and readers filter out older rows with those keys until the table is compacted.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from pitchworks.schemas import TableSpec
from pitchworks.session import run_concurrently, scratch_folder
from pitchworks.sources.batches import BatchManifest
from pitchworks.sources.files import JsonRecordStore, remove_folder, list_subfolders

# A job's progress through its input: a batch ID, or a manifest with one entry per arrival day.
Position = int | BatchManifest | None

# How long superseded files are retained for in-flight readers.
GRACE_PERIOD_SECONDS = 3600
TARGET_FILE_BYTES = 128 << 20

# A writer buffers an entire row group in memory, and each row group is read by a single task.
_MERGED_ROW_GROUP_BYTES = 16 << 20

_SUPERSEDED_PREFIX = "superseded/"


class Table:
    """A versioned table, optionally partitioned by a date or integer column. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._versions = JsonRecordStore(spark, f"{path}/_versions")
        self._known = {
            "number": 0,
            "schema": None,
            "folders": [],
            "superseded": [],
            "keys": [],
            "position": None,
        }
        # Folders written by this instance, mapped to the time they became unreferenced (None while in use).
        self._written: dict[str, float | None] = {}

    def _current(self) -> dict:
        latest_version = self._versions.last_number("version", self._known["number"])
        if latest_version > self._known["number"]:
            self._known = self._versions.read(f"version-{latest_version}")
        return self._known

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._current()["number"] > 0

    def folders(self) -> list[str]:
        """Return the Parquet folders the current version references. Right after `rewrite` they hold only live rows."""
        current = self._current()
        return [
            f"{self.path}/{folder}"
            for folder in current["folders"] + current["superseded"]
        ]

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(map(_parse_partition_value, self._current()["folders"]))

    def position(self) -> Position:
        """Return the most recently committed input position."""
        return self._current()["position"]

    def has_applied(self, position: Position) -> bool:
        """Return whether the input up to `position` has already been committed."""
        committed = self.position()
        if position is None or committed is None:
            return False
        return (
            position.items() <= committed.items()
            if isinstance(position, dict)
            else position <= committed
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the DataFrame."""
        current = self._current()
        if current["schema"] is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema, folders = StructType.fromJson(current["schema"]), current["folders"]
        if partitions is not None:
            selected_partitions = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in selected_partitions
            ]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        df = self._scan(schema, folders)
        if current["superseded"]:
            key_schema = StructType([schema[name] for name in current["keys"]])
            tombstones_df = self._scan(
                key_schema, current["superseded"], _SUPERSEDED_PREFIX
            )
            key_conditions = [
                df[name] == tombstones_df[name] for name in key_schema.names
            ]
            df = df.join(
                tombstones_df,
                [*key_conditions, df["write"] < tombstones_df["write"]],
                "left_anti",
            )
        return df.select(schema.names)

    def _scan(
        self, schema: StructType, folders: list[str], prefix: str = ""
    ) -> DataFrame:
        """Read the given folders, with a `write` column holding the zero-padded version that added each row."""
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{prefix}"
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.withColumn("write", substring_index("write", "-", 1))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._current(), schema, None, folders=[])

    def replace(self, df: DataFrame, position: Position = None) -> None:
        """Overwrite the table's data and schema."""
        current = self._current()
        self._publish(
            current,
            df.schema,
            position,
            folders=self._write(df, self.partition_by),
            superseded=[],
        )

    def append(self, df: DataFrame, position: Position = None) -> None:
        """Append rows without modifying existing files."""
        self.replace_partitions(df, (), position)

    def replace_keys(
        self, df: DataFrame, keys_df: DataFrame, position: Position = None
    ) -> None:
        """Atomically delete the rows matching `keys_df` and append `df`, without rewriting any files."""
        self.replace_partitions(df, (), position, keys_df)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection,
        position: Position = None,
        keys_df: DataFrame | None = None,
    ) -> None:
        """Atomically delete the rows in `partitions` or matching `keys_df`, and append `df`."""
        current = self._current()
        schema = (
            StructType.fromJson(current["schema"]) if current["schema"] else df.schema
        )
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        updates = {}
        if keys_df is not None and not keys_df.isEmpty():
            if current["superseded"] and current["keys"] != keys_df.columns:
                raise ValueError(
                    f"{self.path} is replaced by {current['keys']}, not by {keys_df.columns}"
                )
            tombstone_folders = current["superseded"] + self._write(
                keys_df.distinct(), None, _SUPERSEDED_PREFIX
            )
            updates = {"keys": keys_df.columns, "superseded": tombstone_folders}
        dropped_partitions = set(map(str, partitions))
        retained_folders = [
            folder
            for folder in current["folders"]
            if _parse_partition_value(folder) not in dropped_partitions
        ]
        self._publish(
            current,
            schema,
            position,
            folders=retained_folders + self._write(df, self.partition_by),
            **updates,
        )

    def rewrite(self) -> None:
        """Rewrite the table without superseded rows, sorted by key so that lookups can skip most files."""
        sort_columns = [*filter(None, [self.partition_by]), *self._current()["keys"]]
        self.replace(self.read().orderBy(sort_columns) if sort_columns else self.read())

    def compact(
        self, max_folders: int = 50, grace_seconds: float = GRACE_PERIOD_SECONDS
    ) -> None:
        """Compact data fragmented across more than `max_folders` writes, then `clean_up`. Cheap if there is none."""
        if len(self._current()["superseded"]) > max_folders:
            self.rewrite()
        folder_counts = Counter(map(_parse_partition_value, self._current()["folders"]))
        if fragmented_partitions := [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]:
            self.replace_partitions(
                self.read(fragmented_partitions), fragmented_partitions
            )
        self.clean_up(grace_seconds)

    def merge_small_files(
        self,
        target_file_bytes: int = TARGET_FILE_BYTES,
        grace_seconds: float = GRACE_PERIOD_SECONDS,
    ) -> None:
        """Rewrite each partition whose average file size is under half of `target_file_bytes`, then `clean_up`."""
        current = self._current()
        partitions = sorted(self.partitions())
        results = run_concurrently(
            self.spark,
            [
                partial(self._merged, partition, target_file_bytes)
                for partition in partitions
            ],
        )
        folders = [
            folder for partition_folders in results for folder in partition_folders
        ]
        if set(folders) != set(current["folders"]):
            self._publish(
                current, StructType.fromJson(current["schema"]), None, folders=folders
            )
        self.clean_up(grace_seconds)

    def _merged(self, partition: str, target_file_bytes: int) -> list[str]:
        """Merge a partition's small files into a new folder if needed, and return the partition's folders.

        Rows are written directly to the partition's folder. A shuffle or a partitioned write would sort
        them first, which takes over ten times their size on disk.
        """
        current = self._current()
        folders = [
            folder
            for folder in current["folders"]
            if _parse_partition_value(folder) == partition
        ]
        paths = [f"{self.path}/{folder}" for folder in folders]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        file_count, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
        if file_count <= 1 or 2 * total_bytes >= file_count * target_file_bytes:
            return folders
        df = self.read([partition])
        target_file_count = total_bytes // target_file_bytes or 1
        if current["superseded"] and df.isEmpty():
            return []
        needs_repartition = (
            target_file_count > 1 and df.rdd.getNumPartitions() < target_file_count
        )
        df = (
            df.repartition(target_file_count)
            if needs_repartition
            else df.coalesce(target_file_count)
        )
        write_folder = self._new_folder()
        partition_folder = folders[0].partition("/")[2]
        folder = (
            f"{write_folder}/{partition_folder}" if partition_folder else write_folder
        )
        writer = (
            df.drop(partition_folder.partition("=")[0]) if partition_folder else df
        ).write
        writer.option("parquet.block.size", _MERGED_ROW_GROUP_BYTES).parquet(
            f"{self.path}/{folder}"
        )
        self._written |= dict.fromkeys([folder, write_folder])
        return [folder]

    def clean_up(self, grace_seconds: float = GRACE_PERIOD_SECONDS) -> None:
        """Delete folders written by this instance that have been unreferenced for at least `grace_seconds`.

        Folders from earlier runs are never deleted; a retention job can use `folders` to find what to keep.
        """
        for folder, unreferenced_since in list(self._written.items()):
            if (
                unreferenced_since is not None
                and time.monotonic() - unreferenced_since >= grace_seconds
            ):
                remove_folder(self.spark, f"{self.path}/{folder}")
                del self._written[folder]

    def _new_folder(self, prefix: str = "") -> str:
        return f"{prefix}write=w{self._known['number'] + 1:09d}-{uuid.uuid4().hex}"

    def _write(
        self, df: DataFrame, partition_by: str | None, prefix: str = ""
    ) -> list[str]:
        folder = self._new_folder(prefix)
        path = f"{self.path}/{folder}"
        df.write.parquet(path, partitionBy=partition_by)
        folders = (
            [f"{folder}/{name}" for name in list_subfolders(self.spark, path)]
            if partition_by
            else [folder]
        )
        self._written |= dict.fromkeys([*folders, folder])
        return folders

    def _publish(
        self,
        base_version: dict,
        schema: StructType,
        position: Position,
        **updates: list[str],
    ) -> None:
        version = {
            **base_version,
            **updates,
            "number": base_version["number"] + 1,
            "schema": schema.toNullable().jsonValue(),
            "position": base_version["position"] if position is None else position,
        }
        self._versions.add(f"version-{version['number']}", version)
        self._known = version
        referenced_folders = {*version["folders"], *version["superseded"]}
        referenced_folders |= {
            folder.partition("/")[0] for folder in referenced_folders
        }
        for folder, unreferenced_since in self._written.items():
            if unreferenced_since is None and folder not in referenced_folders:
                self._written[folder] = time.monotonic()


def _parse_partition_value(folder: str) -> str:
    """Extract the value from `write=<id>/<column>=<value>`. Returns an empty string for unpartitioned tables."""
    return folder.partition("/")[2].partition("=")[2]


class Warehouse:
    """A folder of tables. `path` defaults to a new scratch folder on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_folder(spark)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.table(name).replace(df)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. Writes are atomic per table."""
        run_concurrently(
            self.spark,
            [partial(self.table(name).replace, df) for name, df in tables.items()],
        )

    def read_all(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Read the current version of several tables, keyed by name."""
        return {spec.name: self.read(spec.name) for spec in specs}

    def create(self, specs: Collection[TableSpec], if_absent: bool = True) -> None:
        """Create empty tables. If `if_absent` is False and any already exists, raise without creating any."""
        if not if_absent:
            for spec in specs:
                if self.table(spec.name).exists():
                    raise FileExistsError(
                        f"Table {spec.name} exists already in {self.path}"
                    )
        for spec in specs:
            self.table(spec.name).create(spec.schema)


class _CountingTable(Table):
    """A table that records the row count of each `replace` in `row_counts`, keyed by path and version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None,
        row_counts: dict[tuple[str, int], int],
    ):
        super().__init__(spark, path, partition_by)
        self._counts = row_counts

    def replace(self, df: DataFrame, position: Position = None) -> None:
        observation = Observation()
        super().replace(df.observe(observation, F.count("*").alias("rows")), position)
        self._counts[self.path, self._known["number"]] = observation.get["rows"]

    def known_count(self) -> int | None:
        return self._counts.get((self.path, self._current()["number"]))


class CountingWarehouse(Warehouse):
    """A warehouse that counts rows while overwriting a table, avoiding a separate scan."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self._counts: dict[tuple[str, int], int] = {}

    def table(self, name: str, partition_by: str | None = None) -> _CountingTable:
        """Return a handle to the named table, which may not exist yet."""
        return _CountingTable(
            self.spark, f"{self.path}/{name}", partition_by, self._counts
        )

    def known_counts(self, specs: Iterable[TableSpec]) -> dict[str, int]:
        """Return row counts, keyed by name, for tables overwritten by this instance and unchanged since."""
        return {
            spec.name: count
            for spec in specs
            if (count := self.table(spec.name).known_count()) is not None
        }
