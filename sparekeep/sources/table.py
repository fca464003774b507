"""A versioned Parquet table with atomic writes.

Spark's native append exposes partial writes to readers, and its overwrite loses existing data if
the job fails. Here every write goes to a new folder under `data/` and becomes visible only once a
manifest under `versions/` lists that folder. Data files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparekeep.errors import CommitConflictError, SourceError
from sparekeep.operators.frames import conform_to_schema, empty_frame
from sparekeep.sources.location import Location

Properties = Mapping[str, Any]

_MAX_KEY_PROPERTY = "highest key"


class Partitioning(NamedTuple):
    """Partition spec: one folder per value of a non-null SQL expression over the table columns."""

    name: str
    expression: str

    def value(self) -> Column:
        return F.expr(self.expression)


class _DataFolder(NamedTuple):
    path: str
    partition: str | None = None


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    folders: list[_DataFolder] = field(default_factory=list)
    properties: Properties = field(default_factory=dict)


class Table:
    """A table that supports concurrent readers and a single writer.

    Each write may include `properties`, which are committed atomically with its rows. Jobs use them
    to detect work completed before a restart. If the table has an integer `key`, its high-water
    mark is committed too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType,
        partitioning: Partitioning | None = None,
        key: str | None = None,
    ) -> None:
        if set(str(path)) & set("*?[]{}"):
            raise SourceError(
                f"Spark would take the table location {path} for a pattern."
            )
        self.spark = spark
        self.location = Location(spark, str(path))
        self.schema = schema
        self.partitioning = partitioning
        self.key = key

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        return self._current().number

    def properties(self) -> Properties:
        return self._current().properties

    def is_stored_by_partition(self) -> bool:
        """Return False if the table is unpartitioned or still references files from `adopt`."""
        folders = self._current().folders
        return bool(self.partitioning) and all(
            folder.partition is not None for folder in folders
        )

    def read(
        self, partition_filter: Callable[[str], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the current version; later writes don't affect the returned DataFrame.

        Partitions rejected by `partition_filter` are pruned before file listing.
        """
        return self._rows_in(
            folder
            for folder in self._current().folders
            if folder.partition is None or partition_filter(folder.partition)
        )

    def read_between(self, start_version: int, end_version: int) -> DataFrame:
        """Read the rows in `end_version` that were written after `start_version`."""
        return self._rows_in(
            {*self._version(end_version).folders}
            - {*self._version(start_version).folders}
        )

    def highest_key(self) -> int:
        """Return the key's high-water mark, used to assign new keys, or 0 if there is none.

        Only files from `adopt` need a scan. The result is committed so that they are scanned once,
        which means only the writer should call this.
        """
        base = self._current()
        if _MAX_KEY_PROPERTY in base.properties or not base.folders:
            return base.properties.get(_MAX_KEY_PROPERTY, 0)
        (max_key,) = self.read().agg(F.zeroifnull(F.max(self.key))).first()
        self._commit(base, base.folders, {_MAX_KEY_PROPERTY: max_key})
        return max_key

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of `df`."""
        values = df.select(self.partitioning.value().alias("value")).distinct()
        return {
            value for (value,) in values.select(F.col("value").cast("string")).collect()
        }

    def unused_folders(self) -> list[str]:
        """List replaced or uncommitted data folders for a retention job to expire.

        The result also includes the folder of any write still in progress.
        """
        referenced_paths = {folder.path for folder in self._current().folders}
        data_paths = [f"data/{name}" for name in (self.location / "data").names()]
        if self.partitioning:
            data_paths = [
                f"{path}/{name}"
                for path in data_paths
                for name in (self.location / path).names()
            ]
        return [
            (self.location / path).uri
            for path in data_paths
            if path not in referenced_paths
        ]

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._commit(_TableVersion(), [])

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table as a shallow clone of existing Parquet data."""
        source = Location(self.spark, parquet_path)
        source.require()
        self._commit(_TableVersion(), [_DataFolder(source.absolute_uri())])

    def append(self, df: DataFrame, properties: Properties | None = None) -> None:
        base, new_folders = self._write(df)
        self._commit(base, base.folders + new_folders, properties)

    def replace(self, df: DataFrame, properties: Properties | None = None) -> None:
        self._commit(*self._write(df), properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        properties: Properties | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, leaving other partitions unchanged."""
        if not self.is_stored_by_partition():
            raise ValueError(
                f"{self.location} is not stored by partition; replace() it first"
            )
        base, new_folders = self._write(df)
        unexpected_partitions = sorted(
            {folder.partition for folder in new_folders} - set(partitions)
        )
        if unexpected_partitions:
            raise ValueError(
                f"rows fall outside the partitions being replaced: {unexpected_partitions}"
            )
        retained_folders = [
            folder for folder in base.folders if folder.partition not in partitions
        ]
        self._commit(base, retained_folders + new_folders, properties)

    def merge_small_writes(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact accumulated small appends in each partition affected by the last write.

        A folder is rewritten only once newer folders total at least three times its size. This
        keeps the folder count low and write amplification logarithmic. Don't use it on a table
        consumed incrementally with `read_between`, which would return compacted rows as new.
        """
        base = self._current()
        if not base.folders:
            return
        last_write_prefix = base.folders[-1].path.rpartition("/")[0]
        affected_partitions = {
            folder.partition
            for folder in base.folders
            if folder.path.startswith(last_write_prefix)
        }
        to_compact = []
        for partition in affected_partitions:
            to_compact += self._piled_up(
                [folder for folder in base.folders if folder.partition == partition]
            )
        if to_compact:
            _, compacted = self._write(transform(self._rows_in(to_compact)))
            self._commit(
                base,
                [folder for folder in base.folders if folder not in to_compact]
                + compacted,
            )

    def _piled_up(self, folders: list[_DataFolder]) -> list[_DataFolder]:
        sizes = (
            [self._place(folder).size() for folder in folders]
            if len(folders) > 1
            else []
        )
        for index, size in enumerate(sizes[:-1]):
            if 3 * size <= sum(sizes[index + 1 :]):
                return folders[index:]
        return []

    def _place(self, folder: _DataFolder) -> Location:
        is_managed = folder.path.startswith("data/")
        return (
            self.location / folder.path
            if is_managed
            else Location(self.spark, folder.path)
        )

    def _rows_in(self, folders: Iterable[_DataFolder]) -> DataFrame:
        paths = [self._place(folder).uri for folder in folders]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> tuple[_TableVersion, list[_DataFolder]]:
        """Stage `df`; return the base version, with its max key updated, and the new folders."""
        max_key = self.highest_key() if self.key else None
        base = self._current()
        path = f"data/{uuid.uuid4().hex}"
        target = self.location / path
        df = conform_to_schema(df, self.schema)
        partition_col = self.partitioning.name if self.partitioning else None
        if partition_col:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.withColumn(partition_col, self.partitioning.value()).hint(
                "rebalance", partition_col
            )
        if self.key:
            observation = Observation()
            df = df.observe(observation, F.zeroifnull(F.max(self.key)).alias("highest"))
        self._save(df, target, partition_col)
        if self.key:
            max_key = max(max_key, observation.get["highest"])
            base = _TableVersion(
                base.number,
                base.folders,
                {**base.properties, _MAX_KEY_PROPERTY: max_key},
            )
        if not partition_col:
            return base, [_DataFolder(path)]
        return base, [
            _DataFolder(
                f"{path}/{name}", unquote(name.removeprefix(f"{partition_col}="))
            )
            for name in target.names()
        ]

    def _save(
        self, df: DataFrame, target: Location, partition_by: str | None = None
    ) -> None:
        df.write.parquet(target.uri, partitionBy=partition_by)

    def _current(self) -> _TableVersion:
        latest_manifest = (self.location / "versions").last_name() or "0"
        return self._version(int(latest_manifest.removesuffix(".json")))

    def _version(self, number: int) -> _TableVersion:
        if not number:
            return _TableVersion()
        manifest = json.loads(
            (self.location / f"versions/{number:010d}.json").read_text()
        )
        folders = [_DataFolder(*folder) for folder in manifest["folders"]]
        return _TableVersion(manifest["number"], folders, manifest["properties"])

    def _commit(
        self,
        base: _TableVersion,
        folders: list[_DataFolder],
        properties: Properties | None = None,
    ) -> None:
        version = _TableVersion(
            base.number + 1, folders, {**base.properties, **(properties or {})}
        )
        temp_manifest = self.location / f"_draft-{uuid.uuid4().hex}"
        temp_manifest.write_text(json.dumps(vars(version)))
        try:
            temp_manifest.move_to(
                self.location / f"versions/{version.number:010d}.json"
            )
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.location} was changed by another writer."
            ) from error
