"""Bucketed Parquet storage that preserves hash partitioning to avoid repeated shuffles."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparekeep.sources.location import Location
from sparekeep.sources.scratch import releasing_shuffles

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000


class BucketSpec:
    """Hash partitioning of rows into `count` buckets on the `key` column.

    DataFrames repartitioned or read with the same spec can be joined, unioned and grouped on that
    key without a shuffle.
    """

    def __init__(self, spark: SparkSession, key: str, count: int) -> None:
        self._spark = spark
        self.key = key
        self.count = min(count, _MAX_BUCKETS)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` on the bucket key, with one partition per bucket."""
        return rows.repartition(self.count, self.key)

    def with_key_for(self, rows: DataFrame, index_column: str) -> DataFrame:
        """Add a bucket key that assigns the indexes 0, 1, 2, ... to buckets round-robin.

        Hashing the indexes directly would cause collisions and leave a third of the buckets empty.
        """
        return rows.withColumn(
            self.key, self._keys[F.col(index_column) % F.size(self._keys)]
        )

    def write(self, rows: DataFrame, folder: Location, **options: str) -> None:
        """Write `rows` to a new folder as bucketed Parquet.

        Repartition with `deal` first, or Spark writes one file per task and bucket.
        """
        writer = rows.write.bucketBy(self.count, self.key)
        with self._table_name() as table_name, releasing_shuffles(self._spark):
            writer.saveAsTable(
                table_name, "parquet", path=folder.absolute_uri(), **options
            )

    def read(self, folder: Location, schema_ddl: str) -> DataFrame:
        """Read the columns in `schema_ddl` from a folder written with the same bucket spec."""
        folder.require()
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION :folder",
                {"folder": folder.absolute_uri()},
            )
            return self._spark.table(table_name)

    def store(self, rows: DataFrame, folder: Location) -> DataFrame:
        """Write `rows`, already repartitioned with `deal`, to a new folder and read them back."""
        self.write(rows, folder)
        return self.read(folder, rows.schema.toDDL())

    @cached_property
    def _keys(self) -> Column:
        """An array column holding the smallest key that hashes to each bucket."""
        bucket = F.pmod(F.hash("id"), F.lit(self.count))
        min_keys = (
            self._spark.range(32 * self.count)
            .groupBy(bucket)
            .agg(F.min("id"))
            .collect()
        )
        # Serialize as JSON to pass the keys to the JVM in one call instead of one per element.
        return F.from_json(
            F.lit(json.dumps([key for _, key in sorted(min_keys)])), "array<bigint>"
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it
        keeps the data files.
        """
        table_name = f"spark_catalog.default.sparekeep_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
