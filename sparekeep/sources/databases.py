"""Table sources that support table discovery at runtime and parallel reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from sparekeep.errors import SourceError
from sparekeep.sources.location import Location


class TableSource(Protocol):
    def table_names(self) -> list[str]:
        """List the current tables; raise `SourceError` if the source does not exist."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of tables, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def table_names(self) -> list[str]:
        folder = Location(self.spark, self.folder)
        folder.require()
        names = folder.names()
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in Spark's catalog."""

    spark: SparkSession
    database: str

    def table_names(self) -> list[str]:
        if not self.spark.catalog.databaseExists(self.database):
            raise SourceError(f"The catalog has no database {self.database}.")
        tables = self.spark.catalog.listTables(self.database)
        return sorted(table.name for table in tables if not table.isTemporary)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.`{name}`")


@dataclass(frozen=True)
class JdbcDatabase:
    """A schema in a relational database. The JDBC driver must be on Spark's classpath.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. Tables listed in
    `split_columns` are read in `connections` range partitions of the given numeric or date column.
    Other tables are read over a single connection, which is only suitable for small tables.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str = "public"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    batch_rows: int = 10_000
    name_quote: str = '"'

    def table_names(self) -> list[str]:
        tables = self._reader().load(dbtable="information_schema.tables")
        predicate = (tables["table_schema"] == self.schema) & (
            tables["table_type"] == "BASE TABLE"
        )
        return sorted(
            name for (name,) in tables.filter(predicate).select("table_name").collect()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, with predicate pushdown and column pruning in the database."""
        table = self._quoted(self.schema, name)
        partition_column = self.split_columns.get(name)
        partition_options = {}
        if partition_column:
            quoted = self._quoted(partition_column)
            bounds_query = (
                f"SELECT min({quoted}) AS low, max({quoted}) AS high FROM {table}"
            )
            lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": partition_column,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self.connections,
                }
        return self._reader().load(dbtable=table, **partition_options)

    def append(self, name: str, df: DataFrame) -> None:
        """Insert `df` in batches. Not atomic, because each connection commits independently."""
        self._write(name, df, "append")

    def replace(self, name: str, df: DataFrame) -> None:
        """Truncate the table, keeping its definition and indexes, then insert as in `append`."""
        self._write(name, df, "overwrite")

    def _quoted(self, *identifiers: str) -> str:
        """Build a quoted, qualified identifier; legacy names often contain capitals and spaces."""
        quote = self.name_quote
        return ".".join(
            quote + name.replace(quote, quote * 2) + quote for name in identifiers
        )

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": self.batch_rows, **self.options}
        return self.spark.read.format("jdbc").options(**options)

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        options = {
            "url": self.url,
            "dbtable": self._quoted(self.schema, name),
            "batchsize": self.batch_rows,
            "numPartitions": self.connections,
            "truncate": True,
            **self.options,
        }
        df.write.save(format="jdbc", mode=mode, **options)
