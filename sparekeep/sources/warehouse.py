"""Storage layout for the star schema, result tables and quarantine tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparekeep import schemas
from sparekeep.functions.dates import Period
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import create_scratch_folder
from sparekeep.sources.table import Partitioning, Properties, Table

LOAD_PARTITIONING = Partitioning("load", "load_id")


def monthly_partitioning(column: str) -> Partitioning:
    """Partition a date or timestamp column by month, using the month's first day as the value."""
    return Partitioning("month", f"trunc({column}, 'month')")


def month_partition(day: date) -> str:
    return day.replace(day=1).isoformat()


class Warehouse:
    """The warehouse tables under one root location. Instantiating it writes nothing."""

    def __init__(self, spark: SparkSession, location: str | Location) -> None:
        self.spark = spark
        self.location = Location(spark, str(location))
        self.parts = self.table("dim_part", schemas.DIM_PART, key="part_id")
        self.sales = self.table(
            "fact_sales",
            schemas.FACT_SALES,
            monthly_partitioning("sale_date"),
            "sale_id",
        )
        self.file_sales = self.table("file_sales", schemas.FILE_SALES)
        self.file_loads = self.table("file_loads", schemas.FILE_LOADS)
        self.sale_changes = self.table(
            "sale_changes", schemas.SALE_CHANGES, Partitioning("applied_in", "run")
        )
        self.part_redirects = self.table("part_redirects", schemas.PART_REDIRECTS)
        self.policy = self.table("inventory_policy", schemas.INVENTORY_POLICY)
        self.policy_history = self.table(
            "policy_history", schemas.POLICY_HISTORY, Partitioning("snapshot", "as_of")
        )
        self.quarantined_parts = self.table(
            "quarantined_parts", schemas.QUARANTINED_PARTS, LOAD_PARTITIONING
        )
        self.quarantined_sales = self.table(
            "quarantined_sales", schemas.QUARANTINED_SALES, LOAD_PARTITIONING
        )
        self.quarantined_records = self.table(
            "quarantined_records", schemas.QUARANTINED_RECORDS, LOAD_PARTITIONING
        )
        self.reports = self.location / "reports"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch folder, for dry runs."""
        return cls(spark, create_scratch_folder(spark))

    def table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        key: str | None = None,
    ) -> Table:
        return Table(self.spark, self.location / name, schema, partitioning, key)

    def create(self) -> None:
        """Create the dimension, fact and policy tables if they don't exist."""
        for table in (self.parts, self.sales, self.policy):
            table.create()

    def part_codes(self) -> DataFrame:
        """Return the `part_code` to `part_id` lookup, including the codes of merged parts."""
        redirects = self.part_redirects.read().select("part_code", "survivor_id")
        return self.parts.read().select("part_code", "part_id").union(redirects)

    def sales_between(
        self, start_date: date, end_date: date | None = None
    ) -> DataFrame:
        """Read sales in an inclusive, optionally open-ended date range, with partition pruning."""
        period = Period(start_date, end_date or date.max)
        start_month, end_month = map(month_partition, period)
        return self.sales.read(lambda month: start_month <= month <= end_month).filter(
            period.holds()
        )

    def exchange_sales(
        self,
        deletes: DataFrame,
        inserts: DataFrame,
        properties: Properties | None = None,
    ) -> None:
        """Atomically apply `deletes` (by `sale_id`) and `inserts`, rewriting only their months."""

        def apply_changes(df: DataFrame) -> DataFrame:
            return df.join(deletes.select("sale_id"), "sale_id", "anti").unionByName(
                inserts
            )

        if not self.sales.is_stored_by_partition():
            self.sales.replace(apply_changes(self.sales.read()), properties)
            return
        affected_dates = deletes.select("sale_date").union(inserts.select("sale_date"))
        affected_months = self.sales.partitions_of(affected_dates)
        existing_sales = self.sales.read(lambda month: month in affected_months)
        self.sales.replace_partitions(
            apply_changes(existing_sales), affected_months, properties
        )
