"""A snapshot of the shop's tables, stored as `<name>.parquet`; the input to the named queries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparekeep import schemas
from sparekeep.operators.frames import map_columns
from sparekeep.sources.csv import write_csv
from sparekeep.sources.extract import Extract
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import create_scratch_folder
from sparekeep.sources.warehouse import Warehouse

# Default dates for the named queries: when the snapshot's warehouse tables were last loaded, when
# its extracts were taken, and when its files were fetched.
LAST_LOAD_DATE = date(2025, 12, 31)
LAST_EXTRACT_DATE = date(2026, 6, 30)
LAST_FILES_DATE = date(2026, 7, 21)

LEGACY_TABLES = (
    "raw_parts",
    "raw_sales",
    "deliveries",
    "stock_counts",
    "service_orders",
)

# Mappings from legacy column names to canonical field names.
RAW_PART_COLUMNS = {
    "codigo": "part_code",
    "descricao": "description",
    "categoria": "category",
    "fornecedor": "supplier",
    "custo": "cost_text",
}
RAW_SALE_COLUMNS = {
    "codigo_peca": "part_code",
    "data_venda": "date_text",
    "quantidade": "quantity_text",
    "valor_unit": "price_text",
    "num_os": "order_ref",
}


class Snapshot:
    """Read-only access to a snapshot folder. Each table is read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def parts(self) -> DataFrame:
        return self._read("dim_part", schemas.DIM_PART)

    def sales(self) -> DataFrame:
        return self._read("fact_sales", schemas.FACT_SALES)

    def deliveries(self) -> DataFrame:
        return self._read("deliveries", schemas.DELIVERIES)

    def stock_counts(self) -> DataFrame:
        return self._read("stock_counts", schemas.STOCK_COUNTS)

    def stockouts(self) -> DataFrame:
        return self._read("stockouts", schemas.STOCKOUTS)

    def service_orders(self) -> DataFrame:
        return self._read("service_orders", schemas.SERVICE_ORDERS)

    def lift_events(self) -> DataFrame:
        return self._read("lift_events", schemas.LIFT_EVENTS)

    def csv_records(self) -> DataFrame:
        return self._read("csv_records", schemas.CSV_RECORDS)

    def raw_parts(self) -> DataFrame:
        return self._read("raw_parts", schemas.RAW_PARTS)

    def raw_sales(self) -> DataFrame:
        return self._read("raw_sales", schemas.RAW_SALES)

    def part_lines(self) -> DataFrame:
        """Return the catalog extract with columns mapped to the canonical field names."""
        return map_columns(self.raw_parts(), RAW_PART_COLUMNS, schemas.PART_FIELDS)

    def sale_lines(self) -> DataFrame:
        """Return the sales extract with columns mapped to the canonical field names."""
        return map_columns(self.raw_sales(), RAW_SALE_COLUMNS, schemas.SALE_FIELDS)

    def working_copy(self) -> Warehouse:
        """Create a temporary warehouse seeded with the snapshot's dimension and fact tables."""
        warehouse = Warehouse.temporary(self.spark)
        warehouse.parts.adopt(self._path("dim_part"))
        warehouse.sales.adopt(self._path("fact_sales"))
        return warehouse

    def export_extract(self, parts: bool = True, sales: bool = True) -> Extract:
        """Export the legacy tables to a scratch folder as CSV extracts, ready for loading."""
        extract = Extract(self.spark, create_scratch_folder(self.spark))
        layout = extract.layout
        if parts:
            _export_csv(
                self.part_lines(),
                layout.part_columns,
                extract.folder,
                layout.parts_file,
            )
        if sales:
            _export_csv(
                self.sale_lines(),
                layout.sale_columns,
                extract.folder,
                layout.sales_file,
            )
        return extract

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        Location(self.spark, self._path(name)).require()
        return self.spark.read.schema(schema).parquet(self._path(name))


def _export_csv(
    lines: DataFrame, headers: Mapping[str, str], folder: Location, name: str
) -> None:
    write_csv(
        lines.orderBy("line_no").select(*headers.values()).toDF(*headers), folder, name
    )
