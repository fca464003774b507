"""Reader for the catalog and sales CSV extracts from the legacy point-of-sale system."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparekeep.errors import SourceError
from sparekeep.operators.frames import map_columns
from sparekeep.schemas import PART_FIELDS, SALE_FIELDS
from sparekeep.settings import ExtractLayout
from sparekeep.sources.location import Location
from sparekeep.sources.records import bind_records, read_headers, read_records
from sparekeep.sources.scratch import materialize_with_metrics


class Extract:
    """A folder containing a catalog extract and a sales extract, each read on demand.

    Each non-empty record becomes one row of strings with canonical column names. `line_no` is the
    record's starting line, and rows with the same `block` come from the same file split. Truncated
    or oversized records have a `defect` and their raw `record_text` instead of parsed fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        layout: ExtractLayout | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.layout = layout or ExtractLayout()

    def part_lines(self) -> DataFrame:
        return self._lines(
            self.layout.parts_file, self.layout.part_columns, PART_FIELDS
        )

    def sale_lines(self) -> DataFrame:
        return self._lines(
            self.layout.sales_file, self.layout.sale_columns, SALE_FIELDS
        )

    def _lines(
        self, name: str, mapping: Mapping[str, str], fields: Sequence[str]
    ) -> DataFrame:
        path = (self.folder / name).uri
        sep = self.layout.sep
        records = read_records(self.spark, path, **self.layout.csv_options)
        headers, metrics = materialize_with_metrics(
            read_headers(records.filter("record_id = block"), mapping, sep),
            incomplete=F.count_if("lacks_column"),
        )
        if metrics["incomplete"]:
            raise SourceError(
                f"A file of {path} lacks one of the columns {list(mapping)}."
            )
        malformed_text = F.when(F.isnotnull("defect"), F.col("record_text"))
        metadata_cols = ["line_no", "block", "defect", "record_text"]
        parsed_df = bind_records(records, headers, sep).select(
            "record_id", "block", "defect", malformed_text, *mapping.values()
        )
        return map_columns(
            parsed_df.toDF(*metadata_cols, *mapping), mapping, fields, metadata_cols
        )
