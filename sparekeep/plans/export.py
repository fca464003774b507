"""Export a legacy system's tables as CSV extracts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.errors import ExportError, SourceError
from sparekeep.operators.frames import explode_records, union_with_label
from sparekeep.sources.csv import read_csv, write_csv
from sparekeep.sources.databases import TableSource

log = logging.getLogger(__name__)


def export_tables(
    source: TableSource, output_folder: str, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Write the given tables (default: all) to `<output_folder>/<name>.csv` and return a manifest.

    The manifest has one row per table and column, computed by reading back the written files. The
    export stops at the first table that fails, leaving that table's previous extract intact.
    """
    available_tables = source.table_names()
    table_names = list(table_names or available_tables)
    if not table_names:
        raise SourceError("The source has no tables.")
    invalid_names = [
        name for name in table_names if name not in available_tables or "/" in name
    ]
    if invalid_names:
        raise SourceError(
            f"Can't export {invalid_names}; the source has the tables {available_tables}."
        )

    manifests = {}
    for name in table_names:
        try:
            df = source.read(name)
            path = write_csv(df, output_folder, f"{name}.csv")
        except Exception as error:
            raise ExportError(f"The export stopped at table {name}: {error}") from error
        log.info("Exported %s to %s", name, path)
        exported_df = read_csv(df.sparkSession, path, df.columns)
        manifests[name] = _compute_column_stats(exported_df, df.dtypes)
    return union_with_label("table_name", manifests)


def _compute_column_stats(
    exported_df: DataFrame, dtypes: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count rows, non-empty values and, for strings, characters per `(name, type)` in `dtypes`."""
    renamed_df = exported_df.toDF(*[f"field_{index}" for index in range(len(dtypes))])

    def build_stats(field: str, name: str, dtype: str) -> dict:
        char_count = (
            F.zeroifnull(F.sum(F.length(field))) if dtype == "string" else F.lit(None)
        )
        return {
            "column_name": name,
            "row_count": F.count("*"),
            "filled_count": F.count_if(F.col(field) != ""),
            "text_chars": char_count.cast("long"),
        }

    return renamed_df.select(
        explode_records(
            *[
                build_stats(field, *column)
                for field, column in zip(renamed_df.columns, dtypes)
            ]
        )
    )
