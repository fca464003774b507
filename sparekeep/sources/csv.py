"""Read and write CSV files with headers, round-tripping every field unchanged as a string."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from sparekeep.schemas import TEXT
from sparekeep.sources.location import Location

# Quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": "true", "enforceSchema": "false"}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read `write_csv` output as string columns. Pass `columns` to avoid an initial header read.

    Types are not inferred, so `007` and `NA` are preserved; only empty fields become null. A file
    with a mismatched header fails the read instead of having its columns matched by position. Use
    `records.read_records` for files from other systems, which may be very large or malformed.
    """
    Location(spark, path).require()
    schema = columns and StructType([StructField(name, TEXT) for name in columns])
    return spark.read.options(**_READ_OPTIONS).csv(path, schema)


def write_csv(df: DataFrame, folder: str | Location, name: str) -> str:
    """Write `df` in parallel to `folder/name` as CSV files with headers, and return that path.

    Any existing export stays in place until the new one is complete, and is then archived under
    `folder/_previous`.
    """
    folder = Location(df.sparkSession, str(folder))
    run_id = uuid.uuid4().hex
    staging = folder / f"_draft-{run_id}"
    target = folder / name
    # Quote single-column output: a null would otherwise be an empty line, which CSV readers skip.
    df.write.options(**_WRITE_OPTIONS, quoteAll=len(df.columns) == 1).csv(staging.uri)
    if target.exists():
        target.move_to(folder / "_previous" / run_id / name)
    staging.move_to(target)
    return target.uri
