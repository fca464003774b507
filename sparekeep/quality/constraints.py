"""Not-null, unique and foreign key checks, as operators that return the violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.frames import quoted_col, explode_records
from sparekeep.operators.joins import lookup_join


def count_missing_values(
    extract: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return the count and first line number of null or empty values per required text column."""

    def build_column_metrics(column_name: str) -> dict:
        is_missing = F.coalesce(quoted_col(column_name), F.lit("")) == ""
        return {
            "column_name": column_name,
            "row_count": F.count("*"),
            "null_count": F.count_if(is_missing),
            "first_line_no": F.min(F.when(is_missing, F.col("line_no"))),
            "passed": F.count_if(is_missing) == 0,
        }

    return extract.select(explode_records(*map(build_column_metrics, required_columns)))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur more than once, with their `count`."""
    return df.groupBy(key).count().filter(F.col("count") > 1)


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the child rows whose foreign `key` is null or has no matching parent row."""
    return lookup_join(
        child_df, parent_df.select(key), key, spread_by=row_id, how="anti"
    )
