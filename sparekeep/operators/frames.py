"""DataFrame helpers: column mapping, schema casting, deduplication, unions and constant frames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparekeep.errors import SourceError
from sparekeep.functions.text import null_if_empty


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it collides with no column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def map_columns(
    raw_df: DataFrame,
    mapping: Mapping[str, str],
    fields: Sequence[str],
    keep: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Select the `keep` columns and the string `fields`, using a source-to-field `mapping`.

    Empty strings and unmapped fields become null. All other columns are dropped.
    """
    source_by_field = {field: column for column, field in mapping.items()}
    if len(source_by_field) < len(mapping) or not source_by_field.keys() <= set(fields):
        raise ValueError(
            f"a mapping may feed each of {list(fields)} once, got {dict(mapping)}"
        )
    missing = [column for column in mapping if column not in raw_df.columns]
    if missing:
        raise SourceError(
            f"The extract lacks the columns {missing}; it has {raw_df.columns}."
        )

    def map_field(field: str) -> Column:
        if field not in source_by_field:
            return F.lit(None).cast("string")
        return null_if_empty(quoted_col(source_by_field[field]))

    return raw_df.select(*keep, *[map_field(field).alias(field) for field in fields])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. A null in a non-nullable column fails the job."""
    input_fields = {field.name: field for field in df.schema}

    def conform_field(field: StructField) -> Column | str:
        if field.name not in input_fields:
            raise SourceError(
                f"The rows lack the column {field.name}; they have {df.columns}."
            )
        needs_null_check = input_fields[field.name].nullable and not field.nullable
        if input_fields[field.name].dataType == field.dataType and not needs_null_check:
            return field.name
        value = F.col(field.name).cast(field.dataType)
        if needs_null_check:
            value = F.coalesce(value, F.raise_error(f"{field.name} must not be null"))
        return value.alias(field.name)

    return df.select(*map(conform_field, schema))


def keep_first(df: DataFrame, key: str, order: str, *aggregates: Column) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order` and adding any per-key `aggregates`.

    `order` must be unique. `dropDuplicates` is not used because it keeps an arbitrary row.
    """
    first_row = F.min_by(F.struct(*[name for name in df.columns if name != key]), order)
    grouped_df = df.groupBy(key).agg(first_row.alias("_first"), *aggregates)
    return grouped_df.select(key, "_first.*", *grouped_df.columns[2:])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key in `dfs`."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def constant_frame(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a DataFrame with one row per value, for results that must include empty groups."""
    return spark.tvf.explode(F.lit(list(values))).toDF(name)


def explode_records(*records: Mapping[str, object]) -> Column:
    """Build a generator for `select` that emits one row per record of columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)
