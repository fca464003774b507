"""Build small typed DataFrames from plain Python values."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from sparekeep import schemas


def arrow_table(schema, rows):
    """Build an Arrow table, padding short rows with nulls.

    Decimals may be given as numbers or strings, and dates and timestamps as ISO strings.
    """

    def cast_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, DateType):
            return date.fromisoformat(value)
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.fromisoformat(value)
        return value

    records = [
        {
            field.name: cast_value(value, field.dataType)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def frame(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema.toNullable())


def sale_rows(lines):
    """Build fact rows from `(part_id, date, quantity[, price[, order_ref]])`, with IDs from 1."""

    def make_row(sale_id, part_id, sale_date, quantity, price=1, order_ref=None):
        amount = Decimal(str(quantity)) * Decimal(str(price))
        total = amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return sale_id, part_id, sale_date, quantity, price, total, order_ref

    return [make_row(sale_id, *line) for sale_id, line in enumerate(lines, 1)]


def sales_frame(spark, lines):
    return frame(spark, schemas.FACT_SALES, sale_rows(lines))


def parts_frame(spark, lead_times):
    """Build a part dimension with codes `P1`, `P2`, etc. and the given lead times."""
    rows = [
        (part_id, f"P{part_id}", f"Part {part_id}", None, None, 1, days, True)
        for part_id, days in enumerate(lead_times, 1)
    ]
    return frame(spark, schemas.DIM_PART, rows)


def lines_frame(spark, schema, lines, first_line_no=1):
    """Build a DataFrame of numbered extract lines from tuples of strings."""
    return frame(
        spark,
        schema,
        [(line_no, *line) for line_no, line in enumerate(lines, first_line_no)],
    )


def collect_sorted(df, *columns):
    """Collect rows as sorted tuples, converting decimals and dates to strings."""

    def normalize(value):
        return str(value) if isinstance(value, Decimal | date) else value

    df = df.select(*columns) if columns else df
    sorted_rows = sorted(
        df.collect(), key=lambda row: [(value is None, value) for value in row]
    )
    return [tuple(map(normalize, row)) for row in sorted_rows]
