"""Schema definitions for the star schema and its supporting tables."""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

AMOUNT = DecimalType(12, 2)  # a line-level quantity or price
TOTAL = DecimalType(22, 2)  # a sum of amounts
RATE = DecimalType(22, 4)  # units per day


def table_schema(required: Collection[str] = (), **columns: DataType) -> StructType:
    """Build a schema from the given columns; all are nullable except those in `required`."""
    return StructType(
        [
            StructField(name, dtype, name not in required)
            for name, dtype in columns.items()
        ]
    )


DIM_PART = table_schema(
    required=("part_id", "part_code", "description"),
    part_id=LONG,
    part_code=TEXT,
    description=TEXT,
    category=TEXT,
    supplier=TEXT,
    unit_cost=AMOUNT,
    lead_time_days=INT,
    active=BOOLEAN,
)

SALE_COLUMNS = {
    "part_id": LONG,
    "sale_date": DATE,
    "quantity": AMOUNT,
    "unit_price": AMOUNT,
    "line_total": AMOUNT,
    "order_ref": TEXT,
}
REQUIRED_SALE_COLUMNS = ("part_id", "sale_date", "quantity", "unit_price", "line_total")
AMOUNT_COLUMNS = ("quantity", "unit_price", "line_total")

FACT_SALES = table_schema(
    required=("sale_id", *REQUIRED_SALE_COLUMNS), sale_id=LONG, **SALE_COLUMNS
)

# Sales ingested file by file keep their source file and record for lineage. `content` is a hash of
# the file's records, since a point-of-sale system may reuse a file name.
FILE_SALES = table_schema(
    required=("file_id", "content", "record_id", *REQUIRED_SALE_COLUMNS),
    file_id=LONG,
    content=LONG,
    record_id=LONG,
    **SALE_COLUMNS,
)
FILE_LOADS = table_schema(
    file_id=LONG,
    path=TEXT,
    content=LONG,
    status=TEXT,
    record_count=LONG,
    loaded_rows=LONG,
    loaded_value=TOTAL,
    offered_at=TIMESTAMP,
)

SALE_CHANGES = table_schema(
    run=INT,
    sale_id=LONG,
    action=TEXT,
    line_no=LONG,
    part_id=LONG,
    sale_date=DATE,
    order_ref=TEXT,
    **{f"{side}_{name}": AMOUNT for side in ("old", "new") for name in AMOUNT_COLUMNS},
)

PART_REDIRECTS = table_schema(part_id=LONG, part_code=TEXT, survivor_id=LONG)

INVENTORY_POLICY = table_schema(
    required=("part_id",),
    part_id=LONG,
    total_quantity=TOTAL,
    total_value=TOTAL,
    cumulative_pct=TOTAL,
    abc_class=TEXT,
    mean_daily_demand=RATE,
    std_daily_demand=RATE,
    safety_stock=TOTAL,
    reorder_point=TOTAL,
    updated_at=TIMESTAMP,
)

POLICY_HISTORY = table_schema(
    required=("as_of", "part_id"),
    as_of=DATE,
    part_id=LONG,
    total_value=TOTAL,
    abc_class=TEXT,
    reorder_point=DOUBLE,
)

PART_FIELDS = (
    "part_code",
    "description",
    "category",
    "supplier",
    "cost_text",
    "lead_time_text",
)
SALE_FIELDS = ("part_code", "date_text", "quantity_text", "price_text", "order_ref")

# Extract lines with canonical column names, before type casting.
PART_LINES = table_schema(line_no=LONG, **dict.fromkeys(PART_FIELDS, TEXT))
SALE_LINES = table_schema(line_no=LONG, **dict.fromkeys(SALE_FIELDS, TEXT))


def _quarantine_schema(fields: Collection[str]) -> StructType:
    return table_schema(
        required=("load_id", "line_no", "outcome", "reason"),
        load_id=TEXT,
        line_no=LONG,
        outcome=TEXT,
        reason=TEXT,
        **dict.fromkeys(fields, TEXT),
        record_text=TEXT,
    )


QUARANTINED_PARTS = _quarantine_schema(PART_FIELDS)
QUARANTINED_SALES = _quarantine_schema(SALE_FIELDS)
QUARANTINED_RECORDS = table_schema(
    load_id=TEXT, file_id=LONG, record_id=LONG, reason=TEXT, record_text=TEXT
)

RAW_PARTS = table_schema(
    line_no=LONG,
    codigo=TEXT,
    descricao=TEXT,
    categoria=TEXT,
    fornecedor=TEXT,
    custo=TEXT,
)
RAW_SALES = table_schema(
    line_no=LONG,
    codigo_peca=TEXT,
    data_venda=TEXT,
    quantidade=TEXT,
    valor_unit=TEXT,
    num_os=TEXT,
)
CSV_RECORDS = table_schema(record_id=LONG, file_id=LONG, record_text=TEXT)

DELIVERIES = table_schema(
    delivery_id=LONG,
    part_id=LONG,
    supplier=TEXT,
    ordered_on=DATE,
    received_on=DATE,
    quantity=AMOUNT,
    unit_cost=AMOUNT,
)
STOCK_COUNTS = table_schema(
    count_id=LONG, part_id=LONG, counted_on=DATE, counted_quantity=AMOUNT
)
STOCKOUTS = table_schema(stockout_id=LONG, part_id=LONG, first_day=DATE, last_day=DATE)
SERVICE_ORDERS = table_schema(
    order_ref=TEXT, vehicle_id=LONG, workshop_id=LONG, opened_at=TIMESTAMP
)
LIFT_EVENTS = table_schema(
    event_id=LONG,
    order_ref=TEXT,
    workshop_id=LONG,
    stage=TEXT,
    part_id=LONG,
    event_time=TIMESTAMP,
)
