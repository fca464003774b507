"""Incrementally update the stored tables. All of these jobs are idempotent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.analysis.suppliers import with_observed_lead_times
from sparekeep.functions.dates import Period
from sparekeep.operators.frames import union_by_name, union_with_label
from sparekeep.operators.joins import find_skewed_values
from sparekeep.operators.ordering import with_row_numbers, with_running_totals
from sparekeep.operators.tasks import get_shuffle_partitions
from sparekeep.plans.steps import (
    write_quarantine,
    raise_on_violations,
    materialize_checked_lines,
)
from sparekeep.quality.constraints import find_duplicate_keys
from sparekeep.quality.lines import (
    PART_OUTCOMES,
    SALE_OUTCOMES,
    check_parts,
    check_sales,
    is_loaded,
)
from sparekeep.schemas import FACT_SALES, SALE_COLUMNS
from sparekeep.settings import ISO_DATE
from sparekeep.sources.scratch import materialize
from sparekeep.sources.table import Table
from sparekeep.sources.warehouse import Warehouse, month_partition

# Catalog columns are overwritten from the extract; preserved columns are edited by warehouse users.
_CATALOG_COLUMNS = ("description", "category", "supplier", "unit_cost")
_PRESERVED_COLUMNS = ("lead_time_days", "active")

# Sale lines have no id in the legacy system, so duplicates are identified by these columns.
_SALE_DEDUP_KEY = ("part_id", "sale_date", "quantity", "unit_price", "order_ref")

# Maximum size of each day's bitmap in 64-bit words, regardless of the number of sales.
_BITMAP_WORDS_PER_DAY = 512

# Distinct dates as days since the epoch (`unix_date`). One entry per day keeps the list small.
Days = Sequence[int]


def make_merge_id(fingerprint: str) -> str:
    """Build a load id from the fingerprint, so only the same extract overwrites its quarantine."""
    return f"merge-{fingerprint}"


def merge_parts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert catalog lines into the dimension, keeping stored keys, lead times and active flags.

    Returns each part's `action`: `inserted`, `updated`, `unchanged`, or `absent` from the extract.
    Codes that were merged into another part are not reinserted.
    """
    checked, _, fingerprint = materialize_checked_lines(
        check_parts(lines), PART_OUTCOMES
    )

    def select_join_side(df: DataFrame, name: str, key: str) -> DataFrame:
        catalog = F.struct(*_CATALOG_COLUMNS)
        preserved = F.struct(*_PRESERVED_COLUMNS)
        return df.select(
            "part_code", key, catalog.alias(name), preserved.alias(f"{name}_edited")
        )

    incoming_parts = checked.filter(is_loaded()).join(
        warehouse.part_redirects.read(), "part_code", "anti"
    )
    joined = select_join_side(warehouse.parts.read(), "stored", "part_id").join(
        select_join_side(incoming_parts, "fresh", "line_no"), "part_code", "full"
    )
    new_codes_first = [F.asc_nulls_first("part_id"), "line_no"]
    max_part_id = warehouse.parts.highest_key()
    stored, incoming = F.col("stored"), F.col("fresh")
    action = (
        F.when(stored.isNull(), "inserted")
        .when(incoming.isNull(), "absent")
        .when(incoming == stored, "unchanged")
        .otherwise("updated")
    )
    merged = (
        with_row_numbers(joined, "next_id", new_codes_first, max_part_id)
        .withColumns(
            {
                "part_id": F.coalesce("part_id", "next_id"),
                "catalog": F.coalesce(incoming, stored),
                "edited": F.coalesce("stored_edited", "fresh_edited"),
            }
        )
        .select("part_id", "part_code", "catalog.*", "edited.*", action.alias("action"))
    )
    for key in ("part_id", "part_code"):
        raise_on_violations(
            find_duplicate_keys(merged, key),
            f"The merged dimension would repeat a {key}",
        )
    write_quarantine(
        warehouse.quarantined_parts,
        checked.filter(~is_loaded()),
        make_merge_id(fingerprint),
    )
    warehouse.parts.replace(merged)
    return merged.select("part_id", "action")


def merge_sales(
    warehouse: Warehouse, lines: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Append the sale lines that are not yet in the fact table, and return them.

    If a line is stored n times, its first n occurrences in the extract are skipped and the rest are
    appended, so legitimate repeat sales are preserved.
    """
    checked = check_sales(lines, warehouse.part_codes(), date_formats)
    checked, _, fingerprint = materialize_checked_lines(checked, SALE_OUTCOMES)
    write_quarantine(
        warehouse.quarantined_sales,
        checked.filter(~is_loaded()),
        make_merge_id(fingerprint),
    )
    return append_new_sales(warehouse, select_valid_sales(checked))


def append_new_sales(
    warehouse: Warehouse,
    lines: DataFrame,
    previous_lines: DataFrame | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Append and return validated lines not yet stored. See `find_new_sales` for the arguments."""
    new_sales = find_new_sales(warehouse.sales, lines, previous_lines, days)
    appended = with_row_numbers(
        new_sales, "sale_id", ["line_no"], warehouse.sales.highest_key()
    )
    warehouse.sales.append(appended)
    warehouse.sales.merge_small_writes()
    return appended.select("line_no", *FACT_SALES.names)


def update_lead_times(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Set each part's lead time to its observed mean delivery time.

    Returns the previous lead time, with the basis and delivery count of the average.
    """
    updated = materialize(with_observed_lead_times(warehouse.parts.read(), deliveries))
    warehouse.parts.replace(updated)
    return updated.select("part_id", "old_lead_time_days", "basis", "delivery_count")


def replace_sales_month(
    warehouse: Warehouse, sales: DataFrame, day_in_month: date
) -> None:
    """Overwrite one month's partition with corrected `sales`; rows of other months are ignored."""
    month = Period.of_month(day_in_month.year, day_in_month.month)
    warehouse.sales.replace_partitions(
        sales.filter(month.holds()), {month_partition(month.first)}
    )


def select_valid_sales(checked: DataFrame) -> DataFrame:
    return checked.filter(is_loaded()).select("line_no", *SALE_COLUMNS)


def read_matching_months(table: Table, lines: DataFrame) -> DataFrame:
    """Read the monthly partitions of `table` that `lines` fall into.

    Externally written files registered with the table may also contribute rows of later months.
    """
    months = table.partitions_of(lines)
    start_date = F.lit(min(months, default=None)).cast("date")
    return table.read(lambda month: month in months).filter(
        F.col("sale_date") >= start_date
    )


def read_days(table: Table, days: Days) -> DataFrame:
    """Read the rows for the given `days` from a table partitioned by month.

    Using a list of days instead of a range keeps one mistyped year from scanning the full history.
    """
    dates = F.expr(f"array({_to_sql_date_list(days)})").cast("array<date>")
    dates_df = table.spark.tvf.explode(dates).toDF("sale_date").coalesce(1)
    return read_matching_months(table, dates_df).filter(_sale_date_in(days))


def find_new_sales(
    fact_table: Table,
    lines: DataFrame,
    previous_lines: DataFrame | None = None,
    days: Days | None = None,
) -> DataFrame:
    """Return a feed's typed `lines` missing from the fact table, accounting for `previous_lines`.

    On days where the table contains exactly the feed's previous lines, all `lines` are new. Only
    the remaining days are reread and compared row by row. Passing the `days` covered by both inputs
    saves a pass over them.
    """
    feed_lines = lines if previous_lines is None else lines.unionByName(previous_lines)
    stored = (
        read_matching_months(fact_table, feed_lines)
        if days is None
        else read_days(fact_table, days)
    )
    day_rows = (
        _find_mismatched_days(stored, previous_lines)
        .select(F.unix_date("sale_date"))
        .collect()
    )
    mismatched_days = [day for (day,) in day_rows]
    if not mismatched_days:
        return lines
    candidates = materialize(feed_lines.filter(_sale_date_in(mismatched_days)))
    unmatched = subtract_sales(
        candidates, read_days(fact_table, mismatched_days), "line_no"
    )
    return lines.filter(~_sale_date_in(mismatched_days)).unionByName(unmatched)


def prefilter_by_bitmap(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter `df` to rows that may match one of `sales`, without shuffling `df`.

    Works like a Bloom filter: all matches are kept, along with some false positives from the same
    days. Each sale sets one bit in its day's bitmap, so a late-arriving line doesn't select every
    sale of that day. The part is not hashed, so extract lines can be filtered before their codes
    are resolved.
    """
    hash_columns = ("quantity", "unit_price", "order_ref")
    row_hash = F.xxhash64(
        *[F.col(name).cast(SALE_COLUMNS[name]) for name in hash_columns]
    )
    # With a nullable join key, Spark would parse the rows a second time to filter out nulls.
    day = F.coalesce(F.unix_date("sale_date"), F.lit(0)).cast("long")
    word_index = (
        day * _BITMAP_WORDS_PER_DAY + F.pmod(row_hash, _BITMAP_WORDS_PER_DAY)
    ).alias("_word")
    bit_index = F.shiftrightunsigned(row_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = sales.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    return (
        df.select("*", word_index)
        .join(F.broadcast(bitmap), "_word")
        .filter(F.bit_get("_bits", bit_index) == 1)
        .select(df.columns)
    )


def subtract_sales(
    sales: DataFrame, other_sales: DataFrame, *order_by: str
) -> DataFrame:
    """Return the multiset difference of `sales` and `other_sales` on the deduplication key.

    Each row of `other_sales` removes the first remaining match in `order_by` order. For each key, a
    running count starts at minus the number of matches in `other_sales`, and rows with a positive
    count are kept. `sales` is scanned several times.
    """
    other_groups = prefilter_by_bitmap(other_sales, sales).groupBy(*_SALE_DEDUP_KEY)
    # With the hash as the leading sort key, the sort rarely has to compare the key columns.
    row_hash = F.xxhash64(*_SALE_DEDUP_KEY)
    signed_counts = union_by_name(
        [
            sales.withColumn("copies", F.lit(1)),
            other_groups.agg((-F.count("*")).alias("copies")),
        ]
    ).withColumn("digest", row_hash)
    sort_columns = ["copies", *order_by]
    key_window = Window.partitionBy("digest", *_SALE_DEDUP_KEY).orderBy(sort_columns)
    running_count = F.sum("copies").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    # Only skewed keys, with too many duplicates for one task, are worth splitting across tasks.
    skewed_hashes = find_skewed_values(
        sales, row_hash, get_shuffle_partitions(sales.sparkSession), order_by[-1]
    )
    is_skewed = F.col("digest").isin(skewed_hashes)
    counted_dfs = [
        signed_counts.filter(~is_skewed).withColumn("running_copies", running_count)
    ]
    if skewed_hashes:
        measures = {"copies": F.col("copies")}
        counted_dfs.append(
            with_running_totals(
                signed_counts.filter(is_skewed), measures, sort_columns, _SALE_DEDUP_KEY
            )
        )
    return materialize(
        union_by_name(counted_dfs)
        .filter(F.col("running_copies") > 0)
        .select(sales.columns)
    )


def _sale_date_in(days: Days) -> Column:
    """Build an IN predicate that, unlike a join, is pushed down to skip data outside its range."""
    return F.expr(f"sale_date IN ({_to_sql_date_list(days)})") if days else F.lit(False)


def _to_sql_date_list(days: Days) -> str:
    """Format `days` as SQL, which takes one JVM call in total instead of several per date."""
    return ", ".join(f"date_from_unix_date({day})" for day in days)


def _find_mismatched_days(sales: DataFrame, other_sales: DataFrame | None) -> DataFrame:
    """Return the days on which the inputs differ in row count or checksum (sum of row hashes)."""
    if other_sales is None:
        return sales.select("sale_date").distinct()
    row_hash = F.xxhash64(*_SALE_DEDUP_KEY)
    sign = F.col("sign")
    # Sum the high and low 32 bits of the hashes separately to avoid overflow.
    terms = (1, F.shiftright(row_hash, 32), row_hash.bitwiseAND(0xFFFFFFFF))
    return (
        union_with_label("sign", {1: sales, -1: other_sales})
        .groupBy("sale_date")
        .agg(F.greatest(*[F.sum(sign * term) != 0 for term in terms]).alias("differs"))
        .filter("differs")
        .select("sale_date")
    )
