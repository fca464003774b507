"""Load point-of-sale files whose column order may differ from file to file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.numeric import total_or_zero
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_row_numbers
from sparekeep.plans.steps import new_load_id, write_quarantine, text_hash
from sparekeep.quality.lines import LOADED, REJECTED, check_sales, is_loaded
from sparekeep.settings import ISO_DATE, SALE_HEADERS
from sparekeep.sources.records import bind_records, read_headers
from sparekeep.sources.scratch import materialize
from sparekeep.sources.warehouse import Warehouse

_FILE_KEY = ["file_id", "content"]
_POSTED_VERSION_PROPERTY = "file_sales version"


def parse_records(
    warehouse: Warehouse,
    records_df: DataFrame,
    mapping: Mapping[str, str] = SALE_HEADERS,
    load_id: str | None = None,
) -> DataFrame:
    """Parse records by header name, flag the `malformed` ones and quarantine their raw text."""
    parsed_df = materialize(bind_records(records_df, read_headers(records_df, mapping)))
    is_malformed = F.isnotnull("defect")
    malformed_df = parsed_df.filter(is_malformed).withColumnRenamed("defect", "reason")
    write_quarantine(
        warehouse.quarantined_records, malformed_df, load_id or new_load_id()
    )
    return parsed_df.withColumn("malformed", is_malformed).drop("defect", "record_text")


def load_files_strict(
    warehouse: Warehouse,
    records_df: DataFrame,
    mapping: Mapping[str, str] = SALE_HEADERS,
    date_formats: Sequence[str] = (ISO_DATE,),
    sep: str = ",",
    paths_df: DataFrame | None = None,
) -> DataFrame:
    """Load each file atomically and return its load status.

    Lines with unknown part codes are dropped, but a missing column, a malformed record or an
    invalid line for a known part rejects the whole file. Files already loaded with the same
    `file_id` and content are skipped, so rejected files can be fixed and the batch resubmitted.

    Lines are staged in `file_sales` and then appended to the fact table. Each file's status is
    recorded in `file_loads`, along with its path if `paths_df` is given (see `read_file_paths`).
    """
    staging_table = warehouse.file_sales
    headers_df = materialize(read_headers(records_df, mapping, sep))
    lines_df = bind_records(records_df, headers_df, sep).drop("record_text")
    checked_df = materialize(
        check_sales(lines_df, warehouse.part_codes(), date_formats, "record_id")
    )
    statuses_df = materialize(_compute_file_statuses(headers_df, checked_df))

    existing_files_df = staging_table.read().select(_FILE_KEY).distinct()
    accepted_files_df = statuses_df.filter(F.col("status") == LOADED).join(
        existing_files_df, _FILE_KEY, "anti"
    )
    staging_table.append(
        lookup_join(
            checked_df.filter(is_loaded()),
            accepted_files_df,
            "file_id",
            "record_id",
            how="inner",
        )
    )
    _append_to_fact_table(warehouse)

    file_totals_df = (
        staging_table.read().groupBy(_FILE_KEY).agg(F.count("*"), F.sum("line_total"))
    )
    loads_df = materialize(
        statuses_df.join(
            file_totals_df.toDF(*_FILE_KEY, "rows", "value"), _FILE_KEY, "left"
        ).select(
            *statuses_df.columns,
            F.zeroifnull("rows").alias("loaded_rows"),
            total_or_zero("value").alias("loaded_value"),
        )
    )
    loads_with_path_df = (
        loads_df.join(paths_df, "file_id", "left")
        if paths_df
        else loads_df.withColumn("path", F.lit(None))
    )
    warehouse.file_loads.append(
        loads_with_path_df.withColumn("offered_at", F.localtimestamp())
    )
    return loads_df.drop("content")


def _append_to_fact_table(warehouse: Warehouse) -> None:
    """Append new `file_sales` rows to the fact table, committing the version watermark with them."""
    posted_version = warehouse.sales.properties().get(_POSTED_VERSION_PROPERTY, 0)
    current_version = warehouse.file_sales.version()
    new_sales_df = warehouse.file_sales.read_between(posted_version, current_version)
    max_sale_id = warehouse.sales.highest_key()
    keyed_df = with_row_numbers(
        new_sales_df, "sale_id", ["record_id", *_FILE_KEY], max_sale_id
    )
    warehouse.sales.append(keyed_df, {_POSTED_VERSION_PROPERTY: current_version})
    warehouse.sales.merge_small_writes()


def _compute_file_statuses(headers_df: DataFrame, checked_df: DataFrame) -> DataFrame:
    """Compute each file's `content` hash, `status` and `record_count` from `check_sales` output."""
    file_stats_df = checked_df.groupBy("file_id").agg(
        F.count("*").alias("records"),
        F.xxhash64(F.sum(text_hash(checked_df).cast("decimal(20,0)"))).alias("content"),
        F.bool_or(F.isnotnull("defect")).alias("has_defect"),
        F.bool_or(F.col("outcome") == REJECTED).alias("has_bad_value"),
    )
    status = (
        F.when(F.col("lacks_column"), "missing_column")
        .when(F.col("header_cut_off") | F.col("has_defect"), "malformed")
        .when(F.col("has_bad_value"), "invalid")
        .otherwise(LOADED)
    )
    return headers_df.join(file_stats_df, "file_id", "left").select(
        "file_id",
        "content",
        status.alias("status"),
        F.zeroifnull("records").alias("record_count"),
    )
