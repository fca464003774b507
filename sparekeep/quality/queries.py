"""Data quality checks exposed as named queries over a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparekeep.analysis.demand import filter_to_analysis_window
from sparekeep.functions.dates import Period
from sparekeep.operators.frames import keep_first, union_with_label
from sparekeep.quality import catalog, constraints, extracts, lines, stored
from sparekeep.settings import PolicySettings
from sparekeep.sources.snapshot import LAST_LOAD_DATE, Snapshot


def profile_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every string column of both extracts, to inform the column mapping."""
    snapshot = Snapshot(spark, folder)
    tables = {"raw_parts": snapshot.raw_parts(), "raw_sales": snapshot.raw_sales()}
    return union_with_label(
        "table_name",
        {name: extracts.profile_columns(df) for name, df in tables.items()},
    )


def map_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales extract with canonical column names, for manual review of the mapping."""
    return Snapshot(spark, folder).sale_lines()


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the catalog extract by part code, keeping the first line."""
    part_lines = Snapshot(spark, folder).part_lines().dropna(subset="part_code")
    return keep_first(part_lines.drop("lead_time_text"), "part_code", "line_no")


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sale lines that match the part dimension, with their surrogate keys."""
    snapshot = Snapshot(spark, folder)
    return lines.with_part_id(snapshot.sale_lines(), snapshot.parts()).dropna(
        subset="part_id"
    )


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Cast sale lines to warehouse types and add line totals; invalid values become null."""
    typed_df = lines.with_sale_values(Snapshot(spark, folder).sale_lines())
    return typed_df.drop("date_text", "quantity_text", "price_text")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in the extract columns that the warehouse requires."""
    snapshot = Snapshot(spark, folder)
    parts = constraints.count_missing_values(
        snapshot.raw_parts(), ["codigo", "descricao"]
    )
    sales = constraints.count_missing_values(
        snapshot.raw_sales(), ["codigo_peca", "data_venda", "quantidade", "valor_unit"]
    )
    return union_with_label("table_name", {"raw_parts": parts, "raw_sales": sales})


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find extract fields that can't be cast to their warehouse types."""
    snapshot = Snapshot(spark, folder)
    parts = extracts.find_type_violations(
        snapshot.raw_parts(), extracts.number_check("custo")
    )
    sales = extracts.find_type_violations(
        snapshot.raw_sales(),
        extracts.date_check("data_venda"),
        extracts.number_check("quantidade"),
        extracts.number_check("valor_unit"),
        extracts.line_total_check("quantidade", "valor_unit"),
    )
    return union_with_label("table_name", {"raw_parts": parts, "raw_sales": sales})


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog codes that repeat in the extract or are stored already."""
    snapshot = Snapshot(spark, folder)
    return extracts.find_duplicate_codes(snapshot.part_lines(), snapshot.parts())


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find unknown part codes in the sales extract, with the revenue a load would drop."""
    snapshot = Snapshot(spark, folder)
    return extracts.find_unknown_codes(
        snapshot.sale_lines(), snapshot.parts(), snapshot.part_lines()
    )


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the sales extract's mixed-format dates using the declared formats."""
    return extracts.read_dates(Snapshot(spark, folder).sale_lines())


def reconcile_extract(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD_DATE,
    overlap_days: int = 14,
) -> DataFrame:
    """Find mismatches between the sales extract and the warehouse in their overlapping period."""
    snapshot = Snapshot(spark, folder)
    overlap = Period.ending(as_of, overlap_days)
    return extracts.reconcile_sales(
        snapshot.sale_lines(), snapshot.parts(), snapshot.sales(), overlap
    )


def repair_orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely existing part for each mistyped code in the sales extract."""
    snapshot = Snapshot(spark, folder)
    return catalog.suggest_parts(
        snapshot.sale_lines(), snapshot.parts(), snapshot.part_lines()
    )


def duplicate_part_groups(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Group duplicate catalog entries, which split a part's revenue and lower its ABC class."""
    snapshot = Snapshot(spark, folder)
    sales = filter_to_analysis_window(snapshot.sales(), PolicySettings(as_of))
    return catalog.duplicate_part_groups(snapshot.parts(), sales)


def audit_warehouse(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Audit the star schema for orphan rows, incorrect line totals and implausible values."""
    snapshot = Snapshot(spark, folder)
    return stored.audit(snapshot.parts(), snapshot.sales(), as_of)


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate sale lines in the warehouse."""
    return stored.repeated_sale_lines(Snapshot(spark, folder).sales())


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sale lines priced far from their part's median, such as misplaced decimal points."""
    return stored.price_outliers(Snapshot(spark, folder).sales())
