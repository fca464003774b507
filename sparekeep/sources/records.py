"""Read CSV files with varying column order as one row per record.

`records` has `file_id`, `record_id` and `record_text`. A file's lowest `record_id` is its header.
Records are parsed without grouping by file, so even a single large file is processed in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparekeep.functions.csv_fields import (
    can_continue_field,
    field_value,
    has_unclosed_quote,
    split_record,
)
from sparekeep.functions.text import null_if_empty
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_running_totals
from sparekeep.settings import SALE_HEADERS
from sparekeep.sources.location import Location
from sparekeep.sources.numbering import with_line_numbers, with_positions
from sparekeep.sources.scratch import materialize, materialize_with_metrics

UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"

# Encodings that Spark can decode and that are splittable: a line feed can be found without reading
# from the start of the file.
ENCODINGS = ("UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16LE", "UTF-16BE")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_records(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Read CSV files into a `records` DataFrame. Every input line belongs to exactly one record.

    `file_id` is a hash of the file path, `record_id` is the line on which the record starts, and
    `block` is the first line of its file split.

    Spark's CSV reader can't split files with multiline fields, so this reads them line by line and
    reassembles the few multiline records. A quoted field may span any number of lines, provided its
    closing quote is followed by a separator or the end of the line. Otherwise its first line is
    treated as truncated and remains a separate record.
    """
    if encoding.upper() not in ENCODINGS:
        raise ValueError(f"the encoding must be one of {ENCODINGS}, got {encoding}")
    Location(spark, path).require()
    raw_lines = with_positions(
        spark.read.options(encoding=encoding, lineSep="\n").text(path)
    )
    if encoding.upper() != "UTF-8":
        raw_lines = raw_lines.withColumn(
            "value", F.decode(F.col("value").cast("binary"), encoding)
        )
    positioned_lines, metrics = materialize_with_metrics(
        raw_lines, open_lines=F.count_if(has_unclosed_quote(F.col("value"), sep))
    )
    lines = with_line_numbers(
        positioned_lines.withColumn("file_id", F.xxhash64("_path"))
    )
    if metrics["open_lines"]:
        multiline_index = materialize(_find_multiline_records(lines, sep))
        sorted_values = F.sort_array(F.collect_list(F.struct("line_no", "value")))[
            "value"
        ]
        reassembled = (
            lines.join(multiline_index, "line_no")
            .groupBy("file_id", "first")
            .agg(
                F.min("block").alias("block"),
                F.array_join(sorted_values, "\n").alias("value"),
            )
            .withColumnRenamed("first", "line_no")
        )
        lines = lines.join(multiline_index, "line_no", "anti").unionByName(
            materialize(reassembled)
        )
    text = F.rtrim("value", F.lit("\r")).alias("record_text")
    return lines.select(F.col("line_no").alias("record_id"), "file_id", "block", text)


def read_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` for each `file_id` produced by `read_records`."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.xxhash64("_metadata.file_path").alias("file_id"), "path")


def read_headers(
    records: DataFrame, mapping: Mapping[str, str] = SALE_HEADERS, sep: str = ","
) -> DataFrame:
    """Parse each file's header.

    `width` is the column count, and `places` holds the 1-based position of each mapped field, or
    null if the column is missing.
    """
    text = F.coalesce("text", F.lit(""))
    headers = records.groupBy("file_id").agg(
        F.min("record_id").alias("header_id"),
        F.regexp_replace(
            F.min_by("record_text", "record_id"), _BYTE_ORDER_MARK, ""
        ).alias("text"),
    )
    headers = headers.withColumns(
        {
            "names": F.transform(split_record(text, sep), field_value),
            "header_cut_off": has_unclosed_quote(text, sep),
        }
    )
    positions = [
        F.nullifzero(F.array_position("names", header)).cast("int").alias(field)
        for header, field in mapping.items()
    ]
    return headers.select(
        "file_id",
        "header_id",
        "header_cut_off",
        (F.size("names") + F.col("header_cut_off").cast("int")).alias("width"),
        F.struct(*positions).alias("places"),
        (F.size(F.array_except(F.lit(list(mapping)), "names")) > 0).alias(
            "lacks_column"
        ),
    )


def bind_records(records: DataFrame, headers: DataFrame, sep: str = ",") -> DataFrame:
    """Return the non-empty data records with their mapped fields added as untrimmed strings.

    A record with an unclosed quote or too many fields has `defect` set and null field values.
    """
    text = F.col("record_text")
    defect = F.when(has_unclosed_quote(text, sep), UNCLOSED_QUOTE).when(
        F.size("fields") > F.col("width"), TOO_MANY_FIELDS
    )
    positions = F.col("places")
    values = {
        name: F.when(
            F.isnull("defect"),
            null_if_empty(F.try_element_at("fields", positions[name])),
        )
        for name in headers.schema["places"].dataType.names
    }
    # `transform` is slow, so records without quotes skip it. It also stops whole-stage codegen from
    # fusing this step with downstream checks, which would make a method too large for the JVM to
    # compile.
    raw_fields = split_record(text, sep)
    fields = F.when(text.contains('"'), F.transform(raw_fields, field_value)).otherwise(
        raw_fields
    )
    return (
        lookup_join(
            records.filter(text != ""),
            headers,
            "file_id",
            spread_by="record_id",
            how="inner",
        )
        .filter(F.col("record_id") != F.col("header_id"))
        .withColumn("fields", fields)
        .withColumn("defect", defect)
        .withColumns(values)
        .select(*records.columns, *values, "defect")
    )


def _find_multiline_records(lines: DataFrame, sep: str) -> DataFrame:
    """Map each `line_no` of a multiline record to the record's `first` line number.

    `opens` flags a line that leaves a quote unclosed when parsed as a new record. When parsed as
    the continuation of an open field, `closes` flags a line that ends the record and `breaks` flags
    an invalid continuation. Nearly every line with a quote determines the quote state after it,
    regardless of earlier lines. These lines partition a file into short runs, within which the
    remaining lines toggle the state between open and closed.
    """
    text = F.rtrim("value", F.lit("\r"))
    is_continuation = can_continue_field(text, sep)
    quote_flags = lines.filter(text.contains('"')).select(
        "file_id",
        "line_no",
        has_unclosed_quote(text, sep).alias("opens"),
        (is_continuation & ~has_unclosed_quote(F.concat(F.lit('"'), text), sep)).alias(
            "closes"
        ),
        (~is_continuation).alias("breaks"),
    )
    opens, closes, breaks = map(F.col, ("opens", "closes", "breaks"))
    ends_run = (closes & ~opens).cast("int")
    runs = with_running_totals(
        quote_flags.filter(opens | closes | breaks),
        {"cuts": breaks.cast("int") + ends_run},
        ["line_no"],
    ).withColumn("run", F.col("running_cuts") - ends_run)

    run_window = Window.partitionBy("file_id", "run").orderBy("line_no")
    row_num, is_open, ends_record = map(F.col, ("turn", "is_open", "ends"))
    last_closed = F.last(
        F.when(~(opens & closes), row_num - opens.cast("int")), ignorenulls=True
    )
    return (
        runs.withColumn("turn", F.row_number().over(run_window))
        .withColumn(
            "is_open", (row_num - F.zeroifnull(last_closed.over(run_window))) % 2 == 1
        )
        .withColumn("ends", closes & F.lag(is_open, 1, False).over(run_window))
        .withColumn(
            "ended_before",
            F.count_if(ends_record).over(run_window) - ends_record.cast("int"),
        )
        .groupBy("file_id", "run", "ended_before")
        .agg(
            F.min(F.when(is_open, F.col("line_no"))).alias("first"),
            F.max(F.when(ends_record, F.col("line_no"))).alias("last"),
        )
        .select(F.explode(F.sequence("first", "last")).alias("line_no"), "first")
    )
