"""Steps shared by the load and merge jobs."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.errors import LoadValidationError
from sparekeep.schemas import PART_FIELDS, SALE_FIELDS
from sparekeep.sources.scratch import materialize_with_metrics
from sparekeep.sources.table import Table

_MAX_ERROR_EXAMPLES = 5

OutcomeCounts = dict[str, int]


class CheckedExtract(NamedTuple):
    """Materialized lines with their outcomes, the count per outcome, and a content fingerprint."""

    lines: DataFrame
    outcomes: OutcomeCounts
    fingerprint: str


def new_load_id() -> str:
    return uuid.uuid4().hex


def materialize_checked_lines(
    checked: DataFrame, outcomes: Sequence[str]
) -> CheckedExtract:
    """Write checked lines to scratch space, computing counts and fingerprint in the same pass."""
    counts = {outcome: F.count_if(F.col("outcome") == outcome) for outcome in outcomes}
    lines, metrics = materialize_with_metrics(
        checked, fingerprint=fingerprint(checked), **counts
    )
    return CheckedExtract(
        lines, {name: metrics[name] for name in outcomes}, metrics["fingerprint"]
    )


def text_hash(lines: DataFrame) -> Column:
    """Return a hash of each line's raw text fields, as they appear in the extract."""
    columns = [
        name
        for name in (*PART_FIELDS, *SALE_FIELDS, "record_text")
        if name in lines.columns
    ]
    return F.xxhash64(F.array_join(F.array(*columns), "\0", null_replacement=""))


def fingerprint(lines: DataFrame) -> Column:
    """Return an aggregate checksum that identifies an extract, regardless of its partitioning."""
    return F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("line_no", text_hash(lines)))))


def write_quarantine(table: Table, lines: DataFrame, load_id: str) -> None:
    """Write lines that failed to load to the `load_id` partition, overwriting it on a rerun."""
    if "record_text" not in lines.columns:
        lines = lines.withColumn("record_text", F.lit(None))
    table.replace_partitions(lines.withColumn("load_id", F.lit(load_id)), {load_id})


def raise_on_violations(violations: DataFrame, message: str) -> None:
    """Raise `LoadValidationError` with a few example rows if `violations` is not empty."""
    examples = [row.asDict() for row in violations.take(_MAX_ERROR_EXAMPLES)]
    if examples:
        raise LoadValidationError(f"{message}, for example {examples}.")
