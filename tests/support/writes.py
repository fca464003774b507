"""Count the rows a job writes to its tables and to temporary storage."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def counting_written_rows():
    """Yield a list that records the row count of each Parquet write in the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        initial_count = _count_parquet_rows(path)
        original_write(writer, path, **options)
        row_counts.append(_count_parquet_rows(path) - initial_count)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count)
        yield row_counts


def _count_parquet_rows(path):
    files = Path(path.removeprefix("file:")).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)
