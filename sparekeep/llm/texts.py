"""Text batches as UTF-8 bytes or word hashes, and helpers to compute columns from them."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparekeep.llm.arrays import (
    lengths_to_offsets,
    portions,
    concat_ranges,
    find_marked_runs,
    splitmix64,
    unaligned_view,
)
from sparekeep.llm.rows import with_struct_fields

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 256 << 10

# Translation tables that lowercase A-Z and map every word delimiter to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if chr(byte) in whitespace else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_lowercase + digits else 32
    for byte in WHITESPACE_SPLIT_TABLE
)

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The 64-bit word hashes of a batch of texts, stored as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words at each position, ignoring text boundaries."""
        num_ngrams = max(len(self.hashes) - size + 1, 0)
        ngrams = np.zeros(num_ngrams, np.uint64)
        for i in range(size):
            ngrams *= _HASH_MULTIPLIER
            ngrams += self.hashes[i : i + num_ngrams]
        return splitmix64(ngrams)

    def padded(self, size: int) -> "Words":
        """Zero-pad each text to at least `size` words. Texts with no words stay empty."""
        counts = self.counts()
        offsets = lengths_to_offsets(np.where(counts > 0, np.maximum(counts, size), 0))
        hashes = np.zeros(offsets[-1], np.uint64)
        hashes[concat_ranges(offsets[:-1], counts)] = self.hashes
        return Words(hashes, offsets)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of a batch of texts, stored as a ragged array. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return Texts(np.frombuffer(data or b"", np.uint8), offsets)[0 : len(column)]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def portions(self) -> Iterator[slice]:
        """Yield row slices that split the batch into cache-sized chunks."""
        return portions(self.offsets, _CHUNK_BYTES)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def words(self, split_table: bytes) -> Words:
        """Split the texts into hashed words using one of the `*_SPLIT_TABLE` translation tables."""
        data = np.frombuffer(
            self.data.tobytes().translate(split_table) + b" " * 8, np.uint8
        )
        starts, ends = find_marked_runs(data != 32, self.offsets)
        return Words(
            _hash_strings(data, starts, ends), np.searchsorted(starts, self.offsets)
        )


def with_text_results(
    docs: DataFrame,
    compute: Callable[..., Mapping[str, object]],
    schema_ddl: str,
    *extra_cols: Column
) -> DataFrame:
    """Add the columns declared in `schema_ddl` by applying `compute` to chunks of the `text` column.

    `compute` receives the `Texts` followed by one Arrow array for each of `extra_cols`, and returns
    a mapping from column name to array.
    """
    limit_arrow_batches(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            text_array, *extra_arrays = batch.flatten()
            texts = Texts.of(text_array)
            for rows in texts.portions():
                columns = compute(texts[rows], *[array[rows] for array in extra_arrays])
                arrays = [
                    pa.array(columns[field.name]).cast(field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it twice.
    return with_struct_fields(
        docs, compute_udf.asNondeterministic()(F.struct("text", *extra_cols))
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def _hash_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. At least seven bytes must follow the last range."""
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + (
        concat_ranges(0, block_counts) << 3
    )
    remaining = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    values = unaligned_view(data, "<u8")[block_starts] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    return np.add.reduceat(
        splitmix64(values + remaining * _HASH_MULTIPLIER),
        lengths_to_offsets(block_counts)[:-1],
    )
