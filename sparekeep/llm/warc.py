"""Write and scan WARC files (ISO 28500), uncompressed or with one gzip member per record.

Spark can neither write binary files nor read a byte range of one, so tasks open them through Arrow
file systems: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparekeep.errors import SourceError
from sparekeep.llm.texts import limit_arrow_batches
from sparekeep.operators.tasks import get_shuffle_partitions
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import materialize

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_MAX_HEADER_BYTES = 64 << 10
_BLOCK_BYTES = 4 << 20


def file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def write_warc(
    pages: DataFrame,
    folder: str | Location,
    captured_at: datetime,
    compression_level: int = 1,
) -> DataFrame:
    """Write `(page_id, url, html)` rows to a new folder; return each `file` and its `records` count.

    Each partition becomes one gzip-compressed file of resource records. Files are written to a
    temporary path and renamed when complete, so task retries are safe. Null `html` produces an
    empty record, a null `url` becomes `about:blank`, and duplicate rows produce identical records.
    """
    target = Location(pages.sparkSession, str(folder))
    if target.names():
        raise SourceError(f"The archive folder {target} is not empty.")
    target.make_folder()
    uri = target.absolute_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in batch["record"].to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        (fs, path), task_context = file_system(uri), TaskContext.get()
        file_name = f"pages-{task_context.partitionId():06d}.warc.gz"
        temp_path = f"{path}/_draft-{task_context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BLOCK_BYTES
        ) as stream:
            for count, record in enumerate(itertools.chain([first_record], records), 1):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                stream.write(compressor.compress(record) + compressor.flush())
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"file": [file_name], "records": [count]})

    limit_arrow_batches(pages.sparkSession)
    records = pages.select(
        _build_resource_record(captured_at).cast("binary").alias("record")
    )
    return materialize(records.mapInArrow(write_partition, "file string, records long"))


def scan_warc(
    spark: SparkSession, folder: str | Location, split_bytes: int = 64 << 20
) -> DataFrame:
    """List every record under `folder` with its `file`, `offset`, `length`, `record_id` and `target_uri`.

    `digest` is the SHA-256 of the bytes as stored. A corrupt byte range, up to the next valid
    record, also gets a row, with `readable` set to false, so the rows cover every byte. Files are
    read in parallel in splits of `split_bytes`, and records are streamed rather than loaded whole.
    """
    source = Location(spark, str(folder))
    source.require()
    uri = source.absolute_uri()
    schema = StructType.fromDDL(
        "file string, offset long, length long, readable boolean, "
        "record_id string, target_uri string, digest binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_name, start = split["file"], split["start"]
            with fs.open_input_file(f"{path}/{file_name}") as stream:
                rows = _ArchiveReader(file_name, stream).rows(
                    start, start + split_bytes
                )
                while batch_rows := list(itertools.islice(rows, 4096)):
                    yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    relative_path = F.substr("path", F.lit(len(uri) + 2))
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    return (
        spark.read.load(uri, "binaryFile", recursiveFileLookup=True)
        .where(F.col("length") > 0)
        .select(relative_path.alias("file"), F.explode(split_starts).alias("start"))
        .repartition(get_shuffle_partitions(spark), "file", "start")
        .mapInArrow(scan_splits, schema)
    )


def _build_resource_record(captured_at: datetime) -> Column:
    content = F.coalesce("html", F.lit(""))
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n":
        target_uri = F.replace(target_uri, F.lit(character), F.lit(quote(character)))
    record_hash = F.md5(F.concat_ws(" ", "page_id", "url", F.xxhash64(content)))
    uuid = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})", r"$1-$2-3$3-8$4-"
    )
    header_template = (
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\n"
        f"WARC-Date: {captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    )
    blank_line = F.lit(_BLANK_LINE.decode())
    header = F.format_string(header_template, uuid, target_uri, F.octet_length(content))
    return F.concat(header, blank_line, content, blank_line)


class _ArchiveReader:
    """Reader for one open WARC file that buffers a single block at a time."""

    def __init__(self, name: str, stream: pa.NativeFile) -> None:
        self.name = name
        self.stream = stream
        self.size = stream.size()
        self.zipped = name.endswith(".gz")
        self.block_start, self.block = 0, b""

    def rows(self, start: int, end: int) -> Iterator[dict]:
        """Yield a row for each record starting in `[start, end)` and any corrupt range after it."""
        offset = self._next_record(start, min(end, self.size)) if start else 0
        if offset >= end:
            return
        while offset < self.size:
            record = self._record_at(offset)
            if record and offset >= end:
                return
            record_end, fields = record or (
                self._next_record(offset + 1, self.size),
                {},
            )
            digest = hashlib.sha256()
            for position in range(offset, record_end, _BLOCK_BYTES):
                digest.update(
                    self._read(position, min(record_end - position, _BLOCK_BYTES))
                )
            yield {
                "file": self.name,
                "offset": offset,
                "length": record_end - offset,
                "readable": record is not None,
                "record_id": fields.get("warc-record-id"),
                "target_uri": fields.get("warc-target-uri"),
                "digest": digest.digest(),
            }
            offset = record_end

    def _read(self, offset: int, length: int) -> bytes:
        end = min(offset + length, self.size)
        if offset >= end:
            return b""
        if offset < self.block_start or end > self.block_start + len(self.block):
            self.block_start = offset
            self.block = self.stream.read_at(
                min(_BLOCK_BYTES, self.size - offset), offset
            )
        return self.block[offset - self.block_start : end - self.block_start]

    def _next_record(self, offset: int, end: int) -> int:
        """Return the start of the first valid record in `[offset, end)`, or `end` if there is none."""
        magic = b"\x1f\x8b\x08" if self.zipped else b"WARC/1."
        while offset < end:
            magic_index = self._read(offset, _MAX_HEADER_BYTES).find(magic)
            if magic_index >= 0 and self._record_at(offset + magic_index):
                return min(offset + magic_index, end)
            offset += (
                magic_index + 1 if magic_index >= 0 else _MAX_HEADER_BYTES - len(magic)
            )
        return end

    def _record_at(self, offset: int) -> tuple[int, dict[str, str]] | None:
        """Return the end offset and header fields of the record at `offset`, or None if invalid."""
        if self.zipped:
            member_end, head = self._inflate(offset)
        else:
            head = self._read(offset, _MAX_HEADER_BYTES)
        if not (header_match := _HEADER_PATTERN.match(head)):
            return None
        lines = (
            line.partition(":")
            for line in header_match[1].decode(errors="replace").split("\r\n")
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return None
        if self.zipped:
            return member_end, fields
        content_end = offset + header_match.end() + int(fields["content-length"])
        return (
            (content_end + 4, fields)
            if self._read(content_end, 4) == _BLANK_LINE
            else None
        )

    def _inflate(self, offset: int) -> tuple[int, bytes]:
        """Return a gzip member's end offset and its first decompressed bytes.

        The bytes are empty if the member is truncated or fails its checksum.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        head = b""
        try:
            while not decompressor.eof and (chunk := self._read(offset, 8192)):
                head += decompressor.decompress(chunk)[: _MAX_HEADER_BYTES - len(head)]
                offset += len(chunk)
        except zlib.error:
            return offset, b""
        return offset - len(decompressor.unused_data), head if decompressor.eof else b""
