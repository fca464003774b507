"""Fixity audits of WARC replicas using Merkle trees.

The leaves are the records from `scan_warc`. Each parent node hashes its children in order: first
by file offset range, then by file, by file bucket, and finally for the whole replica. Nodes cover
fixed ranges rather than a fixed number of records, so corruption that merges or hides records
affects only its own branch.

Trees are small and can be built where the replica is stored. Audits read only the trees, never the
archives.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparekeep.errors import SourceError
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import materialize, store

_LEVEL_RANGE_BYTES = (256 << 10, 64 << 20)
_NUM_FILE_BUCKETS = 4096
_ROOT_LEVEL = len(_LEVEL_RANGE_BYTES) + 3

_ADDRESS_COLUMNS = ["file", "offset"]
_SIDES = ("expected", "found")


class MerkleTree:
    """A replica's Merkle tree, stored in `folder` as one table per level; records are level 0."""

    def __init__(self, spark: SparkSession, folder: str | Location) -> None:
        self._spark = spark
        self._folder = Location(spark, str(folder))

    @classmethod
    def build(cls, records: DataFrame, folder: str | Location) -> "MerkleTree":
        """Build a tree from `scan_warc` output in a new folder. The root is written last."""
        tree = cls(records.sparkSession, folder)
        if tree._folder.names():
            raise SourceError(f"The tree folder {folder} is not empty.")
        children_json = F.to_json(
            F.sort_array(F.collect_list(F.struct(*_ADDRESS_COLUMNS, "digest")))
        )
        digest = F.unhex(F.sha2(children_json, 256)).alias("digest")
        nodes = store(records, tree._folder / "level-0")
        for level in range(_ROOT_LEVEL):
            parents = (
                nodes.groupBy(_parent_address(level))
                .agg(digest)
                .select("parent.*", "digest")
            )
            nodes = store(parents, tree._folder / f"level-{level + 1}")
        return tree

    def level(self, level: int) -> DataFrame:
        return self._spark.read.parquet((self._folder / f"level-{level}").uri)

    def root(self) -> str | None:
        """Return the root hex digest, or None if the replica has no data. Ignores empty files."""
        root = self.level(_ROOT_LEVEL).first()
        return root.digest.hex() if root else None


def audit_replica(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Diff a replica against the trusted tree, traversing only branches whose digests differ.

    Returns one row per mismatched record, with its `file` and `offset`. `status` is `altered` if
    the record was replaced by different bytes, `missing` if nothing replaced it, and `unexpected`
    if it exists only in the replica. `length`, `record_id` and `target_uri` come from the trusted
    record, falling back to the unexpected one. `readable` indicates whether the replica's bytes
    parse as a record. Identical replicas produce no rows.

    Inserted or deleted bytes shift the rest of a file. Shifted records that are otherwise intact
    have status `moved`, with their replica offset in `moved_to`, so only the other rows need
    repair. Duplicate records within a file are paired in offset order.
    """
    if trusted.root() == replica.root():
        return _classify_differences(
            _mismatches(trusted.level(0).limit(0), replica.level(0).limit(0))
        )
    start_level = _ROOT_LEVEL - 1
    mismatches = materialize(
        _mismatches(trusted.level(start_level), replica.level(start_level))
    )
    for level in reversed(range(start_level)):
        parents = mismatches.select(F.struct(*_ADDRESS_COLUMNS).alias("parent"))
        children = [
            tree.level(level)
            .select("*", _parent_address(level))
            .join(parents, "parent", "semi")
            for tree in (trusted, replica)
        ]
        mismatches = materialize(_mismatches(*children))
    return _classify_differences(mismatches)


def _parent_address(level: int) -> Column:
    """Return the parent address of a node at `level`. Above the file level, `file` is empty."""
    file, offset = F.col("file"), F.col("offset")
    addresses = [
        *[(file, offset - offset % size) for size in _LEVEL_RANGE_BYTES],
        (file, F.lit(0)),
        (F.lit(""), F.pmod(F.xxhash64(file), _NUM_FILE_BUCKETS)),
        (F.lit(""), F.lit(0)),
    ]
    parent_file, parent_offset = addresses[level]
    return F.struct(
        parent_file.alias("file"), parent_offset.cast("long").alias("offset")
    ).alias("parent")


def _mismatches(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    expected, actual = (
        nodes.select(
            *_ADDRESS_COLUMNS,
            F.struct(*nodes.drop("parent", *_ADDRESS_COLUMNS).columns).alias(side),
        )
        for nodes, side in zip((trusted, replica), _SIDES)
    )
    joined = expected.join(actual, _ADDRESS_COLUMNS, "full")
    return joined.filter(~F.equal_null("expected.digest", "found.digest"))


def _pair_by_content(mismatches: DataFrame) -> DataFrame:
    """Full outer join the two sides on file and digest, keeping each record's `offset`."""
    content_keys = ["file", "digest"]
    occurrence = F.row_number().over(Window.partitionBy(content_keys).orderBy("offset"))
    expected, actual = (
        mismatches.filter(F.isnotnull(side))
        .withColumn("digest", F.col(side)["digest"])
        .withColumns(
            {"copy": occurrence, side: F.col(side).withField("offset", F.col("offset"))}
        )
        .select(*content_keys, "copy", side)
        for side in _SIDES
    )
    return expected.join(actual, [*content_keys, "copy"], "full")


def _classify_differences(mismatches: DataFrame) -> DataFrame:
    is_moved = F.isnotnull("expected") & F.isnotnull("found")
    record = F.coalesce("expected", "found")
    # Records with no content match on the other side are paired by offset instead.
    pairs = (
        _pair_by_content(mismatches)
        .groupBy("file", record["offset"].alias("offset"), is_moved.alias("moved"))
        .agg(*[F.first(side, ignorenulls=True).alias(side) for side in _SIDES])
    )
    status = (
        F.when(F.col("moved"), "moved")
        .when(F.isnull("found"), "missing")
        .when(F.isnull("expected"), "unexpected")
        .otherwise("altered")
    )
    return pairs.select(
        *_ADDRESS_COLUMNS,
        status.alias("status"),
        *[record[name].alias(name) for name in ("length", "record_id", "target_uri")],
        F.coalesce("found.readable", F.lit(False)).alias("readable"),
        F.when(F.col("moved"), F.col("found.offset")).alias("moved_to"),
    )
