"""WARC fixity tests. All pages and archive corruption are synthetic."""

import gzip
import shutil
from datetime import datetime, timezone

import pytest

from sparekeep.errors import SourceError
from sparekeep.llm import fixity
from sparekeep.llm.fixity import MerkleTree, audit_replica
from sparekeep.llm.warc import scan_warc, write_warc
from tests.llm.corpora import (
    docs_frame,
    in_order,
    random_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)
PAGES = [
    (page_id, f"https://example.org/{page_id}", random_text(page_id, 900))
    for page_id in range(400)
] + [
    (None, None, None),
    (401, "https://example.org/line\r\nbreak", "é\r\n\r\nWARC/1.1\r\n"),
    *[(402, "https://example.org/twice", "")] * 2,
    (403, "https://example.org/long", random_text(403, 90_000)),
]


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "with space"
    write_warc(
        with_conflicting_columns(docs_frame(spark, PAGES, PAGE_SCHEMA)),
        folder,
        CRAWL_TIME,
    )
    return folder


@pytest.fixture(scope="module")
def trusted(spark, original):
    return build_merkle_tree(spark, original)


def build_merkle_tree(spark, folder, **options):
    return MerkleTree.build(scan_warc(spark, folder, **options), f"{folder}-tree")


def make_warc_record(body):
    return b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)


def test_pages_round_trip_via_record_offsets(original, trusted):
    files = {path.name: path.read_bytes() for path in original.iterdir()}
    actual = []
    for row in trusted.level(0).collect():
        record = gzip.decompress(files[row.file][row.offset : row.offset + row.length])
        actual.append((row.target_uri, record.partition(b"\r\n\r\n")[2][:-4].decode()))
    expected = [
        ((url or "about:blank").replace("\r\n", "%0D%0A"), html or "")
        for _, url, html in PAGES
    ]
    assert sorted(actual) == sorted(expected)


def test_identical_replicas_match_regardless_of_split_size(
    spark, original, trusted, tmp_path
):
    replica_tree = build_merkle_tree(
        spark, shutil.copytree(original, tmp_path / "copy"), split_bytes=30_001
    )
    assert replica_tree.root() == trusted.root()
    assert audit_replica(trusted, replica_tree).collect() == []


def test_detects_bit_flip_without_comparing_all_leaves(
    spark, original, trusted, tmp_path, monkeypatch
):
    replica_dir = shutil.copytree(original, tmp_path / "copy")
    target = trusted.level(0).filter("target_uri = 'https://example.org/7'").first()
    data = bytearray((replica_dir / target.file).read_bytes())
    data[target.offset + 100] ^= 1
    (replica_dir / target.file).write_bytes(data)
    comparison_counts = []
    real_mismatches = fixity._mismatches

    def spy_mismatches(expected_df, actual_df):
        comparison_counts.append(expected_df.count())
        return real_mismatches(expected_df, actual_df)

    monkeypatch.setattr(fixity, "_mismatches", spy_mismatches)
    (finding,) = audit_replica(trusted, build_merkle_tree(spark, replica_dir)).collect()
    record_fields = (target.length, target.record_id, target.target_uri)
    assert finding == (
        target.file,
        target.offset,
        "altered",
        *record_fields,
        False,
        None,
    )
    assert comparison_counts[-1] < len(PAGES) / 2


def test_detects_altered_truncated_missing_and_unexpected_uncompressed_files(
    spark, tmp_path
):
    first, second, third = (
        make_warc_record(body) for body in (b"one", b"two", b"WARC/1.0 in a body")
    )
    replicas = {
        "good": {
            "a.warc": first + second + third,
            "b.warc": first + second + third,
            "sub/lost.warc": first,
        },
        "bad": {
            "a.warc": first + make_warc_record(b"tw0") + third,
            "b.warc": first + second[:9],
            "c": b"?",
        },
    }
    for name, files in replicas.items():
        (tmp_path / name / "sub").mkdir(parents=True)
        for file, data in files.items():
            (tmp_path / name / file).write_bytes(data)
    findings_df = audit_replica(
        *[
            build_merkle_tree(spark, tmp_path / name, split_bytes=len(first))
            for name in replicas
        ]
    )
    assert in_order(
        findings_df.select("file", "offset", "status", "readable").collect()
    ) == [
        ("a.warc", len(first), "altered", True),
        ("b.warc", len(first), "altered", False),
        ("b.warc", len(first + second), "missing", False),
        ("c", 0, "unexpected", False),
        ("sub/lost.warc", 0, "missing", False),
    ]


def test_distinguishes_moved_records_from_corruption(spark, tmp_path):
    first, second, repeated = (
        make_warc_record(body) for body in (b"one", b"two", b"six")
    )
    size = len(first)
    intact_data = first + second + repeated + repeated
    corrupt_files = {
        "grown.warc": first + make_warc_record(b"two!") + repeated + repeated,
        "lost.warc": second + repeated + repeated,
        "noise.warc": first + second + b"???" + repeated + repeated,
    }
    for name, files in {
        "good": dict.fromkeys(corrupt_files, intact_data),
        "bad": corrupt_files,
    }.items():
        (tmp_path / name).mkdir()
        for file, data in files.items():
            (tmp_path / name / file).write_bytes(data)
    findings_df = audit_replica(
        build_merkle_tree(spark, tmp_path / "good"),
        build_merkle_tree(spark, tmp_path / "bad"),
    )
    assert in_order(
        findings_df.select("file", "offset", "status", "moved_to").collect()
    ) == [
        ("grown.warc", size, "altered", None),
        ("grown.warc", 2 * size, "moved", 2 * size + 1),
        ("grown.warc", 3 * size, "moved", 3 * size + 1),
        ("lost.warc", 0, "missing", None),
        ("lost.warc", size, "moved", 0),
        ("lost.warc", 3 * size, "moved", size),
        ("noise.warc", 2 * size, "moved", 2 * size + 3),
        ("noise.warc", 2 * size, "unexpected", None),
        ("noise.warc", 3 * size, "moved", 3 * size + 3),
    ]


def test_empty_replica_reports_all_records_missing(spark, original, trusted, tmp_path):
    empty_df = docs_frame(spark, [], PAGE_SCHEMA)
    assert write_warc(empty_df, tmp_path / "empty", CRAWL_TIME).isEmpty()
    empty_tree = build_merkle_tree(spark, tmp_path / "empty")
    assert empty_tree.root() is None
    assert audit_replica(trusted, empty_tree).groupBy("status").count().collect() == [
        ("missing", len(PAGES))
    ]
    with pytest.raises(SourceError, match="not empty"):
        write_warc(empty_df, original, CRAWL_TIME)
