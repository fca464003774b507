import itertools
import os
import random
from collections import Counter

import pytest

from sparekeep.llm.line_runs import remove_repeated_lines
from sparekeep.llm.line_suffixes import build_line_suffix_array
from tests.llm.corpora import (
    docs_frame,
    in_order,
    contiguous_ranges,
    with_conflicting_columns,
)


def make_line_sequences():
    """Generate line ID sequences over a small alphabet, with shared runs and a few unique lines."""
    rng = random.Random(5)
    sequences = [[0] * 13, [1, 2] * 6]
    for i in range(25):
        copied_ids = rng.choice(sequences)[rng.randrange(4) :][: rng.randrange(14)]
        random_ids = [
            rng.choice([0, 1, 2, 3, 100 + i]) for _ in range(rng.randint(1, 3))
        ]
        sequences.append(random_ids[:1] + copied_ids + random_ids[1:])
    return sequences


def shared(one, other):
    return len(os.path.commonprefix([one, other]))


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    docs = make_line_sequences()
    rows = [
        (doc_id, 0, pos, line)
        for doc_id, line_ids in enumerate(docs)
        for pos, line in enumerate(line_ids)
    ]
    lines_df = docs_frame(
        spark, rows, "doc_id long, variant long, place int, line long"
    )
    suffix_array = sorted(
        build_line_suffix_array(lines_df).collect(), key=lambda row: row.rank
    )

    line_counts = Counter(line for *_, line in rows)
    suffixes = [
        list(
            itertools.takewhile(
                lambda line: line_counts[line] > 1, docs[row.doc_id][row.place :]
            )
        )
        for row in suffix_array
    ]
    repeated_positions = [row[:3] for row in rows if line_counts[row[3]] > 1]
    assert sorted(row[:3] for row in suffix_array) == repeated_positions
    assert [row.rank for row in suffix_array] == list(range(1, len(suffix_array) + 1))
    assert suffixes == sorted(suffixes)
    assert [row.lcp for row in suffix_array] == [
        0,
        *map(shared, suffixes, suffixes[1:]),
    ]


def test_removed_lines_match_brute_force(spark, cluster_like):
    docs = [[f"line {line}" for line in line_ids] for line_ids in make_line_sequences()]
    min_lines = 3
    suffixes = {
        (doc_id, pos): lines[pos:]
        for doc_id, lines in enumerate(docs)
        for pos in range(len(lines))
    }
    expected = []
    for doc_id, lines in enumerate(docs):
        removed, longest_run = set(), 0
        for pos, start in itertools.product(range(len(lines)), suffixes):
            if (
                start != (doc_id, pos)
                and (lcp := shared(lines[pos:], suffixes[start])) >= min_lines
            ):
                longest_run = max(longest_run, lcp)
                removed.update(range(pos, pos + lcp) if start < (doc_id, pos) else [])
        text = "\n".join(line for pos, line in enumerate(lines) if pos not in removed)
        expected.append(
            (
                doc_id,
                text,
                len(lines),
                len(removed),
                contiguous_ranges(removed),
                longest_run,
            )
        )

    docs_df = docs_frame(spark, list(enumerate(map("\n".join, docs))))
    assert in_order(remove_repeated_lines(docs_df, min_lines).collect()) == expected


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"only {i}" for i in range(30_000))
    rows = [
        (None, "a\nb"),
        (1, None),
        (2, ""),
        (3, "a\nb\n\n\n"),
        (3, "a\nb\n\n\n"),
        (4, "x\n a\r\n\n\tb \nb"),
        (5, "b"),
        (6, long_text + "\na\nb"),
    ]
    result_df = remove_repeated_lines(with_conflicting_columns(docs_frame(spark, rows)))
    assert in_order(result_df.collect()) == [
        (None, "a\nb", 2, 0, [], 0),
        (1, None, 0, 0, [], 0),
        (2, "", 1, 0, [], 0),
        *[(3, "a\nb\n\n\n", 5, 0, [], 2)] * 2,
        (4, "x\n\nb", 5, 2, [(1, 2), (3, 4)], 2),
        (5, "b", 1, 0, [], 0),
        (6, long_text, 30_002, 2, [(30_000, 30_002)], 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "no\nrepeat")]])
def test_input_without_repeated_lines_is_unchanged(spark, rows):
    assert (
        remove_repeated_lines(docs_frame(spark, rows))
        .select("doc_id", "text")
        .collect()
        == rows
    )
