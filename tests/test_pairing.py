"""Test deduplication of incoming sale lines against stored sales. All sales are synthetic."""

import random
from collections import Counter

from sparekeep.plans.merge import prefilter_by_bitmap, subtract_sales
from tests.support.frames import collect_sorted, sales_frame


def test_subtract_sales_removes_earliest_match_per_stored_row(spark, cluster_like):
    rng = random.Random(5)
    hot_sale = (1, "2026-01-05", 1, 1, None)

    def generate_sales(count):
        days = ["2025-03-01", "2026-01-05"]
        order_refs = [None, "", "A"]
        return [
            (
                rng.randint(1, 9),
                rng.choice(days),
                rng.randint(-1, 2),
                1,
                rng.choice(order_refs),
            )
            for _ in range(count)
        ]

    incoming = generate_sales(700) + [hot_sale] * 700
    stored = generate_sales(500) + [hot_sale] * 450
    rng.shuffle(incoming)
    remaining_matches, expected = Counter(stored), []
    for sale_id, line in enumerate(incoming, 1):
        remaining_matches[line] -= 1
        if remaining_matches[line] < 0:
            expected.append((sale_id,))
    unmatched_df = subtract_sales(
        sales_frame(spark, incoming), sales_frame(spark, stored), "sale_id"
    )
    assert collect_sorted(unmatched_df, "sale_id") == expected


def test_bitmap_prefilter_excludes_other_sales_on_late_arriving_date(spark):
    stored_df = sales_frame(
        spark, [(1, "2025-03-01", 1, 1, f"O{order}") for order in range(300)]
    )
    assert collect_sorted(
        prefilter_by_bitmap(stored_df, stored_df.filter("sale_id = 7")), "sale_id"
    ) == [(7,)]
