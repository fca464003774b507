"""Tests for the sales rollup with many orders. All sales data is synthetic."""

import re
from collections import defaultdict

from sparekeep import schemas
from sparekeep.analysis.dashboards import sales_rollup
from tests.support.frames import frame, parts_frame, collect_sorted, sales_frame


def test_order_partitions_scale_with_volume_and_orders_are_not_expanded_per_level(
    spark, capsys
):
    single_sale_df = sales_frame(spark, [(1, "2026-01-05", 1)]).drop(
        "sale_id", "order_ref"
    )
    num_partitions = spark.sparkContext.defaultParallelism + 3
    orders_df = spark.range(num_partitions * 750_000).selectExpr(
        "id AS sale_id", "string(id) AS order_ref"
    )
    sales_rollup(orders_df.crossJoin(single_sale_df), parts_frame(spark, [7])).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"Expand .*order_ref#", plan)
    assert re.search(rf"hashpartitioning\(order_ref#\d+, {num_partitions}\)", plan)


def test_counts_distinct_orders_at_each_level_regardless_of_order_size(
    spark, cluster_like
):
    labels_by_part = {1: ("a", "x"), 2: ("a", None), 3: (None, "x"), 4: ("b", "x")}
    parts_df = frame(
        spark,
        schemas.DIM_PART,
        [(part_id, "P", "P", *labels) for part_id, labels in labels_by_part.items()],
    )
    sales_rows = [
        (
            i % 5 + 1,
            f"2026-0{i % 3 + 1}-01",
            1,
            1,
            [None, "big", "big", f"O{i // 9}"][i % 4],
        )
        for i in range(2000)
    ]
    groups = defaultdict(list)
    for part_id, month, _, _, order_ref in sales_rows:
        group_keys = (month, *labels_by_part.get(part_id, (None, None)))
        for depth in range(4):
            groups[(depth, *group_keys[:depth], *[None] * (3 - depth))].append(
                (part_id, order_ref)
            )
    expected = {
        key: (
            len(rows),
            len(dict(rows)),
            len({order_ref for _, order_ref in rows if order_ref}),
        )
        for key, rows in groups.items()
    }
    rollup_rows = collect_sorted(sales_rollup(sales_frame(spark, sales_rows), parts_df))
    assert {row[:4]: row[4:7] for row in rollup_rows} == expected and len(
        rollup_rows
    ) == len(expected)
