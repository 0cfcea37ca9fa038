"""Check deduplication to each line's first delivery against a Python reference implementation."""

import random
from collections import defaultdict

import pytest

from tests.comparing import assert_rows_equal, physical_plan
from tillroll.operators import first_deliveries, joins

SCHEMA = "line_id long, received_at int, detail string"


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["shuffled", "broadcast"])
def test_keeps_first_delivery_for_any_duplicate_count(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(9)
    # Cover ID blocks with only double deliveries, one triple delivery, both, and the int64 limits.
    delivery_counts = dict.fromkeys(range(-70, 330), 1) | {
        -1: 2,
        0: 2,
        63: 2,
        64: 3,
        130: 2,
        131: 3,
    }
    delivery_counts |= {200: 4, 260: 500, -(2**63): 2, 2**63 - 1: 3, 2**62: 1}
    rows = [
        (
            line_id,
            received_at,
            None if received_at % 7 == 0 else f"{line_id} at {received_at}",
        )
        for line_id, count in delivery_counts.items()
        for received_at in rng.choices(range(30), k=count)
    ]
    rng.shuffle(rows)
    rows_by_line_id = defaultdict(list)
    for row in rows:
        rows_by_line_id[row[0]].append(row)
    expected = [
        (*min(rows, key=lambda row: row[1]), len(rows))
        for rows in rows_by_line_id.values()
    ]
    deduplicated_df = first_deliveries(spark.createDataFrame(rows, SCHEMA))
    assert ("Broadcast" in physical_plan(deduplicated_df)) == bool(broadcast_bytes)
    assert deduplicated_df.dtypes[-1] == ("deliveries", "bigint")
    assert_rows_equal(deduplicated_df, expected)


def test_lines_without_duplicates_are_not_shuffled(spark):
    feed_df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], SCHEMA)
    single_delivery_df = first_deliveries(feed_df).filter("deliveries = 1")
    assert physical_plan(single_delivery_df).count("Exchange hashpartitioning") == 1
    assert "LeftAnti" in physical_plan(single_delivery_df).partition("LeftSemi")[2]
    assert_rows_equal(single_delivery_df, [(2, 1, "c", 1)])
