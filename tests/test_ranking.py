"""Test exact quantiles, sampling, running totals and as-of joins against pure Python results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, physical_plan
from tillroll.operators.asof import with_latest_event
from tillroll.operators.ranking import exact_quantiles, exact_sample, with_running_total


def test_weighted_quantiles_across_many_buckets(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["cold", None]
    rows = [
        (
            rng.choice(groups),
            rng.randint(-5, 5) * rng.choice([1, 2**16, 2**40]),
            rng.randint(1, 4),
        )
        for _ in range(400)
    ] + [("single", 7, 1), ("hot", None, 99)]
    fractions = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for name in {row[0] for row in rows}:
        values = sorted(
            v for g, v, w in rows if g == name and v is not None for _ in range(w)
        )
        quantiles = [
            values[ceil(fraction * len(values)) - 1] for fraction in fractions.values()
        ]
        expected.append((name, len(values), *quantiles))
    df = spark.createDataFrame(rows, "name string, value long, times int")
    assert_rows_equal(
        exact_quantiles(df, ["name"], "value", fractions, "times"), expected
    )


def test_sample_has_exact_size_and_is_independent_of_row_order(spark):
    sizes = {"hot": 3001, "even": 20, "tiny": 1}
    rows = [
        (name, unit, copy)
        for name in sizes
        for unit in range(sizes[name])
        for copy in (1, 2)
    ]

    def collect_sample(rows, seed):
        df = spark.createDataFrame(rows, "name string, unit int, copy int")
        return sorted(
            exact_sample(df, ["name"], ["unit"], Fraction(1, 10), seed).collect()
        )

    sample = collect_sample(rows, seed=1)
    rows_per_unit = Counter(row[:2] for row in sample)
    assert Counter(name for name, _ in rows_per_unit) == {
        "hot": 301,
        "even": 2,
        "tiny": 1,
    }
    assert set(rows_per_unit.values()) == {2}
    assert collect_sample(rows[::-1], seed=1) == sample
    assert collect_sample(rows, seed=2) != sample


def test_running_totals_span_partitions_even_when_most_values_tie(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [(key, rng.choice([5, 5, rng.randint(1, 2**33)])) for key in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(value for _, value in sorted_rows))
    df = spark.createDataFrame(rows, "key int, value long")
    result = with_running_total(df, [F.desc("value"), "key"], "value")
    assert "SinglePartition" not in physical_plan(result)
    assert_rows_equal(
        result,
        [(*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(sorted_rows)],
    )


def test_asof_join_matches_latest_event_within_tolerance(spark):
    rng = random.Random(3)

    def make_rows(count):
        keys = ["hot", "hot", "cold", None]
        times = [None, *range(-150, 150)]
        return [(n, rng.choice(keys), rng.choice(times)) for n in range(count)]

    rows = make_rows(400)
    events = make_rows(120)
    tolerance = 7
    expected = []
    for row_id, key, time in rows:
        candidates = [
            (event_time, event_id)
            for event_id, event_key, event_time in events
            if None not in (key, time, event_time)
            and key == event_key
            and 0 <= time - event_time <= tolerance
        ]
        event_time, event_id = max(candidates, default=(None, None))
        expected.append((row_id, key, time, event_id, event_time))
    schema = "id long, key string, time long"
    dfs = (spark.createDataFrame(data, schema) for data in (rows, events))
    assert_rows_equal(
        with_latest_event(*dfs, ["key"], "time", "id", tolerance), expected
    )
