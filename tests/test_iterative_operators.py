"""Test connected components, the sparse solver, PageRank and raking against reference solutions."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, connect
from tests.made_up import RICE_BALL, make_sale
from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import split_baskets
from tillroll.operators.linear import solve_sparse
from tillroll.operators.pagerank import personalised_pagerank
from tillroll.operators.raking import with_fitted_values
from tillroll.plans.baskets.associations import compute_affinity_scores
from tillroll.plans.baskets.jobs import target_affinity_scores
from tillroll.plans.models.jobs import like_for_like_baseline


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(200), 200)
    star = [(399, leaf) for leaf in range(300, 399)]
    edges = [
        *pairwise(chain),
        *star,
        (500, 501),
        (501, 502),
        (502, 500),
        (501, 500),
        (600, 600),
    ]
    components = {0: range(200), 300: range(300, 400), 500: range(500, 503)}
    expected = [
        (node, min_node) for min_node in components for node in components[min_node]
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_solve_sparse_matches_numpy_or_raises_on_non_convergence(spark):
    matrix = np.array([[4.0, -1, 0, 0], [-1, 5, 2, 0], [0, 2, 3, 0], [0, 0, 0, 2]])
    rhs = [1.0, -2.0, 0.0, 7.0]
    nonzeros = [
        (*index, float(entry)) for index, entry in np.ndenumerate(matrix) if entry
    ]
    equations_df = spark.createDataFrame(
        [(row, entry, rhs[row]) for row, column, entry in nonzeros if row == column],
        "row long, diagonal double, right_side double",
    )
    entries_df = spark.createDataFrame(nonzeros, "row long, column long, entry double")
    entries_df = entries_df.filter("row != column")
    expected = enumerate(np.linalg.solve(matrix, rhs).tolist())
    assert_rows_equal(solve_sparse(equations_df, entries_df), expected)
    with pytest.raises(RuntimeError, match="did not settle"):
        solve_sparse(equations_df, entries_df, max_passes=1)


def reference_pagerank(baskets, seeds):
    """Compute personalised PageRank scores by solving the dense linear system."""
    items = sorted(
        {item for basket in baskets if len(set(basket)) > 1 for item in basket}
    )
    item_index = {item: index for index, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for basket in baskets:
        for src, dst in permutations(set(basket), 2):
            weights[item_index[src], item_index[dst]] += 1
    restart = np.array([item in seeds for item in items], dtype=float)
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, 0.15 * restart / restart.sum())
    return [(item, item in seeds, float(score)) for item, score in zip(items, scores)]


def test_pagerank_with_large_baskets_isolated_pair_and_unreachable_component(spark):
    baskets = [
        "ab",
        "ab",
        "bcc",
        "cdefghh",
        "defghia",
        "jk",
        "uv",
        "vwxyz",
        "s",
        "tttttt",
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    split = split_baskets(
        spark.createDataFrame(rows, "id int, name string"), ["id"], "name", 3
    )
    seeds_df = spark.createDataFrame([(item,) for item in "aajs"], "name string")
    scores = personalised_pagerank(split, seeds_df).collect()
    assert_rows_equal(scores, reference_pagerank(baskets, set("ajs")))
    assert [row.score for row in scores if row.item in "uvwxyz"] == [0.0] * 6


def test_affinity_scores_match_reference_pagerank(spark, small_dir):
    purchases = connect(small_dir).execute(
        """SELECT location, sale_date, receipt_id, jan_code, category_name
        FROM receipt_lines WHERE quantity > 0 AND jan_code <> ''"""
    )
    baskets, seeds = defaultdict(set), set()
    for *receipt_key, code, category in purchases.fetchall():
        if None not in receipt_key:
            baskets[tuple(receipt_key)].add(code)
            seeds |= {code} if category in NUTRITION_CATEGORIES else set()
    scores_df = target_affinity_scores(spark, small_dir)
    assert_rows_equal(scores_df, reference_pagerank(baskets.values(), seeds))


def test_affinity_scores_are_empty_without_target_products(table):
    lines_df = table(
        "receipt_lines",
        [make_sale(jan_code=code, category_name=RICE_BALL) for code in "ab"],
    )
    assert compute_affinity_scores(lines_df).collect() == []


def assert_same_margins(rows):
    """Assert that (series, date, actual, fitted) rows have matching series and date totals."""
    for axis in (0, 1):
        totals = defaultdict(lambda: np.zeros(2))
        for row in rows:
            totals[row[axis]] += row[2:4]
        assert all(
            fitted == pytest.approx(actual, rel=1e-9)
            for actual, fitted in totals.values()
        )


def test_raking_recovers_multiplicative_model_with_minimal_series_overlap(spark):
    rng = random.Random(5)
    day_effects = [rng.randint(1, 30) for _ in range(40)]
    series_levels = [rng.randint(1, 500) for _ in range(9)]
    # Consecutive series overlap on one date, except the last, which is disconnected.
    spans = [range(2 * n, 2 * n + 3) for n in range(8)] + [range(35, 38)]
    cells = [
        (
            series,
            date(2024, 1, 1) + timedelta(days=day),
            series_levels[series] * day_effects[day],
        )
        for series, span in enumerate(spans)
        for day in span
    ]
    cells.append((0, date(9999, 12, 31), 7))
    df = spark.createDataFrame(cells, "series int, day date, value long")
    fitted_df = with_fitted_values(df, "series", "day", "value", max_passes=150)
    assert_rows_equal(fitted_df, [(*cell, float(cell[2])) for cell in cells])


def test_raking_converges_on_sparse_chain_with_heavy_tailed_values(spark):
    rng = random.Random(11)
    cells = [
        (
            series,
            date(2024, 1, 1) + timedelta(days=day),
            1 + int(rng.lognormvariate(2, 3)),
        )
        for series in range(10)
        for day in range(2 * series, 2 * series + 3)
    ]
    df = spark.createDataFrame(cells, "series int, day date, value long")
    # The series-date graph is acyclic, so only the observed values can match the marginal totals.
    for *_, actual, fitted in with_fitted_values(
        df, *df.columns, max_passes=100
    ).collect():
        assert fitted == pytest.approx(actual, rel=1e-7)


def test_expected_units_are_multiplicative_and_preserve_marginal_totals(
    spark, small_dir
):
    rows = like_for_like_baseline(spark, small_dir).collect()
    assert_same_margins(rows)
    assert all(
        row.performance == pytest.approx(row.units / row.expected_units) for row in rows
    )
    factors = sorted({str(value) for row in rows for value in row[:2]})
    design = np.array(
        [[name in map(str, row[:2]) for name in factors] for row in rows], float
    )
    log_units = np.log([row.expected_units for row in rows])
    assert design @ np.linalg.lstsq(design, log_units, rcond=None)[0] == pytest.approx(
        log_units, abs=1e-9
    )
