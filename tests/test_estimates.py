"""Check that approximate results are within their stated error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.comparing import connect
from tillroll.plans.estimates import jobs

HAS_RECEIPT_KEY = (
    "location IS NOT NULL AND sale_date IS NOT NULL AND receipt_id IS NOT NULL"
)


@pytest.fixture(params=["shared", "awkward"])
def folder(request, data_dir, awkward_dir):
    return data_dir("sf0.1") if request.param == "shared" else awkward_dir


def receipts_by_store(input_dir):
    """Return each store's receipts as (location, sale_date, receipt_id, line_count, total)."""
    cursor = connect(input_dir).execute(
        f"""SELECT location, sale_date, receipt_id, count(*), coalesce(sum(line_total), 0)
        FROM receipt_lines WHERE {HAS_RECEIPT_KEY} GROUP BY ALL"""
    )
    return group_by_store(cursor.fetchall())


def group_by_store(rows):
    rows_by_store = defaultdict(list)
    for row in rows:
        rows_by_store[row[0]].append(tuple(row))
    return rows_by_store


def test_category_set_reach_is_within_error_bound(spark, folder):
    cursor = connect(folder).execute(
        f"""SELECT set_name, date_trunc('month', sale_date)::DATE,
            count(DISTINCT (location, sale_date, receipt_id))
        FROM receipt_lines JOIN category_sets USING (category_name)
        WHERE quantity > 0 AND {HAS_RECEIPT_KEY} GROUP BY ALL"""
    )
    exact_counts = {row[:2]: row[2] for row in cursor.fetchall()}
    estimates = {
        row[:2]: row[2]
        for row in jobs.approx_category_set_reach(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_receipt_value_quantiles_are_within_rank_error_bound(spark, folder):
    store_receipts = receipts_by_store(folder)
    rows = jobs.approx_receipt_value_quantiles(spark, folder).collect()
    assert {row.location: row.receipts for row in rows} == {
        k: len(v) for k, v in store_receipts.items()
    }
    for store, count, *estimates in rows:
        values = sorted(receipt[4] for receipt in store_receipts[store])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_best_seller_counts_are_within_error_bound(spark, folder):
    cursor = connect(folder).execute(
        """SELECT date_trunc('month', sale_date)::DATE AS sale_month, jan_code, count(*),
            sum(count(*)) OVER (PARTITION BY sale_month)
        FROM receipt_lines WHERE quantity > 0 AND sale_date IS NOT NULL AND jan_code <> ''
        GROUP BY sale_month, jan_code"""
    )
    best_sellers = {
        row[:2]: row for row in jobs.approx_best_sellers(spark, folder).collect()
    }
    for month, jan_code, line_count, month_lines in cursor.fetchall():
        row = best_sellers.pop((month, jan_code), None)
        if row is None:
            assert line_count < 0.005 * month_lines
        else:
            assert line_count >= 0.004 * month_lines and row.month_lines == month_lines
            assert abs(row.estimated_lines - line_count) <= 0.0005 * month_lines
    assert not best_sellers


def test_sampled_receipts_are_complete_and_representative(spark, folder, tmp_path):
    store_receipts = receipts_by_store(folder)
    samples = group_by_store(
        jobs.sample_receipts_by_location(spark, folder, str(tmp_path)).collect()
    )
    assert samples.keys() == store_receipts.keys()
    for store, sample in samples.items():
        assert len(sample) == math.ceil(len(store_receipts[store]) / 10)
        assert set(sample) <= set(store_receipts[store])
        for field in (1, 3, 4):
            sampled, population = (
                sorted(row[field] for row in rows)
                for rows in (sample, store_receipts[store])
            )
            cdf_differences = (
                bisect_right(sampled, value) / len(sampled)
                - bisect_right(population, value) / len(population)
                for value in population
            )
            assert max(map(abs, cdf_differences)) <= 2.5 / math.sqrt(len(sample))
    line_count = sum(row[3] for sample in samples.values() for row in sample)
    assert spark.read.parquet(str(tmp_path)).count() == line_count
