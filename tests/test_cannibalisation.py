"""Test price cut effect estimates on synthetic sales with a known cannibalisation rate."""

import random
import re
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import DRINK, RICE_BALL, SNACK, make_sale, write_tables
from tillroll.plans.models import jobs
from tillroll.plans.models.cannibalisation import (
    estimate_price_cut_effects,
    build_shelf_weeks,
    deduplicate_shelf_weeks,
)

TUESDAY = date(2024, 1, 2)
# Daily (date, is_cut) pairs for twelve weeks, three of which have a price cut.
DAYS = [
    (TUESDAY + timedelta(days=offset), offset // 7 % 4 == 1) for offset in range(84)
]


def sold(day, store, *products):
    fields = ("category_name", "jan_code", "unit_price", "quantity")
    return [
        make_sale(day, location=str(store), **dict(zip(fields, values)))
        for values in products
    ]


@pytest.fixture
def effects(table):
    def estimate_effects(lines):
        return sorted(
            estimate_price_cut_effects(
                build_shelf_weeks(table("receipt_lines", lines))
            ).collect()
        )

    return estimate_effects


@pytest.mark.parametrize("true_rate", [0.0, 0.4, 1.0])
def test_recovers_known_rate_without_control_stores(effects, true_rate):
    rng = random.Random(8)
    lines = []
    for day, is_cut in DAYS:
        traffic_factor = rng.choice([1, 2, 3])
        uplift = 500 * is_cut
        for *product, mean_units in [
            (DRINK, "cut", 100 - 20 * is_cut, 1000 + uplift),
            (DRINK, "rival", 100, 2000 - true_rate * uplift),
            (RICE_BALL, "rice", 100, 9000),
        ]:
            lines += sold(
                day,
                "only",
                (*product, int(traffic_factor * mean_units * rng.uniform(0.99, 1.01))),
            )
    (row,) = effects(lines)
    assert (row.jan_code, row.cut_weeks, row.mean_discount) == (
        "cut",
        3,
        pytest.approx(0.2),
    )
    assert row.extra_units == pytest.approx(row.baseline_units / 2, rel=0.05)
    assert row.cannibalisation_rate == pytest.approx(true_rate, abs=0.05)
    assert row.cannibalised_units == pytest.approx(
        row.extra_units * row.cannibalisation_rate
    )
    assert 0 < row.rate_error < 0.05


def test_fixed_price_differences_between_stores_are_not_cuts(effects):
    lines = []
    for day, is_busy in DAYS:
        lines += sold(
            day, "dear", (DRINK, "tonic", 100, 10), (RICE_BALL, "rice", 100, 50)
        )
        lines += sold(day, "cheap", (DRINK, "tonic", 85, 40 if is_busy else 1))
    assert effects(lines) == []


def test_separates_single_store_cut_from_category_demand_peaks(effects):
    lines = []
    for day, is_peak_week in DAYS:
        for store in range(10):
            is_cut = is_peak_week and store == 0
            demand_factor = 3 if is_peak_week else 2
            tonic = (
                DRINK,
                "tonic",
                70 if is_cut else 100 + store,
                demand_factor * (10 + 10 * is_cut),
            )
            substitute = (
                DRINK,
                "rival",
                100,
                demand_factor * (20 + store - 5 * is_cut),
            )
            lines += sold(day, store, tonic, substitute, (RICE_BALL, "rice", 100, 90))
    (row,) = effects(lines)
    assert (row.stores, row.cut_weeks, row.mean_discount) == (1, 3, pytest.approx(0.3))
    assert row.cannibalisation_rate == pytest.approx(0.5, abs=0.05)


def test_slow_sellers_do_not_bias_the_rate(spark):
    rng = np.random.default_rng(1)
    # 300 categories of 20 products over 26 weeks. Most products sell on fewer than half the days,
    # and half of each price cut's uplift is cannibalised from the rest of its category.
    discount = rng.choice([0.0] * 7 + [0.3], size=(300, 20, 26))
    baseline = 3 / np.arange(1, 21)[:, None]
    uplift = 3 * discount * baseline
    full_price_demand = (discount == 0) * baseline
    cannibalised = (
        uplift.sum(1, keepdims=True)
        / 2
        * full_price_demand
        / full_price_demand.sum(1, keepdims=True)
    )
    units = rng.poisson((baseline + uplift - cannibalised).clip(0).repeat(7, axis=2))
    category, product, day = np.repeat(units.nonzero(), units[units > 0], axis=1)
    lines = {
        "location": np.full(len(day), "only"),
        "category_name": category.astype(str),
        "jan_code": product.astype(str),
        "sale_date": np.datetime64(TUESDAY) + day,
        "unit_price": np.where(discount[category, product, day // 7], 70, 100),
        "quantity": np.ones_like(day),
    }
    effects_pdf = estimate_price_cut_effects(
        build_shelf_weeks(spark.createDataFrame(pa.table(lines)))
    ).toPandas()
    assert effects_pdf.cannibalisation_rate.mean() == pytest.approx(0.5, abs=0.05)


def test_noisy_category_shrinks_towards_pooled_rate(effects):
    rng = random.Random(10)
    lines = []
    for day, is_cut in DAYS:
        lines += sold(
            day,
            "only",
            (DRINK, "steady", 100 - 20 * is_cut, 1000 + 500 * is_cut),
            (DRINK, "rival", 100, 2000 - 200 * is_cut),
            (SNACK, "noisy", 100 - 20 * is_cut, 10 + is_cut),
            (SNACK, "rival", 100, rng.randint(1, 99)),
            (RICE_BALL, "rice", 100, 900_000),
        )
    steady, noisy = effects(lines)
    assert steady.cannibalisation_rate == pytest.approx(0.4, abs=0.01)
    assert noisy.cannibalisation_rate == pytest.approx(0.4, abs=0.05)
    assert steady.rate_error < 0.01 < 0.2 < noisy.rate_error


def test_shelf_entries_are_deduplicated_and_net_of_returns(table):
    base_entry = {
        "location": "a",
        "week_start": TUESDAY,
        "jan_code": "1",
        "category_name": DRINK,
    }
    entry_values = [
        (1, 100, 5),
        (1, 100, 5),
        (2, 80, 2),
        (3, 90, -1),
        (4, 0, 9),
        (5, 70, None),
    ]
    entries = [
        base_entry | dict(zip(("entry_id", "unit_price", "quantity"), row))
        for row in entry_values
    ]
    weeks_df = deduplicate_shelf_weeks(table("shelf_weeks", entries))
    assert_rows_equal(weeks_df.select("units", "price"), [(15, 100)])


def test_shared_shelf_data_yields_precise_rate_estimates(spark, data_dir):
    effects_pdf = jobs.shelf_cut_cannibalisation(spark, data_dir("sf0.1")).toPandas()
    assert (effects_pdf.extra_units > 0).mean() > 0.9
    assert effects_pdf.mean_discount.between(0.08, 0.35).mean() > 0.95
    assert effects_pdf.rate_error.median() < 0.05


def test_zero_sales_weeks_of_slow_sellers_are_not_sorted(
    spark, tmp_path, setting, written_plans
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = []
    for week, price in enumerate([100, 100, 70, 100]):
        day = TUESDAY + timedelta(weeks=week)
        lines += sold(
            day, "a", (DRINK, "tonic", price, 5), (DRINK, f"slow{week % 3}", 100, 1)
        )
    input_dir = write_tables(tmp_path, receipt_lines=lines)
    effects_df = jobs.price_cut_cannibalisation(spark, input_dir)
    assert_rows_equal(effects_df.select("jan_code", "cut_weeks"), [("tonic", 1)])
    assert not re.search(
        r"Sort \[.*jan_code.*week|Window .*jan_code", "".join(written_plans)
    )


def test_regular_price_is_yearly_median(effects):
    lines = []
    for week, price in enumerate([100, 110, 84, 120, 200, 200, 120], start=-4):
        lines += sold(TUESDAY + timedelta(weeks=week), "a", (DRINK, "tonic", price, 5))
    (row,) = effects(lines)
    assert (row.cut_weeks, row.mean_discount) == (2, pytest.approx((0.2 + 0.4) / 2))


def test_shelf_entries_are_shuffled_only_twice(spark, tmp_path, written_plans):
    base_entry = {
        "location": "a",
        "jan_code": "1",
        "category_name": DRINK,
        "quantity": 5,
    }
    entries = [
        base_entry
        | {
            "entry_id": week,
            "week_start": TUESDAY + timedelta(weeks=week),
            "unit_price": price,
        }
        for week, price in enumerate([100, 100, 70, 100])
    ]
    input_dir = write_tables(tmp_path, shelf_weeks=entries * 2)
    effects_df = jobs.shelf_cut_cannibalisation(spark, input_dir)
    assert_rows_equal(effects_df.select("cut_weeks", "units"), [(1, 5)])
    shuffles = re.findall(r"Exchange hashpartitioning.*", "".join(written_plans))
    assert sum("location" in keys and "jan_code" in keys for keys in shuffles) == 2
