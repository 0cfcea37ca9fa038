"""Tests for the standard reports as DataFrame transformations of sale lines."""

from datetime import date

import pytest
from pyspark.sql import functions as F

import tillroll
from tests.comparing import assert_rows_equal, physical_plan
from tests.made_up import RICE_BALL, TINY_EXPORT, make_sale

REPORTS = [
    tillroll.category_units,
    tillroll.category_units_by_item,
    tillroll.average_unit_price,
    tillroll.daily_sales,
    tillroll.daily_sales_by_location,
    tillroll.total_sales_by_location,
    tillroll.sales_share_by_location,
    tillroll.daily_weekday_share,
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tiny") / "export.csv"
    path.write_text("\n".join(TINY_EXPORT), "utf-8")
    return tillroll.read_pos(spark, str(path), "drop")


def test_category_units_sums_quantities(tiny):
    assert_rows_equal(tillroll.category_units(tiny), [(RICE_BALL, 5)])
    assert_rows_equal(tillroll.category_units(tiny, "弁当"), [("弁当", 2)])
    assert_rows_equal(tillroll.category_units(tiny, "unsold"), [])
    assert_rows_equal(
        tillroll.category_units_by_item(tiny), [("item-a", 2), ("item-h", 3)]
    )


def test_average_unit_price_is_weighted_by_quantity(tiny):
    expected = [("オフィス街1", 350.0), ("ロードサイド1", 100.0), ("住宅街1", 100.13)]
    assert_rows_equal(tillroll.average_unit_price(tiny), expected)


def test_sales_totals_use_line_total_column(tiny):
    expected = [
        ("オフィス街1", 1750, 2890, 1750 / 2890),
        ("ロードサイド1", 400, 50400, 400 / 50400),
        ("住宅街1", 801, 801, 1.0),
        ("駅前1", 0, 660, 0.0),
    ]
    assert_rows_equal(tillroll.sales_share_by_location(tiny), expected)
    assert_rows_equal(
        tillroll.total_sales_by_location(tiny), [(row[0], row[2]) for row in expected]
    )


def test_daily_sales_for_single_and_labelled_locations(tiny):
    office_rows = [
        ("オフィス街1", date(2003, 1, 1), 3, "水", "1", 600),
        ("オフィス街1", date(2003, 1, 4), 6, "土", "", 150),
        ("オフィス街1", date(2003, 1, 8), 3, "水", "", 1000),
    ]
    roadside_row = ("ロードサイド1", date(2003, 2, 11), 2, "火", "1", 400)
    assert_rows_equal(tillroll.daily_sales(tiny), office_rows)
    assert_rows_equal(tillroll.daily_sales(tiny, "ロードサイド1"), [roadside_row])
    assert_rows_equal(
        tillroll.daily_sales_by_location(tiny),
        [*(("Office1", *row) for row in office_rows), ("RoadSide1", *roadside_row)],
    )
    assert_rows_equal(tillroll.daily_sales_by_location(tiny, {}), [])


@pytest.mark.parametrize(
    ("as_coded", "daily_shares"),
    [
        (False, [600 / 840, 0.5, 1.0, 400 / 50400, 1.0, 0.0]),
        (True, [120_000 / 148_800, 2 / 3, 1.0, 40_000 / -1_794_927_296, 1.0, 0.0]),
    ],
)
def test_returns_daily_and_pooled_weekday_shares(tiny, as_coded, daily_shares):
    keys = [
        ("オフィス街1", date(2003, 1, 1), 3),
        ("オフィス街1", date(2003, 1, 8), 3),
        ("オフィス街1", date(2003, 1, 4), 6),
        ("ロードサイド1", date(2003, 2, 11), 2),
        ("住宅街1", date(2003, 1, 5), 7),
        ("駅前1", date(2003, 1, 1), 3),
    ]
    weekday_shares = [1600 / 2840, 1600 / 2840, 1.0, 400 / 50400, 1.0, 0.0]
    expected = [
        (*key, *shares) for key, *shares in zip(keys, daily_shares, weekday_shares)
    ]
    assert_rows_equal(
        tillroll.daily_weekday_share(tiny.repartition(5), as_coded=as_coded), expected
    )


def test_ratios_are_null_when_return_offsets_sale(table):
    lines = table(
        "receipt_lines", [make_sale(), make_sale(quantity=-1, line_total=-100)]
    )
    assert tillroll.average_unit_price(lines).first().avg_unit_price is None
    assert tillroll.sales_share_by_location(lines).first()[1:] == (0, 0, None)
    assert tillroll.daily_weekday_share(lines).first()[3:] == (None, None)


def test_sums_do_not_overflow_int32(table):
    lines = table("receipt_lines", [make_sale(unit_price=2_000_000_000)] * 2)
    assert tillroll.daily_sales(lines).first().sales == 4_000_000_000


def test_ratios_stay_exact_when_sums_exceed_int64(table):
    max_values = {"unit_price": 2**31 - 1, "quantity": 2**31 - 1}
    lines = table(
        "receipt_lines",
        [make_sale(**max_values)] * 3
        + [make_sale(**max_values, category_name=RICE_BALL)],
    )
    weight = (2**31 - 1) ** 3
    target, total = ((count * weight + 2**31) % 2**32 - 2**31 for count in (3, 4))
    assert tillroll.average_unit_price(lines).first().avg_unit_price == 2**31 - 1
    assert tillroll.daily_weekday_share(lines).first()[3:] == (0.75, 0.75)
    assert tillroll.daily_weekday_share(lines, as_coded=True).first()[3:] == (
        target / total,
        0.75,
    )


def test_conflicting_holiday_flags_produce_separate_rows(table):
    lines = table(
        "receipt_lines", [make_sale(holiday_flag=""), make_sale(holiday_flag="1")]
    )
    daily_df = tillroll.daily_sales(lines)
    assert_rows_equal(daily_df.select("holiday_flag", "sales"), [("", 100), ("1", 100)])


@pytest.mark.parametrize("report", REPORTS)
def test_empty_input_returns_no_rows_and_preserves_schema(tiny, report):
    empty_df = report(tiny.filter(F.lit(False)))
    assert (empty_df.collect(), empty_df.dtypes) == ([], report(tiny).dtypes)


@pytest.mark.parametrize("report", REPORTS)
def test_plan_scans_and_splits_once_without_python_udfs(tiny, report):
    plan = physical_plan(report(tiny))
    assert (plan.count("FileScan"), plan.count("split(")) == (1, 1)
    assert "Python" not in plan
    assert plan.rindex("Exchange") < plan.index("partial_sum")


def test_category_filter_runs_before_field_split(tiny):
    plan = physical_plan(tillroll.category_units(tiny))
    assert plan.index("split(") < plan.index(RICE_BALL)


def test_window_runs_after_daily_aggregation(tiny):
    plan = physical_plan(tillroll.daily_weekday_share(tiny))
    assert plan.index("Window") < plan.index("HashAggregate")


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    lines = tillroll.read_table(spark, awkward_dir, "receipt_lines")
    plan = physical_plan(tillroll.category_units(lines))
    assert f"EqualTo(category_name,{RICE_BALL})" in plan
    assert "ReadSchema: struct<quantity:bigint,category_name:string>" in plan
