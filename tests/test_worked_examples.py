"""Job tests on small synthetic inputs, with hand-computed expected results for edge cases."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import (
    BOM,
    DRINK,
    RICE_BALL,
    SNACK,
    make_export_rows,
    make_export_line,
    make_sale,
    write_tables,
)
from tillroll.catalog import all_jobs

STORE = make_sale()["location"]


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def timestamp_for_day(day_number: int) -> datetime:
    return datetime(2023, 12, 31) + timedelta(days=day_number)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, lines=(), **tables):
        return all_jobs()[name](
            spark, write_tables(tmp_path, receipt_lines=list(lines), **tables)
        )

    return run_job


def test_abc_class_changes_after_exactly_80_and_95_percent(run):
    sales = {
        "a": 70,
        "c": 10,
        "b": 10,
        "e": 5,
        "d": 5,
        "refunded": -9,
        "free": 0,
        "": 50,
    }
    assert_rows_equal(
        run(
            "abc_product_classes",
            (make_sale(jan_code=k, line_total=v) for k, v in sales.items()),
        ),
        [
            ("a", 70, 1, 0.7, "A"),
            ("b", 10, 2, 0.8, "A"),
            ("c", 10, 3, 0.9, "B"),
            ("d", 5, 4, 0.95, "B"),
            ("e", 5, 5, 1.0, "C"),
        ],
    )


def test_price_history_starts_new_period_on_revert_and_breaks_ties_by_higher_price(run):
    sales = [
        (1, 100, 2),
        (1, 90, 1),
        (4, 100, 1),
        (5, 100, 3),
        (5, 120, 3),
        (6, 0, 9),
        (9, 100, 1),
    ]
    lines = [
        make_sale(day(n), unit_price=price, quantity=units) for n, price, units in sales
    ]
    assert_rows_equal(
        run("build_price_history", lines).drop("location", "jan_code"),
        [(day(1), day(5), 100, 4), (day(5), day(9), 120, 6), (day(9), None, 100, 1)],
    )


def test_price_history_counts_duplicates_and_skips_incomplete_lines(run):
    required_columns = ["location", "jan_code", "sale_date", "unit_price", "quantity"]
    lines = [
        make_sale(day(2), unit_price=500) | {name: None} for name in required_columns
    ]
    lines += [make_sale(day(2), jan_code=""), make_sale(day(2), quantity=-1)]
    assert_rows_equal(run("build_price_history", lines), [])
    lines += [make_sale(day(1), line_id=1, unit_price=90)] * 2 + [
        make_sale(day(1)),
        make_sale(location=""),
    ]
    assert_rows_equal(
        run("build_price_history", lines).drop("jan_code"),
        [(STORE, day(1), None, 90, 3), ("", day(10), None, 100, 1)],
    )


def test_price_history_allows_total_units_across_periods_to_exceed_int64(run):
    lines = [make_sale(day(n), unit_price=n, quantity=2**63 - n) for n in (1, 2)]
    assert_rows_equal(
        run("build_price_history", lines).drop("location", "jan_code"),
        [(day(1), day(2), 1, 2**63 - 1), (day(2), None, 2, 2**63 - 2)],
    )


def test_product_master_selects_each_field_by_recency_then_frequency_then_sort_order(
    run,
):
    sales = [(1, "old", "m")] * 5 + [
        (2, "z", "y"),
        (2, "z", "x"),
        (2, "a", None),
        (3, "", ""),
    ]
    lines = [
        make_sale(day(n), item_name=name, maker=maker, category_name=None)
        for n, name, maker in sales
    ]
    master_df = run("build_product_master", lines).drop("jan_code")
    assert_rows_equal(master_df, [("z", "x", None, day(1), day(3), 3)])


def test_stockout_is_flagged_at_exactly_four_expected_days_excluding_closed_days(run):
    trading_days = [n for n in range(1, 18) if n != 9]
    sale_days = {
        "always": trading_days,
        "four": trading_days[:4] + trading_days[12:],
        "nearly": trading_days[:5] + trading_days[12:],
    }
    lines = [
        make_sale(day(n), jan_code=code)
        for code, days in sale_days.items()
        for n in days
    ]
    assert_rows_equal(
        run("suspected_stockouts", lines), [(STORE, "four", day(4), day(14), 8, 4.0)]
    )


def test_unusual_share_requires_eight_days_and_ignores_refund_days(run):
    def make_monday_sales(store, count, price):
        rice_ball_lines = [
            make_sale(day(7 * n + 1), location=store, category_name=RICE_BALL)
            for n in range(count)
        ]
        return [
            make_sale(day(1), location=store, unit_price=price),
            *rice_ball_lines[1:],
        ]

    # One share of 1 and 15 shares of 0 have a standard deviation of 0.25.
    lines = [
        *make_monday_sales("long", 16, 100),
        make_sale(day(-6), location="long", quantity=-1),
    ]
    result_df = run("unusual_share_days", lines + make_monday_sales("short", 7, 1))
    assert_rows_equal(result_df, [("long", day(1), 1, 1.0, 1 / 16, 3.75)])


def test_finds_missing_trading_days_before_between_and_after_store_sales(run):
    trading_days = {"always": range(-1, 7), "patchy": [1, 4, 4], None: [20]}
    lines = [
        make_sale(day(n), location=store)
        for store, days in trading_days.items()
        for n in days
    ]
    assert_rows_equal(
        run("find_missing_trading_days", lines),
        [
            ("patchy", day(-1), day(0), 2, "before_first"),
            ("patchy", day(2), day(3), 2, "between"),
            ("patchy", day(5), day(6), 2, "after_last"),
        ],
    )


def test_date_correction_restates_both_days_and_breaks_ties_by_higher_id(run):
    def make_correction(correction_id, line_id, line, is_void=False):
        metadata = {
            "correction_id": correction_id,
            "line_id": line_id,
            "corrected_at": timestamp_for_day(9),
        }
        return line | metadata | {"is_void": is_void}

    lines = [
        make_sale(day(n), line_id=n, received_at=timestamp_for_day(n))
        for n in (1, 3, 4)
    ]
    corrections = [
        make_correction(1, 1, {}, is_void=True),
        make_correction(2, 1, make_sale(day(2), line_total=70)),
        make_correction(3, 3, make_sale(day(3), maker="no figure changes")),
        make_correction(4, 4, make_sale(day(4), category_name=RICE_BALL)),
    ]
    assert_rows_equal(
        run("restate_daily_shares", lines, line_corrections=corrections).drop(
            "location"
        ),
        [
            (day(1), 100, 100, 0, 0, None),
            (day(2), 0, 0, 70, 70, 1.0),
            (day(4), 100, 100, 0, 100, 0.0),
        ],
    )


def test_duplicate_file_detection_compares_lines_as_multisets(run):
    export_rows = [
        *make_export_rows("c", ["x", "x", "y"], timestamp_for_day(1)),
        *make_export_rows("b", [f"{BOM}y", "x\r", "x"], timestamp_for_day(1)),
        *make_export_rows("a", ["x", "y", "x"], timestamp_for_day(2)),
        *make_export_rows("d", ["x", "y", "y"], timestamp_for_day(3)),
    ]
    assert_rows_equal(
        run("find_repeated_files", export_lines=export_rows),
        [
            ("a", 3, "b", True),
            ("b", 3, "b", False),
            ("c", 3, "b", True),
            ("d", 3, "d", False),
        ],
    )


def test_sales_trend_fills_date_gaps_and_resets_running_total_each_month(run):
    lines = [
        make_sale(day(0), unit_price=700),
        make_sale(day(2)),
        make_sale(day(7), category_name=RICE_BALL),
    ]
    assert_rows_equal(
        run("daily_sales_trend", lines).drop("location"),
        [
            (day(0), 700, 700.0, 700),
            (day(1), 0, 350.0, 0),
            (day(2), 100, 800 / 3, 100),
            *((day(n), 0, 800 / (n + 1), 100) for n in range(3, 7)),
            (day(7), 0, 100 / 7, 100),
        ],
    )


def test_monthly_growth_spans_year_boundary_but_not_missing_months(run):
    november = date(2023, 11, 1)
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    expected = [
        (DRINK, november, -10, None, None),
        (DRINK, december, 100, -10, None),
        (DRINK, january, 150, 100, 0.5),
        (SNACK, november, 100, None, None),
        (SNACK, january, 200, None, None),
    ]
    lines = [
        make_sale(month, category_name=name, line_total=n)
        for name, month, n, *_ in expected
    ]
    assert_rows_equal(run("monthly_category_growth", lines).drop("location"), expected)


def test_redelivered_day_reports_lines_and_sales_added_by_later_files(run):
    original_rows = make_export_rows(
        "z", [make_export_line(day(1)), make_export_line(day(2))], timestamp_for_day(3)
    )
    redelivered_rows = make_export_rows(
        "a", [make_export_line(day(1), line_total=30)] * 2, timestamp_for_day(4)
    )
    result_df = run(
        "find_redelivered_days", export_lines=original_rows + redelivered_rows
    )
    assert_rows_equal(result_df, [(STORE, day(1), 2, "z", 160, 2, 60)])


def test_legacy_squared_price_weighting_overstates_low_share_day(run):
    # True shares of 1/3 and 1 pool to 1/2. The legacy share of the first day is 10000 / 12000.
    rice_ball_line = make_export_line(
        day(1), category_name=RICE_BALL, unit_price=10, quantity=20
    )
    lines = make_export_rows(
        "a", [make_export_line(day(1)), rice_ball_line, make_export_line(day(8))]
    )
    assert_rows_equal(
        run("measure_legacy_share_error", export_lines=lines),
        [(STORE, 2, 1, 0.25, 0.5)],
    )


def test_legacy_weekday_share_applies_int32_overflow_to_lines_but_not_sums(run):
    rice_ball_line = make_export_line(category_name=RICE_BALL, unit_price=2**30)
    lines = make_export_rows(
        "a", [make_export_line(unit_price=2**30, quantity=3), *[rice_ball_line] * 5]
    )
    report_df = run("daily_weekday_share_as_coded_report", export_lines=lines)
    assert_rows_equal(report_df.select("weekday_share"), [(-0.25,)])


def test_markdowns_only_count_lines_charged_below_list_price(run):
    lines = [
        make_sale(quantity=2, line_total=160),
        make_sale(line_total=130),
        make_sale(),
    ]
    lines += [make_sale(quantity=-1, line_total=-200), make_sale(hour=25, line_total=1)]
    assert_rows_equal(
        run("markdowns_by_hour", lines), [(DRINK, 12, 3, 1, 400, 40, 0.1)]
    )


def test_stock_level_covers_demand_on_exactly_90_percent_of_days(run):
    lines = [
        make_sale(day(7 * n + 1), category_name=RICE_BALL, quantity=n)
        for n in range(1, 10)
    ]
    assert_rows_equal(
        run("rice_ball_stock_levels", [make_sale(day(1)), *lines]),
        [(STORE, 1, 10, 4.5, 8, 9)],
    )


def test_product_launch_is_tracked_over_complete_weeks(run):
    def make_product_sale(code, day_number, **overrides):
        return make_sale(
            day(day_number), **{"jan_code": code, "item_name": code} | overrides
        )

    lines = [
        make_product_sale("old", 1),
        make_product_sale("old", 35, quantity=6),
        make_product_sale("early", 28),
        make_product_sale("late", 55),
    ]
    lines += [make_product_sale("relaunch", 43, item_name="old", quantity=2)]
    lines += [
        make_product_sale("new", 29),
        make_product_sale("new", 35, category_name=SNACK),
        make_product_sale("new", 50),
    ]
    lines += [
        make_product_sale("new", 43),
        make_product_sale("new", 49, location="second"),
    ]
    assert_rows_equal(
        run("track_product_launches", lines),
        [
            ("new", DRINK, day(29), 1, 2, 1, 0, 0.25),
            ("new", DRINK, day(29), 2, 0, 0, 0, None),
            ("new", DRINK, day(29), 3, 2, 2, 1, 0.5),
        ],
    )
