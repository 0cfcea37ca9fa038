"""Check the clean sales table against a row-by-row reference implementation in Python."""

import re
from collections import defaultdict
from datetime import date, datetime
from statistics import median_low

import pytest

from tests.comparing import assert_rows_equal, connect
from tests.made_up import BOM, DRINK, make_export_rows, make_export_line, write_tables
from tests.test_spelling_and_sets import plain
from tillroll.operators import joins
from tillroll.plans.loading.jobs import build_clean_sales_table
from tillroll.sql_statements import with_views


def expected_line_outcomes(input_dir):
    with connect(input_dir) as connection:
        lines = (
            connection.sql(with_views("FROM inspected_lines"))
            .to_arrow_table()
            .to_pylist()
        )
        category_sets = connection.sql("FROM category_sets").fetchall()
    delivery_times = defaultdict(list)
    files_by_text = defaultdict(set)
    prices_by_category = defaultdict(list)
    for line in lines:
        line["text"] = line["line_text"].lstrip(BOM).rstrip("\r")
        delivery_times[line["file_name"]].append(line["delivered_at"])
        files_by_text[line["text"]].add(line["file_name"])
        if not line["reason"]:
            prices_by_category[line["category_name"]].append(line["unit_price"])
    delivery_order = {
        file_name: (min(times), file_name)
        for file_name, times in delivery_times.items()
    }
    medians = {
        category: median_low(prices) for category, prices in prices_by_category.items()
    }
    known_categories = sorted(category for _, category in category_sets)
    for line in lines:
        if line["reason"]:
            yield dict(
                line, outcome="malformed", location=None, month=None, sums=(1, 0, 0)
            )
            continue
        category, price, total = (
            line["category_name"],
            line["unit_price"],
            line["line_total"],
        )
        outcome = "kept"
        if (
            min(files_by_text[line["text"]], key=delivery_order.get)
            != line["file_name"]
        ):
            outcome = "redelivered"
        elif (
            medians[category] > 0
            and not medians[category] <= 10 * price <= 100 * medians[category]
        ):
            outcome = "suspect_price"
        if category not in known_categories:
            category = next(
                (
                    known
                    for known in known_categories
                    if plain(known) == plain(category)
                ),
                category,
            )
        yield line | {
            "outcome": outcome,
            "location": plain(line["location"].replace(BOM, "")),
            "category_name": category,
            "month": line["sale_date"].replace(day=1),
            "sums": (1, total, total * (("nutrition", category) in category_sets)),
        }


def test_every_line_is_loaded_or_quarantined_and_rerun_overwrites_both_tables(
    spark, small_dir, awkward_dir, tmp_path
):
    if small_dir != awkward_dir:
        build_clean_sales_table(spark, awkward_dir, str(tmp_path))
    summary_df = build_clean_sales_table(spark, small_dir, str(tmp_path))
    lines = list(expected_line_outcomes(small_dir))
    groups = defaultdict(list)
    for line in lines:
        groups[line["outcome"], line["location"], line["month"]].append(line["sums"])
    assert len({outcome for outcome, *_ in groups}) == 4
    assert_rows_equal(
        summary_df, [(*key, *map(sum, zip(*sums))) for key, sums in groups.items()]
    )
    for table_name, is_kept, columns in [
        (
            "sale_lines",
            True,
            ["file_name", "line_no", "location", "category_name", "quantity"],
        ),
        ("quarantine", False, ["file_name", "line_no", "line_text", "outcome"]),
    ]:
        expected = (line for line in lines if (line["outcome"] == "kept") == is_kept)
        actual_df = spark.read.parquet(str(tmp_path / table_name)).select(columns)
        assert_rows_equal(
            actual_df, [[line[column] for column in columns] for line in expected]
        )


def test_aggregates_parsed_lines_in_one_pass(
    spark, awkward_dir, written_plans, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    build_clean_sales_table(spark, awkward_dir)
    plans = "".join(written_plans)
    parsed_dir = re.search(r"FileScan parquet \[[^]]*item_name.*/(step-\w+)", plans)[1]
    # One scan each for the aggregates, the duplicate texts, the sales table and the quarantine.
    assert plans.count(parsed_dir) == 4


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**9], ids=["shuffled", "broadcast"])
def test_handles_nulls_duplicates_and_fully_quarantined_store(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    valid_line = make_export_line(location="駅前３", category_name=f"{DRINK} ")
    # The median is 100 over all lines, but would be 2 over distinct prices.
    outlier_lines = [
        make_export_line(location="", category_name=f"{DRINK} ", unit_price=n)
        for n in (1, 2)
    ]
    # Deliberately malformed lines with synthetic defects.
    malformed_lines = [None, "", make_export_line(weekday=8)]
    exports = [
        *make_export_rows("undated", [valid_line], None) * 2,
        *make_export_rows("dated", [valid_line, *outlier_lines, *malformed_lines]),
        *make_export_rows(None, outlier_lines * 9, datetime(2023, 1, 1)),
    ]
    category_sets = [{"set_name": "nutrition", "category_name": DRINK}] * 2
    input_dir = write_tables(
        tmp_path, export_lines=exports, category_sets=category_sets
    )
    assert_rows_equal(
        build_clean_sales_table(spark, input_dir, str(tmp_path / "out")),
        [
            ("kept", "駅前3", date(2024, 1, 1), 2, 200, 200),
            ("redelivered", "駅前3", date(2024, 1, 1), 1, 100, 100),
            ("suspect_price", "", date(2024, 1, 1), 2, 200, 200),
            ("malformed", None, None, 3, 0, 0),
        ],
    )
    valid_df = spark.read.parquet(str(tmp_path / "out/sale_lines"))
    assert_rows_equal(
        valid_df.select("file_name", "category_name"), [("undated", DRINK)] * 2
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows_equal(
        quarantine_df.select("line_no", "line_text"),
        enumerate([valid_line, *outlier_lines, *malformed_lines], 1),
    )


def test_empty_input_produces_empty_tables(spark, empty_dir, tmp_path):
    assert_rows_equal(build_clean_sales_table(spark, empty_dir, str(tmp_path)), [])
    for table_name in ("sale_lines", "quarantine"):
        assert_rows_equal(spark.read.parquet(str(tmp_path / table_name)), [])
