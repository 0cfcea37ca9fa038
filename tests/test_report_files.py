"""End-to-end tests for the standard reports, from export files to text output."""

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import (
    RICE_BALL,
    TINY_EXPORT,
    make_export_rows,
    make_export_line,
    make_sale,
    write_tables,
)
from tillroll import daily_sales_by_location, layouts, write_report
from tillroll.plans.reports import from_files, full_run
from tillroll.plans.reports.jobs import all_reports_run


def read_report_lines(report_dir: Path) -> list[str]:
    """Return all lines of a report, reading its part files in name order."""
    part_files = sorted(report_dir.glob("part-*"))
    return [
        line for file in part_files for line in file.read_text("utf-8").splitlines()
    ]


def list_subfolders(parent_dir: Path) -> list[str]:
    return sorted(path.name for path in parent_dir.iterdir() if path.is_dir())


@pytest.fixture
def export(tmp_path):
    """Return a function that writes lines to a single input file and returns its directory."""

    def write_export(lines: list[str] = TINY_EXPORT) -> str:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / "export.csv").write_text("\n".join(lines), "utf-8")
        return str(tmp_path / "in")

    return write_export


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (from_files.write_category_units, ["onigiri\t5"]),
        (from_files.write_category_units_by_item, ["item-a\t2", "item-h\t3"]),
        (
            from_files.write_average_unit_price,
            ["オフィス街1\t350.00", "ロードサイド1\t100.00", "住宅街1\t100.13"],
        ),
        (
            from_files.write_daily_sales,
            [
                "2003/01/01 (水)\t1\tオフィス街1\t600",
                "2003/01/04 (土)\t\tオフィス街1\t150",
                "2003/01/08 (水)\t\tオフィス街1\t1000",
            ],
        ),
        (
            from_files.write_total_sales_by_location,
            ["オフィス街1\t2890", "ロードサイド1\t50400", "住宅街1\t801", "駅前1\t660"],
        ),
        (
            from_files.write_sales_share_by_location,
            [
                "オフィス街1\t1750\t2890\t0.6055363321799307",
                "ロードサイド1\t400\t50400\t0.007936507936507936",
                "住宅街1\t801\t801\t1.0",
                "駅前1\t0\t660\t0.0",
            ],
        ),
    ],
)
def test_reports_have_expected_layout_and_sort_order(
    spark, export, out, write, expected
):
    write(spark, export(), str(out))
    assert read_report_lines(out) == expected


def test_shares_keep_full_precision_and_sort_by_location_weekday_and_date(
    spark, export, out
):
    from_files.write_daily_weekday_share(spark, export(), str(out), as_coded=True)
    assert read_report_lines(out)[:4] == [
        "オフィス街1:20030101\t3:0.8064516129032258:0.5633802816901409",
        "オフィス街1:20030108\t3:0.6666666666666666:0.5633802816901409",
        "オフィス街1:20030104\t6:1.0:1.0",
        "ロードサイド1:20030211\t2:-2.2285025186892025E-5:0.007936507936507936",
    ]


def test_writes_nulls_as_empty_and_prices_without_scientific_notation(
    spark, export, out
):
    input_path = export(
        [
            make_export_line(location="a"),
            make_export_line(location="a", quantity=-1),
            make_export_line(location="b", unit_price=2_000_000_000),
            make_export_line(location="c", quantity=-1, category_name=RICE_BALL),
        ]
    )
    from_files.write_average_unit_price(spark, input_path, str(out))
    assert read_report_lines(out) == ["a\t", "b\t2000000000.00"]
    from_files.write_daily_weekday_share(spark, input_path, str(out))
    assert read_report_lines(out) == [
        "a:20240110\t3::",
        "b:20240110\t3:1.0:1.0",
        "c:20240110\t3:0.0:0.0",
    ]


def test_rerun_removes_stale_label_partitions(spark, export, out, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    from_files.write_daily_sales_by_location(spark, export(), str(out))
    assert list_subfolders(out) == ["label=Office1", "label=RoadSide1"]
    from_files.write_daily_sales_by_location(
        spark, export([make_export_line(location="駅前3")]), str(out)
    )
    assert list_subfolders(out) == ["label=Station3"]
    assert read_report_lines(out / "label=Station3") == [
        "2024/01/10 (水)\t\t駅前3\t100"
    ]


def test_part_files_in_every_label_partition_are_sorted_by_date(table, out):
    days = [date(2024, 1, 1) + timedelta(days=37 * n % 200) for n in range(200)]
    lines = table(
        "receipt_lines",
        [make_sale(day, location=location) for day in days for location in "ab"],
    )
    report_df = daily_sales_by_location(lines, {"a": "A", "b": "B"}).repartition(3)
    write_report(report_df, str(out), layouts.DAILY_SALES, partition_by="label")
    rows_per_file = [
        file.read_text("utf-8").splitlines() for file in out.glob("*/part-*")
    ]
    assert (len(rows_per_file), sum(map(len, rows_per_file))) == (6, 400)
    assert all(rows == sorted(rows) for rows in rows_per_file)


def test_failed_run_preserves_previous_report(spark, export, out):
    input_path = export([*TINY_EXPORT, "a made-up damaged line"])
    from_files.write_category_units(spark, input_path, str(out))
    with pytest.raises(Exception, match="malformed sale line"):
        from_files.write_category_units(
            spark, input_path, str(out), on_malformed="fail"
        )
    assert read_report_lines(out) == ["onigiri\t5"]


@pytest.mark.parametrize("output", ["in", "in/report", "."])
def test_rejects_overlapping_input_and_output_paths(spark, export, tmp_path, output):
    with pytest.raises(ValueError, match="overlap"):
        from_files.write_category_units(spark, export(), str(tmp_path / output))


def test_does_not_overwrite_directory_with_unrelated_files(spark, export, out):
    out.mkdir()
    (out / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        from_files.write_category_units(spark, export(), str(out))
    assert (out / "notes.txt").exists()


def test_category_units_accepts_custom_category_and_label(spark, export, out):
    from_files.write_category_units(
        spark, export(), str(out), category="弁当", label="bento"
    )
    assert read_report_lines(out) == ["bento\t2"]


TINY_CONTROL_TOTALS = [
    ("rice_ball_units", 1, 5.0),
    ("average_unit_price", 3, 550.13),
    ("total_sales", 4, 54751.0),
    ("daily_weekday_share", 6, 2 * 1600 / 2840 + 400 / 50400 + 2),
    ("Office1", 3, 1750.0),
    ("Office4", 0, 0.0),
    ("Station3", 0, 0.0),
    ("RoadSide1", 1, 400.0),
]


@contextmanager
def stopped_halfway():
    """Interrupt the enclosed full run midway through writing total sales and assert it raises."""

    def write_or_interrupt(report, path, **options):
        if path.endswith("total_sales"):
            write_report(report.limit(1), path, **options)
            raise InterruptedError
        write_report(report, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "write_report", write_or_interrupt)
        yield


@pytest.fixture
def stopped_run(spark, export, out):
    """Simulate an interrupted full run and return its input path."""
    input_path = export()
    with stopped_halfway():
        full_run.write_all_reports(spark, input_path, str(out))
    return input_path


@pytest.mark.parametrize("is_changed", [False, True])
def test_archive_run_resumes_unless_input_changed(spark, tmp_path, out, is_changed):
    def write_archive(lines):
        return write_tables(
            tmp_path / "tables", export_lines=make_export_rows("a", lines)
        )

    input_dir = write_archive(TINY_EXPORT[is_changed:])
    with stopped_halfway():
        all_reports_run(spark, input_dir, str(out))
    completed_files = [
        *out.glob("_input/day_totals/part-*"),
        *out.glob("rice_ball_units/part-*"),
    ]
    if is_changed:
        write_archive(TINY_EXPORT)
    assert_rows_equal(all_reports_run(spark, input_dir, str(out)), TINY_CONTROL_TOTALS)
    assert len(completed_files) >= 2 and all(
        file.exists() != is_changed for file in completed_files
    )


def test_resumed_run_skips_completed_steps(spark, stopped_run, out):
    completed_files = [
        *out.glob("_input/day_totals/part-*"),
        *out.glob("rice_ball_units/part-*"),
    ]
    assert not full_run.is_finished(spark, str(out))
    assert_rows_equal(
        full_run.write_all_reports(spark, stopped_run, str(out)), TINY_CONTROL_TOTALS
    )
    assert full_run.is_finished(spark, str(out))
    assert len(completed_files) >= 2 and all(file.exists() for file in completed_files)


def test_partial_output_is_discarded_when_input_changes(
    spark, stopped_run, export, out
):
    full_run.write_all_reports(
        spark, export([make_export_line(category_name=RICE_BALL)]), str(out)
    )
    assert read_report_lines(out / "rice_ball_units") == ["onigiri\t1"]
    assert read_report_lines(out / "average_unit_price") == []
    assert list_subfolders(out / "daily_sales") == []


def test_rerun_overwrites_all_reports(spark, export, out):
    input_path = export()
    full_run.write_all_reports(spark, input_path, str(out))
    previous_files = list(out.glob("**/part-*"))
    assert_rows_equal(
        full_run.write_all_reports(spark, input_path, str(out)), TINY_CONTROL_TOTALS
    )
    assert not any(file.exists() for file in previous_files)
