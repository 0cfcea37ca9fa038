"""Tests for table loads: idempotency, recovery from interruptions and out-of-order data."""

import os
import re
from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    make_edge_case_tables,
    make_export_rows,
    make_export_line,
    make_sale,
    write_parquet_file,
)
from tillroll.operators import joins
from tillroll.plans.loading import exports, jobs
from tillroll.plans.loading.corrections import LineTable
from tillroll.plans.loading.daily_sales import DailySalesTable
from tillroll.plans.loading.monthly import MonthlyTable
from tillroll.plans.reports.jobs import daily_weekday_share_report
from tillroll.plans.reports.standing import daily_weekday_share
from tillroll.sinks import versioned
from tillroll.sources import read_table
from tillroll.sql_statements import sql_for
from tillroll.storage import files

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
# "damaged" is a placeholder for a malformed line.
FIRST_FILE = make_export_rows(
    "first", [make_export_line(JANUARY), make_export_line(JANUARY), "damaged"]
)
LATE_FILE = make_export_rows(
    "late", [make_export_line(JANUARY), make_export_line(FEBRUARY)]
)
USELESS_FILE = make_export_rows("useless", ["damaged"])


def test_every_line_is_either_loaded_or_quarantined(spark, table, tmp_path):
    paths = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    exports.load_with_quarantine(
        table("export_lines", USELESS_FILE + LATE_FILE), *paths
    )
    quarantine_df = exports.load_with_quarantine(
        table("export_lines", FIRST_FILE), *paths
    )
    assert_rows_equal(quarantine_df, [("first", 3, "damaged", 1, "wrong_field_count")])
    loaded_df = spark.read.parquet(paths[0])
    assert_rows_equal(
        loaded_df.select("file_name", "line_no"), [("first", 1), ("first", 2)]
    )


def test_skips_entire_file_with_malformed_line(spark, table, tmp_path):
    exports.load_valid_files(
        table("export_lines", FIRST_FILE + LATE_FILE), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("file_name"), [("late",), ("late",)]
    )


def test_late_file_is_appended_to_earlier_month_exactly_once(spark, table, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path))
    monthly_table.load(table("export_lines", FIRST_FILE + USELESS_FILE))
    for _ in range(2):
        monthly_table.load(table("export_lines", FIRST_FILE + USELESS_FILE + LATE_FILE))
    assert_rows_equal(
        monthly_table.read().groupBy("sale_month", "load_no").count(),
        [(JANUARY, 1, 2), (JANUARY, 2, 1), (FEBRUARY, 2, 1)],
    )
    load_numbers = {"first": 1, "useless": 1, "late": 2}
    delivered_at = FIRST_FILE[0]["delivered_at"]
    assert_rows_equal(
        monthly_table.loaded_files(),
        [(name, delivered_at, load_numbers[name]) for name in load_numbers],
    )
    assert not list(tmp_path.glob("**/load_no=3"))
    assert len(list(tmp_path.glob("sale_month=*"))) == 2


def test_weekday_share_report_runs_on_monthly_table(spark, awkward_dir, tmp_path):
    jobs.load_monthly_table(spark, awkward_dir, str(tmp_path))
    report_df = daily_weekday_share(MonthlyTable(spark, str(tmp_path)).read())
    assert_matches_sql(report_df, sql_for(daily_weekday_share_report), awkward_dir)


@contextmanager
def stopped_before(record):
    """Inject and expect an InterruptedError just before publishing to a path containing `record`."""
    original_publish = files.publish_record

    def publish_or_raise(spark, path, *args):
        if record in path:
            raise InterruptedError
        original_publish(spark, path, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_record", publish_or_raise)
        yield


@pytest.mark.parametrize("mark", ["planned", "done"])
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, table, tmp_path, mark
):
    monthly_table = MonthlyTable(spark, str(tmp_path))
    with stopped_before(f"/{mark}/"):
        monthly_table.load(table("export_lines", FIRST_FILE))
    assert monthly_table.read().count() == 0
    if mark == "done":
        with pytest.raises(ValueError, match="needs first again"):
            monthly_table.load(table("export_lines", LATE_FILE))
    monthly_table.load(table("export_lines", FIRST_FILE + LATE_FILE))
    for lines_df in (monthly_table.read(), spark.read.parquet(str(tmp_path))):
        assert_rows_equal(
            lines_df.groupBy("file_name").count(), [("first", 2), ("late", 2)]
        )


@pytest.fixture(params=[0, 10**9], ids=["shuffled", "broadcast"])
def any_join(request, monkeypatch):
    """Run the test with both shuffle and broadcast joins between changed and stored lines."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", request.param)


@pytest.mark.usefixtures("any_join")
def test_merging_lines_and_corrections_is_order_independent_and_idempotent(
    spark, table, tmp_path, awkward_dir
):
    tables = make_edge_case_tables()
    lines = tables["receipt_lines"]
    corrections = tables["line_corrections"]
    line_table = LineTable(spark, str(tmp_path))
    line_table.correct(table("line_corrections", corrections[160:]))
    line_table.receive(table("receipt_lines", lines[::2]))
    line_table.correct(table("line_corrections", corrections[:160]))
    line_table.receive(table("receipt_lines", lines[1::2]))
    version = line_table.stored.version
    line_table.correct(table("line_corrections", corrections))
    line_table.receive(table("receipt_lines", lines))
    assert line_table.stored.version == version
    assert_matches_sql(
        line_table.read(), sql_for(jobs.merge_line_corrections), awkward_dir
    )


@pytest.mark.usefixtures("any_join")
def test_date_correction_moves_line_and_rewrites_only_affected_partitions(
    spark, table, tmp_path
):
    march = date(2024, 3, 1)
    timestamp = datetime(2024, 4, 1)
    line_table = LineTable(spark, str(tmp_path))
    lines = [
        make_sale(day, line_id=day.month, received_at=timestamp)
        for day in (JANUARY, FEBRUARY)
    ]
    line_table.receive(table("receipt_lines", lines))
    february_files = line_table.stored.read([str(FEBRUARY)]).inputFiles()
    correction = make_sale(
        march, line_id=1, correction_id=1, corrected_at=timestamp, is_void=False
    )
    line_table.correct(table("line_corrections", [correction]))
    assert_rows_equal(
        line_table.read().select("line_id", "sale_date", "is_corrected"),
        [(1, march, True), (2, FEBRUARY, False)],
    )
    assert line_table.stored.read([str(FEBRUARY)]).inputFiles() == february_files
    assert line_table.stored.partitions == [str(FEBRUARY), str(march)]


def test_uncorrected_lines_are_scanned_only_during_rewrite(
    spark, table, tmp_path, written_plans, setting
):
    setting("spark.sql.maxMetadataStringLength", 2000)
    line_table = LineTable(spark, str(tmp_path))
    timestamp = datetime(2024, 4, 1)
    line_table.receive(
        table(
            "receipt_lines",
            [make_sale(line_id=n, received_at=timestamp) for n in (1, 2)],
        )
    )
    for i in (5, 6):
        correction = make_sale(
            line_id=1, quantity=i, correction_id=i, corrected_at=timestamp
        )
        line_table.correct(table("line_corrections", [correction | {"is_void": False}]))
    lookup_plans = "".join(plan for plan in written_plans if "LeftAnti" not in plan)
    pushed_filters = re.findall(
        r"FileScan .*/data/write-.*PushedFilters: (.*), ReadSchema", lookup_plans
    )
    assert len(pushed_filters) == 1
    assert (
        "IsNotNull(correction_id)" in pushed_filters[0]
        and "corrected_at" not in pushed_filters[0]
    )
    assert_rows_equal(line_table.read().select("line_id", "quantity"), [(1, 6), (2, 1)])


@pytest.mark.usefixtures("any_join")
@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        ([], [(None, 1, False), (1, 5, True)]),
        (["corrected_at"], [(None, 1, False), (1, 5, True)]),
        (["correction_id"], [(None, 1, False), (1, 5, False)]),
        (["correction_id", "is_void"], [(None, 1, False), (1, 5, False)]),
        (["corrected_at", "correction_id"], [(None, 1, False), (1, 1, False)]),
        (
            ["line_id"],
            [(None, 1, False), (1, 1, False), (None, 5, True), (None, 4, True)],
        ),
    ],
)
def test_corrections_handle_null_fields_duplicates_and_empty_batches(
    spark, table, tmp_path, missing, expected
):
    line_table = LineTable(spark, str(tmp_path))
    lines = [
        make_sale(JANUARY, line_id=n, received_at=datetime(2024, 1, 2))
        for n in (None, 1, 1)
    ]
    line_table.receive(table("receipt_lines", lines))
    line_table.correct(table("line_corrections", []))
    assert line_table.stored.version == 1
    for i in (5, 4):
        correction = make_sale(
            FEBRUARY, line_id=1, quantity=i, correction_id=i, is_void=False
        )
        correction |= {"corrected_at": datetime(2024, 4, i), **dict.fromkeys(missing)}
        line_table.correct(table("line_corrections", [correction, correction]))
    assert_rows_equal(
        line_table.read().select("line_id", "quantity", "is_corrected"), expected
    )


def test_each_month_partition_is_one_file_sorted_by_line_id(
    spark, awkward_dir, tmp_path
):
    jobs.merge_line_corrections(spark, awkward_dir, str(tmp_path))
    versioned_table = LineTable(spark, str(tmp_path)).stored
    assert len(versioned_table.read().inputFiles()) == len(versioned_table.partitions)
    line_ids = versioned_table.read([str(JANUARY)]).select("line_id").collect()
    assert line_ids == sorted(line_ids)


def test_correction_does_not_shuffle_large_partition(
    spark, table, tmp_path, written_plans
):
    timestamp = datetime(2024, 4, 1)
    template_df = table("receipt_lines", [make_sale(JANUARY, received_at=timestamp)])
    feed_df = template_df.withColumn(
        "line_id", F.explode(F.expr("sequence(1L, 50000L)"))
    )
    line_table = LineTable(spark, str(tmp_path))
    # Use hashes as item names so that the month partition produces a large file.
    line_table.receive(
        feed_df.withColumn("item_name", F.sha2(F.col("line_id").cast("string"), 256))
    )
    correction = make_sale(
        FEBRUARY, line_id=7, correction_id=1, corrected_at=timestamp, is_void=False
    )
    line_table.correct(table("line_corrections", [correction]))
    assert "LeftAnti" in written_plans[-1] and "partitioning" not in written_plans[-1]
    assert_rows_equal(
        line_table.read().groupBy("sale_date").count(),
        [(JANUARY, 49_999), (FEBRUARY, 1)],
    )
    line_ids = line_table.stored.read([str(JANUARY)]).select("line_id").collect()
    assert line_ids == sorted(line_ids)


@pytest.mark.usefixtures("any_join")
def test_large_and_small_files_are_corrected_atomically(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = jobs.merge_line_corrections
    line_table = LineTable(spark, str(tmp_path))
    line_table.receive(read_table(spark, awkward_dir, "receipt_lines"))
    original_rows = line_table.read().collect()
    file_sizes = sorted(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    monkeypatch.setattr(versioned, "LARGE_FILE_BYTES", file_sizes[-2])
    with stopped_before("02.json"):
        line_table.correct(read_table(spark, awkward_dir, "line_corrections"))
    assert_rows_equal(LineTable(spark, str(tmp_path)).read(), original_rows)
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), sql_for(job), awkward_dir
    )


@pytest.fixture
def receive(spark, tmp_path):
    """Provide a helper that writes a feed file (one line per timestamp) and returns the full feed."""

    def write_feed_file(name, *timestamps):
        lines = [make_sale(JANUARY, received_at=timestamp) for timestamp in timestamps]
        write_parquet_file(
            tmp_path / "receipt_lines.parquet" / f"{name}.parquet",
            "receipt_lines",
            lines,
        )
        return read_table(spark, str(tmp_path), "receipt_lines")

    return write_feed_file


def test_refresh_counts_each_line_exactly_once(spark, receive, tmp_path):
    cutoff = datetime(2024, 3, 1)
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, 999_999),
        cutoff,
        datetime(2024, 3, 9, 0, 0, 0, 5),
    ]
    feed_df = receive("all [at] once, 100%", *timestamps)
    for until, sales in [
        (cutoff, 100),
        (cutoff, 100),
        (None, 300),
        (None, 300),
        (cutoff, 300),
    ]:
        daily_table = DailySalesTable(spark, str(tmp_path / "days"))
        daily_table.refresh(feed_df, until)
        assert_rows_equal(daily_table.read(), [("オフィス街1", JANUARY, sales)])


def test_incremental_refresh_includes_new_lines_regardless_of_timestamp(
    spark, receive, tmp_path
):
    job = jobs.refresh_daily_sales
    noon = datetime(2024, 3, 5, 12, 0, 0, 200_000)
    arrivals = {
        "first": datetime(2024, 2, 5),
        "before the cut-off": datetime(2024, 2, 6),
        "after it": noon,
        "in the same second": noon.replace(microsecond=700_000),
        "at an equal time": noon.replace(microsecond=700_000),
        "long overtaken": datetime(2024, 1, 2),
    }
    for name, timestamp in arrivals.items():
        receive(name, timestamp)
        result_df = job(spark, str(tmp_path), str(tmp_path / "days"))
        assert_matches_sql(result_df, sql_for(job), str(tmp_path))


def test_refresh_reads_only_new_files_unless_existing_file_changed(
    spark, receive, tmp_path
):
    daily_table = DailySalesTable(spark, str(tmp_path / "days"))
    timestamp = datetime(2024, 1, 2)
    daily_table.refresh(receive("old", timestamp))
    # Corrupt the file, preserving its size and mtime, so that any attempt to reread it fails.
    old_path = tmp_path / "receipt_lines.parquet" / "old.parquet"
    old_stat = old_path.stat()
    old_path.write_bytes(bytes(old_stat.st_size))
    os.utime(old_path, ns=(old_stat.st_atime_ns, old_stat.st_mtime_ns))
    feed_df = receive("new", timestamp)
    for _ in range(2):
        daily_table.refresh(feed_df)
    assert (daily_table.read().first().sales, daily_table.stored.version) == (200, 2)
    daily_table.refresh(receive("old", timestamp, timestamp, timestamp))
    assert_rows_equal(daily_table.read().select("sales"), [(400,)])


@pytest.mark.parametrize("job", [jobs.load_monthly_table, jobs.refresh_daily_sales])
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), sql_for(job), awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "last_record"),
    [
        (jobs.load_monthly_table, "/done/2"),
        (jobs.refresh_daily_sales, "02.json"),
        (jobs.merge_line_corrections, "02.json"),
    ],
)
def test_job_recovers_from_interruption_before_second_commit(
    spark, awkward_dir, tmp_path, job, last_record
):
    with stopped_before(last_record):
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), sql_for(job), awkward_dir
    )
