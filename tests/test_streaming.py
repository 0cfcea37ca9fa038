"""Test that streaming matches batch regardless of arrival order, batching, restarts or failures."""

import os
import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    RICE_BALL,
    make_edge_case_tables,
    make_sale,
    write_parquet_file,
)
from tillroll.operators import joins
from tillroll.sinks.versioned import VersionedTable
from tillroll.sources import stream_table
from tillroll.sql_statements import sql_for
from tillroll.streaming import deliveries, jobs
from tillroll.streaming.deduplicated import LiveAveragePrices, LiveLargeReceipts
from tillroll.streaming.spells import LiveTradingSessions
from tillroll.streaming.totals import LiveWeekdayShares

TABLES = make_edge_case_tables()
LIVE_TABLE_JOBS = [
    jobs.stream_daily_sales,
    jobs.stream_daily_weekday_share,
    jobs.stream_deduplicated_average_price,
    jobs.stream_rice_ball_demand,
    jobs.stream_trading_spells,
    jobs.stream_large_receipts,
]


@pytest.fixture
def deliver(tmp_path):
    """Write a third of the shuffled rows as new files per call and return the input directory."""
    input_dir = tmp_path / "tables"
    write_parquet_file(
        input_dir / "location_labels.parquet",
        "location_labels",
        TABLES["location_labels"],
    )

    def write_batch(batch_index: int) -> str:
        for name in ("receipt_lines", "export_lines"):
            path = input_dir / f"{name}.parquet" / f"{batch_index}.parquet"
            write_parquet_file(path, name, TABLES[name][batch_index::3])
        return str(input_dir)

    return write_batch


@pytest.fixture
def feed_to(table):
    """Return a function that applies lines as a live table's next micro-batch and reads it back."""

    def apply_batch(live, *lines):
        batch_id = live.stored.version
        live.apply(live.prepare(table("receipt_lines", list(lines))), batch_id)
        return live.read()

    return apply_batch


@pytest.mark.parametrize("job", LIVE_TABLE_JOBS)
def test_processes_exactly_once_when_interrupted_after_write(
    spark, deliver, tmp_path, monkeypatch, job
):
    output_dir = str(tmp_path / "output")
    original_replace = VersionedTable.replace

    def replace_and_interrupt(*args):
        original_replace(*args)
        raise InterruptedError

    job(spark, deliver(0), output_dir)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "replace", replace_and_interrupt)
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job(spark, deliver(1), output_dir)
    input_dir = deliver(2)
    assert_matches_sql(job(spark, input_dir, output_dir), sql_for(job), input_dir)


@pytest.mark.parametrize(
    "job", [jobs.stream_deduplicated_average_price, jobs.stream_large_receipts]
)
def test_batches_too_large_to_broadcast(spark, deliver, tmp_path, monkeypatch, job):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    job(spark, deliver(0), str(tmp_path / "output"))
    input_dir = deliver(1)
    assert_matches_sql(
        job(spark, input_dir, str(tmp_path / "output")), sql_for(job), input_dir
    )


@pytest.mark.parametrize(
    ("kept", "error"), [("table", "without"), ("checkpoint", "lacks batches")]
)
def test_restart_fails_when_table_or_checkpoint_is_missing(
    spark, deliver, tmp_path, kept, error
):
    jobs.stream_daily_sales(spark, deliver(0), str(tmp_path / "output"))
    shutil.copytree(tmp_path / "output" / kept, tmp_path / "half" / kept)
    with pytest.raises((RuntimeError, StreamingQueryException), match=error):
        jobs.stream_daily_sales(spark, deliver(1), str(tmp_path / "half"))


def test_new_file_with_old_modification_time_is_processed(spark, deliver, tmp_path):
    job = jobs.stream_daily_sales
    output_dir = str(tmp_path / "output")
    job(spark, deliver(0), output_dir)
    input_dir = deliver(1)
    os.utime(f"{input_dir}/receipt_lines.parquet/1.parquet", (0, 0))
    assert_matches_sql(job(spark, input_dir, output_dir), sql_for(job), input_dir)


def test_ingest_is_idempotent_on_batch_replay(spark, deliver, tmp_path):
    job = jobs.stream_export_ingest
    output_dir = tmp_path / "output"
    job(spark, deliver(0), str(output_dir))
    job(spark, deliver(1), str(output_dir))
    # Delete the second batch's commit file to simulate a crash just before the commit.
    for commit_file in output_dir.glob("checkpoint/*/commits/*1*"):
        commit_file.unlink()
    input_dir = deliver(2)
    assert_matches_sql(job(spark, input_dir, str(output_dir)), sql_for(job), input_dir)


def test_running_stream_processes_new_files(spark, deliver, tmp_path):
    live = LiveWeekdayShares(spark, str(tmp_path / "output"))
    query = live.start(
        stream_table(spark, deliver(0), "receipt_lines"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        input_dir = deliver(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(live.read(), sql_for(jobs.stream_daily_weekday_share), input_dir)


def test_late_line_merges_sessions_without_rewriting_earlier_months(
    spark, feed_to, tmp_path
):
    def sale_at(month, day, hour, minute=0):
        return make_sale(date(2024, month, day), hour=hour, minute=minute)

    live = LiveTradingSessions(spark, str(tmp_path))
    feed_to(live, sale_at(1, 1, 9), sale_at(1, 2, 9), sale_at(2, 29, 23, 30))
    january_files = live.stored.read(["2024-01-01"]).inputFiles()
    assert feed_to(live, sale_at(3, 1, 0, 30), sale_at(5, 1, 0, 30)).count() == 5
    sessions_df = feed_to(live, sale_at(3, 1, 0, 0)).select(
        "spell_start", "line_count", "silence_before"
    )
    assert_rows_equal(
        sessions_df,
        [
            (datetime(2024, 1, 1, 9), 1, None),
            (datetime(2024, 1, 2, 9), 1, 86_400),
            (datetime(2024, 2, 29, 23, 30), 3, 58 * 86_400 + 52_200),
            (datetime(2024, 5, 1, 0, 30), 1, 61 * 86_400),
        ],
    )
    assert (
        january_files and live.stored.read(["2024-01-01"]).inputFiles() == january_files
    )
    assert feed_to(live).count() == 4


def test_deduplication_keeps_earliest_delivery_when_out_of_order(
    spark, feed_to, tmp_path
):
    def make_delivery(day, **overrides):
        return make_sale(line_id=1, received_at=datetime(2024, 2, day), **overrides)

    live = LiveAveragePrices(spark, str(tmp_path))
    assert_rows_equal(
        feed_to(live, make_delivery(5, location="a")), [("a", 1, 100, 100.0)]
    )
    assert_rows_equal(
        feed_to(live, make_delivery(3, location="b")), [("b", 1, 100, 100.0)]
    )
    assert_rows_equal(
        feed_to(live, make_delivery(4, location="c")), [("b", 1, 100, 100.0)]
    )
    assert_rows_equal(feed_to(live), [("b", 1, 100, 100.0)])
    assert_rows_equal(feed_to(live, make_delivery(2, category_name=RICE_BALL)), [])


@pytest.mark.parametrize("step", [1, 2**57 + 1], ids=["dense ids", "scattered ids"])
def test_delivery_log_compacts_and_splits_ranges_without_data_loss(
    spark, tmp_path, monkeypatch, step
):
    monkeypatch.setattr(deliveries, "_RANGE_PARTS", 2)
    monkeypatch.setattr(deliveries, "_RANGE_ROWS", 12)
    log = deliveries.DeliveryLog(spark, str(tmp_path), "came_in int")
    ids = [step * (n * 7 % 20 - 10) for n in range(20)]
    for batch_id in range(5):
        lines = [
            (line_id, datetime(2024, 1, 1), batch_id)
            for line_id in ids[: 4 * batch_id + 4]
        ]
        batch_df = spark.createDataFrame(
            lines, "line_id long, received_at timestamp_ntz, came_in int"
        )
        assert_rows_equal(
            log.record(batch_df, batch_id).filter("sign = 1").select(batch_df.columns),
            lines[-4:],
        )
    log_df = log.stored.read()
    assert_rows_equal(
        log_df.select("line_id", "came_in"), [(ids[n], n // 4) for n in range(20)]
    )
    ranges = log_df.groupBy(F.substring_index("part", "_", 1))
    sizes = ranges.agg(F.count("*"), F.count_distinct("part")).collect()
    assert len(sizes) > 1 and all(
        num_rows <= 12 and num_partitions <= 2 for _, num_rows, num_partitions in sizes
    )


@pytest.mark.parametrize(
    "live_table", [LiveWeekdayShares, LiveAveragePrices, LiveLargeReceipts]
)
def test_small_batch_io_does_not_grow_with_history_size(
    spark, feed_to, tmp_path, monkeypatch, live_table
):
    def make_line(line_id):
        day = date(2024, 3, 31) + timedelta(days=min(line_id, 0) // 4)
        return make_sale(
            day,
            line_id=line_id,
            receipt_id=str(line_id),
            received_at=datetime(2024, 4, 1),
        )

    def count_processed_rows(history_size):
        live = live_table(spark, str(tmp_path / str(history_size)))
        row_counts = []
        feed_to(live, *map(make_line, range(1 - history_size, 1)))
        original_read = VersionedTable.read
        original_replace = VersionedTable.replace

        def track_row_count(df):
            row_counts.append(df.count())
            return df

        def counting_replace(table, partitions, rows, position):
            original_replace(table, partitions, track_row_count(rows), position)

        with monkeypatch.context() as patch:
            patch.setattr(
                VersionedTable,
                "read",
                lambda *args: track_row_count(original_read(*args)),
            )
            patch.setattr(VersionedTable, "replace", counting_replace)
            patch.setattr(live, "read", lambda: None)
            feed_to(live, make_line(0), make_line(1))
        return sum(row_counts)

    monkeypatch.setattr(deliveries, "_RANGE_ROWS", 100)
    assert 0 < count_processed_rows(2000) <= count_processed_rows(200) < 200


def test_large_receipt_is_inserted_updated_and_retracted(spark, feed_to, tmp_path):
    def apply_and_collect(line_id, day, total):
        line = make_sale(
            line_id=line_id, received_at=datetime(2024, 2, day), line_total=total
        )
        return [row[3:] for row in feed_to(live, line).collect()]

    live = LiveLargeReceipts(spark, str(tmp_path))
    assert apply_and_collect(1, 1, 9_000) == []
    assert apply_and_collect(2, 9, 1_000) == [
        (2, 10_000, datetime(2024, 2, 9), "large_sale")
    ]
    assert apply_and_collect(2, 2, 1_000) == [
        (2, 10_000, datetime(2024, 2, 2), "large_sale")
    ]
    assert apply_and_collect(3, 3, -1) == []
    assert apply_and_collect(4, 4, -10_999) == [
        (4, -1_000, datetime(2024, 2, 4), "large_refund")
    ]
