"""Streaming jobs that process all available data in a directory of tables, then stop.

Rerunning a job with the same ``output_path`` processes only files added since the previous run.
Without an ``output_path``, the job starts from the beginning in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import Period
from tillroll.sources import read_table, stream_table
from tillroll.storage.scratch import output_or_scratch
from tillroll.streaming.deduplicated import LiveAveragePrices, LiveLargeReceipts
from tillroll.streaming.ingest import summarise_ingest, start_ingest
from tillroll.streaming.live_table import await_all
from tillroll.streaming.spells import LiveTradingSessions
from tillroll.streaming.totals import (
    LiveDailySales,
    LiveHourlyDemand,
    LiveWeekdayShares,
)


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Route each incoming export line to a typed table or to quarantine, exactly once.

    Returns the loaded and quarantined line counts per file.
    """
    path = output_or_scratch(spark, output_path)
    await_all(start_ingest(stream_table(spark, data_dir, "export_lines"), path))
    return summarise_ingest(spark, path)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Incrementally compute daily nutrition revenue for labelled stores.

    Late-arriving lines are added to their original sale date, with no lateness limit.
    """
    labels_df = read_table(spark, data_dir, "location_labels")
    table = LiveDailySales(spark, output_or_scratch(spark, output_path), labels_df)
    return table.catch_up(stream_table(spark, data_dir, "receipt_lines"))


def stream_daily_weekday_share(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    period: Period = "week",
) -> DataFrame:
    """Incrementally compute each store's nutrition revenue share by date and by weekday.

    A new line also updates the weekday share on all of its store's earlier dates with that weekday.
    """
    table = LiveWeekdayShares(
        spark, output_or_scratch(spark, output_path), period=period
    )
    return table.catch_up(stream_table(spark, data_dir, "receipt_lines"))


def stream_deduplicated_average_price(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Incrementally compute each store's average nutrition unit price from deduplicated lines.

    Duplicates are detected regardless of how long after the first delivery they arrive.
    """
    table = LiveAveragePrices(spark, output_or_scratch(spark, output_path))
    return table.catch_up(stream_table(spark, data_dir, "receipt_lines"))


def stream_rice_ball_demand(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    period: Period = "month",
) -> DataFrame:
    """Incrementally compute rice-ball units sold per store over a one-hour sliding window.

    The window slides every 15 minutes, so demand spikes show up in time to restock.
    """
    table = LiveHourlyDemand(
        spark, output_or_scratch(spark, output_path), period=period
    )
    return table.catch_up(stream_table(spark, data_dir, "receipt_lines"))


def stream_trading_spells(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    period: Period = "month",
) -> DataFrame:
    """Incrementally compute each store's trading sessions and the inactivity gaps between them.

    A gap of more than 30 minutes ends a session; a long gap may indicate a till outage.
    """
    table = LiveTradingSessions(
        spark, output_or_scratch(spark, output_path), period=period
    )
    return table.catch_up(stream_table(spark, data_dir, "receipt_lines"))


def stream_large_receipts(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    period: Period = "week",
) -> DataFrame:
    """Incrementally flag very large sales and refunds for review.

    A receipt is unflagged if late-arriving lines bring its total back within the thresholds.
    """
    table = LiveLargeReceipts(
        spark, output_or_scratch(spark, output_path), period=period
    )
    return table.catch_up(stream_table(spark, data_dir, "receipt_lines"))
