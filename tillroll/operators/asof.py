"""Backward as-of join: match each row to the latest event with the same join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import integer_divide
from tillroll.operators.lines import require


def with_latest_event(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time_col: str,
    event_id_col: str,
    tolerance: int,
) -> DataFrame:
    """Add ``event_id`` and ``event_time`` of the latest event up to ``tolerance`` before each row.

    ``time_col`` is an integer on both sides. An event at the row's exact time matches, and the
    larger id breaks ties. Both columns are null if no event matches; null keys never match.

    To avoid a range join, time is bucketed into periods of length ``tolerance``. A row's event is
    in the same or the previous period, and each period is scanned once in order. Both sides are
    first deduplicated by key and time, so a period's size is bounded even for skewed keys.
    """
    keys = list(on)
    period = integer_divide(F.col(time_col) - F.pmod(time_col, tolerance), tolerance)
    distinct_times = require(df, *keys, time_col).select(*keys, time_col).distinct()
    probes = distinct_times.withColumn("period", F.explode(F.array(period, period - 1)))
    candidate_events = (
        events.withColumn("period", period)
        .groupBy(*keys, "period", time_col)
        .agg(
            F.struct(
                F.col(time_col).alias("time"), F.max(event_id_col).alias("id")
            ).alias("event")
        )
        # Spark pushes this semi join below the aggregation if it can broadcast the probes.
        .join(probes.select(*keys, "period"), [*keys, "period"], "left_semi")
    )
    period_window = Window.partitionBy(*keys, "period").orderBy(time_col, "is_question")
    latest_events = (
        probes.unionByName(candidate_events, allowMissingColumns=True)
        .withColumn("is_question", F.col("event").isNull())
        .withColumn("event", F.last("event", ignorenulls=True).over(period_window))
        .filter(
            F.col("is_question") & (F.col(time_col) - F.col("event.time") <= tolerance)
        )
        .groupBy(*keys, time_col)
        .agg(F.max("event").alias("event"))
    )
    return df.join(latest_events, [*keys, time_col], "left").select(
        *df.columns,
        F.col("event.id").alias("event_id"),
        F.col("event.time").alias("event_time")
    )
