"""Match product returns to prior sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import SECONDS_PER_DAY, sale_epoch_seconds
from tillroll.functions.text import is_non_empty
from tillroll.operators.asof import with_latest_event
from tillroll.operators.deliveries import earliest_per_line
from tillroll.storage.scratch import materialize


def matched_returns(feed: DataFrame, lookback_days: int = 30) -> DataFrame:
    """As-of join each return to the latest prior sale with the same store, product and price.

    ``sale_line_id`` and ``elapsed_seconds`` are null if no sale matches within ``lookback_days``;
    these returns warrant review. One sale may match several returns. Lines are deduplicated first.
    """
    join_keys = ["location", "jan_code", "unit_price"]
    columns = [
        "line_id",
        "received_at",
        *join_keys,
        "quantity",
        sale_epoch_seconds().alias("sold_at"),
    ]
    lines = materialize(earliest_per_line(feed.select(*columns)))
    returns = materialize(
        lines.filter(F.col("quantity") < 0).select("line_id", *join_keys, "sold_at")
    )
    sales = lines.filter((F.col("quantity") > 0) & is_non_empty("jan_code"))
    lookback_seconds = lookback_days * SECONDS_PER_DAY
    return with_latest_event(
        returns, sales, join_keys, "sold_at", "line_id", lookback_seconds
    ).select(
        F.col("line_id").alias("return_line_id"),
        "location",
        "jan_code",
        F.col("event_id").alias("sale_line_id"),
        (F.col("sold_at") - F.col("event_time")).alias("elapsed_seconds"),
    )
