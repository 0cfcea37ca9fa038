"""Time-based train/test split for evaluating a model on unseen data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage.scratch import materialize


def split_last_days(
    df: DataFrame, date_col: str, days: int, end_of: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split on ``date_col`` into a training set and a holdout of the last ``days`` calendar days.

    Days are counted back from the maximum of the ``end_of`` column, which defaults to ``date_col``.
    ``df`` is materialized once for both splits.
    """
    df = materialize(df)
    (end_day,) = df.agg(F.max(F.unix_date(end_of or date_col))).first()
    is_holdout = F.unix_date(date_col) > F.lit(end_day).cast("int") - days
    return df.filter(~is_holdout), df.filter(is_holdout)
