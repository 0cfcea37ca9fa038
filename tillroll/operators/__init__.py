"""Reusable DataFrame transformations that can be chained with ``DataFrame.transform``."""

from tillroll.operators.deliveries import first_deliveries
from tillroll.operators.lines import (
    filter_categories,
    filter_locations,
    require,
    with_amount,
    with_holiday,
    with_target_flag,
    with_weekday_label,
)
from tillroll.operators.shares import (
    add_up,
    conditional_totals,
    nested_share,
    share_of_total,
    weighted_mean,
    with_nested_shares,
)

__all__ = [
    "add_up",
    "conditional_totals",
    "filter_categories",
    "filter_locations",
    "first_deliveries",
    "nested_share",
    "require",
    "share_of_total",
    "weighted_mean",
    "with_amount",
    "with_holiday",
    "with_nested_shares",
    "with_target_flag",
    "with_weekday_label",
]
