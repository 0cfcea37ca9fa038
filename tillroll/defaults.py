"""Default categories, stores and labels for the jobs.

Names are matched exactly, so the full-width parentheses and middle dots below matter.
"""

from types import MappingProxyType

# Nutrition drinks and foods, used as the reports' "target" categories.
NUTRITION_CATEGORIES = (
    "滋養強壮ドリンク（一般品）",
    "滋養強壮ドリンク（医薬部外品）",
    "栄養補給ドリンク",
    "ビネガードリンク",
    "栄養補給錠剤・錠菓",
    "栄養補給菓子",
    "その他栄養補給食品",
)

# The rice ball category, and the label that prefixes its report line.
RICE_BALL_CATEGORY = "おにぎり・おむすび"
RICE_BALL_LABEL = "onigiri"

# Stores that get a daily sales report, mapped to their output directory labels.
REPORT_LOCATIONS = MappingProxyType(
    {
        "オフィス街1": "Office1",
        "オフィス街4": "Office4",
        "駅前3": "Station3",
        "ロードサイド1": "RoadSide1",
    }
)

# Default store for the single-store daily sales report.
MAIN_LOCATION = "オフィス街1"

# Monday to Sunday, as printed in reports.
WEEKDAY_LABELS = ("月", "火", "水", "木", "金", "土", "日")

# The holiday_flag value that POS terminals record on Sundays and holidays; it is empty otherwise.
HOLIDAY_FLAG = "1"
