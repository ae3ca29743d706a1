"""Column helpers: calendar fields, right-closed bins, rounding, rates and display labels."""

from soundcheck.functions.columns import (
    MONTH_ABBRS,
    WEEKDAYS,
    bucketize,
    bucket_order,
    calendar_part,
    elapsed_days,
    in_list_flag,
    label_text,
    map_values,
    month_abbr,
    rate,
    round_even,
    scale_measure,
    week_start,
    weekday_name,
    year_month,
)
from soundcheck.functions.labels import format_measure

__all__ = [
    "MONTH_ABBRS",
    "WEEKDAYS",
    "bucketize",
    "bucket_order",
    "calendar_part",
    "elapsed_days",
    "format_measure",
    "in_list_flag",
    "label_text",
    "map_values",
    "month_abbr",
    "rate",
    "round_even",
    "scale_measure",
    "week_start",
    "weekday_name",
    "year_month",
]
