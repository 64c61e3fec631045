"""Reusable column expressions and functions on rows."""

from claimflags.functions.columns import (
    age_days, day_offsets, days_seen, enrollment_window_begin, enrollment_window_end,
    is_inpatient, is_yes, meets_age, month_start, rate, stay_type, utc_date, yes_no,
)
from claimflags.functions.rows import never_broadcast

__all__ = [
    "age_days", "day_offsets", "days_seen", "enrollment_window_begin", "enrollment_window_end",
    "is_inpatient", "is_yes", "meets_age", "month_start", "never_broadcast", "rate", "stay_type",
    "utc_date", "yes_no",
]
