"""Column expressions shared by the measure's steps.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflags.spec import NO, SPEC, STAY_ACUTE, STAY_REHAB, STAY_SNF, YES


def is_inpatient(prm_line: str = "prm_line") -> Column:
    """Inpatient lines: category starts with upper-case 'I'; NULL is not."""
    return F.col(prm_line).startswith(SPEC.inpatient_prefix)


def stay_type(prm_line: str = "prm_line") -> Column:
    """Care setting of an inpatient category, compared exactly."""
    line = F.col(prm_line)
    return (F.when(line.isin(*SPEC.rehab_lines), F.lit(STAY_REHAB))
            .when(line == SPEC.snf_line, F.lit(STAY_SNF))
            .otherwise(F.lit(STAY_ACUTE)))


def age_days(todate: str = "prm_todate_case", dob: str = "dob") -> Column:
    """Whole days from birth to discharge; NULL if either date is."""
    return F.datediff(F.col(todate), F.col(dob))


def meets_age(age_days_col: Column) -> Column:
    """At least 65 years of 365.25 days at discharge; NULL age fails."""
    return F.coalesce(age_days_col >= F.lit(SPEC.min_age_days), F.lit(False))


def yes_no(condition: Column) -> Column:
    """'Y' when the condition is true, 'N' when false or NULL."""
    return F.when(condition, F.lit(YES)).otherwise(F.lit(NO))


def is_yes(column: str | Column) -> Column:
    """Exact 'Y' test that is false, not NULL, on a NULL flag."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col == F.lit(YES), F.lit(False))


def column_of(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def month_start(date: str | Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(column_of(date), "month")


def enrollment_window_begin(todate: str = "prm_todate_case") -> Column:
    """First day of the month twelve months before the discharge month."""
    return F.trunc(F.add_months(F.col(todate), -SPEC.lookback_months), "month")


def enrollment_window_end(todate: str = "prm_todate_case") -> Column:
    """Last day of the month holding the end of the risk window."""
    return F.last_day(F.date_add(F.col(todate), SPEC.risk_window_days))


def days_seen(date: str) -> list[Column]:
    """For each month, an aggregate with a bit per day of it that occurs; for groups within one year.

    A group then takes a fixed size, where grouping by the date itself takes one group per date.
    """
    return [F.bit_or(F.when(F.month(date) == m, F.expr(f"shiftleft(1L, dayofmonth({date}))")).otherwise(F.lit(0).cast("long")))
            for m in range(1, 13)]


def day_offsets(days: int) -> Column:
    """Array 0..days, used to turn a short date range into equi-join keys."""
    return F.sequence(F.lit(0), F.lit(days))


def rate(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    den = F.col(denominator)
    return F.when(den > 0, F.col(numerator).cast("double") / den.cast("double"))


def utc_date(timestamp: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
