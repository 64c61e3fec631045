"""Medical coverage around an index stay.

A stay passes when the member has at least 13 covered month dates from the
first day of the month twelve months before discharge to the last day of
the month holding the end of the risk window. Coverage need not be
continuous, and two covered dates in one month count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.functions import (days_seen, enrollment_window_begin, enrollment_window_end,
                                  never_broadcast)
from claimflags.spec import YES

ENROLLMENT_KEY = ["member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case"]


def covered_months(member_time: DataFrame) -> DataFrame:
    """Distinct (member, dated month) rows with medical coverage 'Y'."""
    return (member_time.where(F.col("cover_medical") == YES)
            .select("member_id", "elig_month").distinct())


def covered_dates_per_year(member_time: DataFrame) -> DataFrame:
    """Covered dates per member and year, counted for each of its 12 months.

    Dates are gathered as bits, which takes little memory however many rows one
    task reads. The table is bounded by members times years of history.
    """
    per_year = (member_time.where(F.col("cover_medical") == YES)
                .groupBy("member_id", F.year("elig_month").alias("coverage_year"))
                .agg(F.array(*days_seen("elig_month")).alias("_days")))
    return per_year.select("member_id", "coverage_year", F.transform(
        "_days", lambda days: F.bit_count(days).cast("tinyint")).alias("covered_dates"))


def enrollment_window(index: DataFrame) -> DataFrame:
    """Month-aligned coverage look-back window of each index stay."""
    return (index.select(*ENROLLMENT_KEY).distinct()
            .withColumn("window_begin", enrollment_window_begin())
            .withColumn("window_end", enrollment_window_end()))


def coverage_in_window(index: DataFrame, covered: DataFrame) -> DataFrame:
    """Covered dates and months in the coverage window of each (member, discharge date).

    The window depends only on the discharge date and always spans whole
    calendar months, so each distinct (member, discharge) meets the two or
    three years of ``covered`` (see ``covered_dates_per_year``) that it reaches into.
    """
    begin, end = enrollment_window_begin(), enrollment_window_end()
    years = (index.select("member_id", "prm_todate_case").distinct()
             .select("member_id", "prm_todate_case",
                     F.explode(F.sequence(F.year(begin), F.year(end))).alias("coverage_year")))
    inside = F.filter("covered_dates", lambda dates, i: (dates > 0) & F.make_date(
        "coverage_year", i + 1, F.lit(1)).between(begin, end))
    dates = F.aggregate(inside, F.lit(0).cast("long"), lambda total, dates: total + dates)
    return (never_broadcast(years).join(never_broadcast(covered), ["member_id", "coverage_year"])
            .groupBy("member_id", "prm_todate_case")
            .agg(F.sum(dates).alias("covered_in_window"),
                 F.sum(F.array_size(inside)).alias("months_in_window")))


def enrollment_counts(index: DataFrame, member_time: DataFrame) -> DataFrame:
    """enrollment_count = k * m for every index stay, passing or not.

    m is the number of covered dates in the window and k the number of index
    rows of the stay.
    """
    k = index.groupBy(*ENROLLMENT_KEY).agg(F.count("*").alias("_k"))
    m = coverage_in_window(index, covered_dates_per_year(member_time))
    joined = k.join(never_broadcast(m), ["member_id", "prm_todate_case"], "left")
    return joined.select(
        *ENROLLMENT_KEY,
        (F.col("_k") * F.coalesce(F.col("covered_in_window"), F.lit(0))).cast("long")
        .alias("enrollment_count"))


def multi_dated_coverage_months(member_time: DataFrame) -> DataFrame:
    """Member months covered on two or more distinct dates."""
    months = F.transform("covered_dates", lambda dates, i: F.struct(
        F.make_date("coverage_year", i + 1, F.lit(1)).alias("coverage_month"),
        dates.cast("long").alias("covered_dates")))
    return (covered_dates_per_year(member_time)
            .select("member_id", F.inline(F.filter(months, lambda month: month["covered_dates"] >= 2))))
