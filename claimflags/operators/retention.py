"""Active members from monthly sketches that can be united and intersected later."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.functions import month_start

# A sketch keeps up to 2^15 hashes (256 KB); counts are exact below and err by about 0.6% above.
SKETCH_SIZE = 15


def monthly_member_sketches(outclaims: DataFrame) -> DataFrame:
    """One row per service month: a theta sketch of the members with a claim line in it."""
    return (outclaims.where(F.col("prm_fromdate_case").isNotNull())
            # Hashed, because the sketch skips empty strings.
            .groupBy(month_start("prm_fromdate_case").alias("service_month"))
            .agg(F.theta_sketch_agg(F.xxhash64("member_id"), SKETCH_SIZE).alias("members")))


def distinct_members(sketches: DataFrame, months: Iterable[dt.date]) -> DataFrame:
    """The estimated number of members active in any of ``months``."""
    return (sketches.where(F.col("service_month").isin(list(months)))
            .agg(F.theta_sketch_estimate(F.theta_union_agg("members", SKETCH_SIZE)).cast("double").alias("estimate")))


def member_retention(sketches: DataFrame) -> DataFrame:
    """Per month, members active in the year that ends with it, and members back from a year before.

    Reads the stored sketches only; the months are few, whatever the number of claims.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(11)))
    trailing = (sketches.select(ahead.alias("_ahead"), "service_month", "members")
                .groupBy(F.add_months("service_month", F.col("_ahead")).alias("service_month"))
                .agg(F.theta_union_agg("members", SKETCH_SIZE).alias("_year")))
    before = sketches.select(F.add_months("service_month", 12).alias("service_month"), F.col("members").alias("_before"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return (sketches.join(trailing, "service_month").join(before, "service_month", "left")
            .select("service_month", estimate("_year").alias("trailing_year_estimate"),
                    F.when(F.col("_before").isNull(), 0.0).otherwise(estimate(F.theta_intersection("members", "_before")))
                    .alias("returning_estimate")))
