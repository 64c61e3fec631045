"""Sketch-based estimates and the audit sample.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
quantile summaries, so each is one partial aggregate with a small, fixed
buffer per group whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflags.spec import YES

# Relative standard deviation of the distinct-member sketch (5% is allowed).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_by_month(outclaims: DataFrame) -> DataFrame:
    """Estimated distinct members with lines in each admission month."""
    return (outclaims.where(F.col("prm_fromdate_case").isNotNull())
            .groupBy(F.trunc("prm_fromdate_case", "month").alias("service_month"))
            .agg(F.approx_count_distinct("member_id", DISTINCT_RSD).cast("double")
                 .alias("members_estimate")))


def approx_snf_length_quantiles(cases: DataFrame) -> DataFrame:
    """Median and 90th percentile of SNF case length per start year."""
    length = F.datediff("prm_todate_case", "prm_fromdate_case")
    q = F.percentile_approx(length, [0.5, 0.9], QUANTILE_ACCURACY)
    return (cases.where(F.col("prm_fromdate_case").isNotNull()
                        & F.col("prm_todate_case").isNotNull())
            .groupBy(F.year("prm_fromdate_case").alias("start_year"))
            .agg(F.count("*").cast("long").alias("cases"), q.alias("_q"))
            .select("start_year", "cases", F.col("_q")[0].cast("double").alias("p50_days"),
                    F.col("_q")[1].cast("double").alias("p90_days")))


def top_diagnoses(stays: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent primary diagnoses among stays, as stored.

    Counting per code is a partial aggregate whose output is bounded by the
    number of distinct codes, so the counts are exact (well inside the
    allowed error); only the k largest are ranked, ties by code.
    """
    counts = (stays.where(F.col("icddiag1").isNotNull())
              .groupBy("icddiag1").agg(F.count("*").cast("double").alias("stays_estimate")))
    top = counts.orderBy(F.desc("stays_estimate"), "icddiag1").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("stays_estimate"), "icddiag1"))
    return top.select(rank.cast("int").alias("rank"), "icddiag1", "stays_estimate")


def sampled_audit_cases(attributed: DataFrame, per_stratum: int = 25, seed: int = 17) -> DataFrame:
    """A stratified random sample of denominator SNF cases for chart review.

    Strata are (snf_year, snfrm_numer_yn). Each case gets a pseudo-random
    key from a seeded hash of its identity, and the ``per_stratum`` lowest
    keys of each stratum are kept: a uniform sample without replacement.
    A row-number limit per stratum is planned as a partial top-k before the
    shuffle, so a large stratum is never gathered into one task.
    """
    population = attributed.where(F.col("snfrm_denom_yn") == YES).select(
        "member_id", "caseadmitid", F.year("case_start").cast("int").alias("snf_year"),
        "snfrm_numer_yn")
    key = F.xxhash64(F.lit(seed), F.col("member_id"), F.coalesce(F.col("caseadmitid"), F.lit("")),
                     F.col("caseadmitid").isNull())
    order = Window.partitionBy("snf_year", "snfrm_numer_yn").orderBy(key, "member_id",
                                                                     "caseadmitid")
    return (population.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= per_stratum).drop("_rn"))
