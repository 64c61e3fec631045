"""Members' histories as queries over a folder of input tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflags.operators import chains, timeline
from claimflags.plans.measure_queries import measure_plan
from claimflags.plans.measure_sql import over_stages
from claimflags.sources.tables import read_table


def enrollment_spans(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.enrollment_spans(read_table(spark, folder, "member_time"))


def member_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.member_coverage_summary(read_table(spark, folder, "member_time"))


def stay_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.stay_gaps(measure_plan(spark, folder).stays)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.care_episodes(measure_plan(spark, folder).stays)


def overlapping_stay_counts(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.overlapping_stay_counts(measure_plan(spark, folder).shared_stays)


def readmission_chains(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return chains.readmission_chains(plan.shared_stays, plan.shared_index_stays)


ENROLLMENT_SPANS_SQL = """
WITH months AS (
    SELECT DISTINCT member_id, CAST(date_trunc('month', elig_month) AS DATE) AS month
    FROM member_time WHERE cover_medical = 'Y'
),
runs AS (
    SELECT *, year(month) * 12 + month(month)
              - row_number() OVER (PARTITION BY member_id ORDER BY month) AS run
    FROM months
)
SELECT member_id, min(month) AS span_start, last_day(max(month)) AS span_end,
       CAST(count(*) AS INTEGER) AS months
FROM runs GROUP BY member_id, run
"""

MEMBER_COVERAGE_SUMMARY_SQL = """
WITH m AS (
    SELECT member_id, CAST(date_trunc('month', elig_month) AS DATE) AS month,
           bool_or(coalesce(cover_medical = 'Y', false)) AS covered
    FROM member_time GROUP BY 1, 2
)
SELECT member_id, CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS covered_months,
       CAST(count(*) FILTER (WHERE NOT covered) AS BIGINT) AS uncovered_months,
       min(month) FILTER (WHERE covered) AS first_covered,
       max(month) FILTER (WHERE covered) AS last_covered
FROM m GROUP BY member_id
"""

STAY_GAPS_SQL = over_stages("""
SELECT member_id, prm_fromdate_case, prm_todate_case, stay_type, prev_todate,
       CAST(prm_fromdate_case - prev_todate AS INTEGER) AS days_since_prev
FROM (SELECT *, lag(prm_todate_case) OVER (
          PARTITION BY member_id ORDER BY prm_fromdate_case, prm_todate_case NULLS LAST)
          AS prev_todate
      FROM stays WHERE prm_fromdate_case IS NOT NULL)
""")

# Episodes by interval merging in admission order, written as a plain
# per-member window: a stay opens an episode when it starts more than one
# day after every earlier stay's discharge.
CARE_EPISODES_SQL = over_stages("""
, ordered AS (
    SELECT member_id, prm_fromdate_case, prm_todate_case,
           max(prm_todate_case) OVER (PARTITION BY member_id
               ORDER BY prm_fromdate_case, prm_todate_case DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM stays WHERE prm_fromdate_case IS NOT NULL AND prm_todate_case IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prior_max IS NULL OR prm_fromdate_case > prior_max + 1
                  THEN 1 ELSE 0 END) OVER (PARTITION BY member_id
               ORDER BY prm_fromdate_case, prm_todate_case DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM ordered
)
SELECT member_id, prm_fromdate_case, prm_todate_case,
       min(prm_fromdate_case) OVER (PARTITION BY member_id, episode) AS episode_start,
       max(prm_todate_case) OVER (PARTITION BY member_id, episode) AS episode_end,
       CAST(count(*) OVER (PARTITION BY member_id, episode) AS BIGINT) AS episode_stays
FROM numbered
""").replace("\n)\n\n, ordered AS", "\n),\nordered AS")

# Overlapping stays as a plain per-member self join.
OVERLAPPING_STAY_COUNTS_SQL = over_stages("""
, dated AS (
    SELECT member_id, prm_fromdate_case, prm_todate_case, stay_type FROM stays
    WHERE prm_fromdate_case IS NOT NULL AND prm_todate_case IS NOT NULL
)
SELECT a.member_id, a.prm_fromdate_case, a.prm_todate_case, a.stay_type,
       CAST(count(b.member_id) AS BIGINT) AS overlaps
FROM dated a LEFT JOIN dated b
  ON a.member_id = b.member_id
 AND NOT (a.prm_fromdate_case = b.prm_fromdate_case AND a.prm_todate_case = b.prm_todate_case)
 AND a.prm_fromdate_case <= b.prm_todate_case AND b.prm_fromdate_case <= a.prm_todate_case
GROUP BY a.member_id, a.prm_fromdate_case, a.prm_todate_case, a.stay_type
""")
