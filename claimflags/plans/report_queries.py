"""Measure reports as queries over a folder of input tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflags.operators import reports, stays
from claimflags.plans.measure_queries import measure_plan
from claimflags.plans.measure_sql import over_stages
from claimflags.sources.tables import read_table


def snf_readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.snf_readmission_rate(measure_plan(spark, folder).snf_attribution)


def readmission_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_by_month(plan.snf_attribution, plan.snf_cases)


def readmission_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_by_year(plan.snf_attribution, plan.snf_cases)


def readmission_rate_with_interval(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_with_interval(plan.snf_attribution, plan.snf_cases)


def readmission_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_by_age_band(
        plan.snf_attribution, plan.snf_cases, stays.member_birth_dates(plan.inputs.members))


def snf_facility_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The measure rate per skilled nursing facility."""
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_by_facility(plan.snf_attribution, plan.inputs.outclaims,
                                                read_table(spark, folder, "claim_providers"))


def snf_readmission_rate_by_member_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The measure rate by the member's enrollment cohort at the start of the case."""
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_by_cohort(plan.snf_attribution, plan.snf_cases,
                                              read_table(spark, folder, "member_demographics"))


def index_stay_rate_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.index_stay_rate_by_diagnosis(plan.measure_flags, plan.shared_stays)


def readmission_rate_by_index_line(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.readmission_rate_by_index_line(plan.measure_flags, plan.shared_stays)


def readmission_setting_mix(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.readmission_setting_mix(plan.measure_flags, plan.shared_index_stays,
                                           plan.shared_stays)


def member_measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.member_measure_summary(plan.index_stays, plan.measure_flags,
                                          plan.snf_attribution)


def unattributed_index_stays(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.unattributed_index_stays(plan.measure_flags, plan.snf_cases)


def days_to_readmission(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.days_to_readmission(plan.measure_flags, plan.index_stays)


def snf_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.snf_length_of_stay(plan.snf_attribution, plan.snf_cases)


def risk_standardized_readmission_ratio(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return reports.risk_standardized_readmission_ratio(
        plan.measure_flags, plan.shared_stays, stays.member_birth_dates(plan.inputs.members))


def _with(extra: str) -> str:
    """The measure stages plus further named stages and a final select."""
    return over_stages(extra).replace("\n)\n\n, ", "\n),\n", 1)


_CASE_STARTS = """
, case_spans AS (
    SELECT member_id, caseadmitid, min(prm_fromdate_case) AS case_start,
           max(prm_todate_case) AS case_end
    FROM snf_cases GROUP BY member_id, caseadmitid
),
attributed AS (
    SELECT a.*, s.case_start, s.case_end
    FROM attribution a LEFT JOIN case_spans s
      ON a.member_id = s.member_id AND a.caseadmitid IS NOT DISTINCT FROM s.caseadmitid
)
"""

SNF_READMISSION_RATE_SQL = over_stages("""
SELECT CAST(count(*) FILTER (WHERE snfrm_denom_yn = 'Y') AS BIGINT) AS denominator_cases,
       CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS BIGINT) AS numerator_cases,
       CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE snfrm_denom_yn = 'Y'), 0) AS readmission_rate
FROM attribution
""")

READMISSION_RATE_BY_MONTH_SQL = _with(_CASE_STARTS + """
SELECT CAST(date_trunc('month', case_start) AS DATE) AS snf_month,
       CAST(count(*) AS BIGINT) AS denominator_cases,
       CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS BIGINT) AS numerator_cases,
       CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS DOUBLE) / count(*) AS readmission_rate
FROM attributed WHERE snfrm_denom_yn = 'Y' GROUP BY 1
""")

_YEARLY = _CASE_STARTS + """,
yearly AS (
    SELECT CAST(year(case_start) AS INTEGER) AS snf_year,
           CAST(count(*) AS BIGINT) AS denominator_cases,
           CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS BIGINT) AS numerator_cases,
           CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS DOUBLE) / count(*)
               AS readmission_rate
    FROM attributed WHERE snfrm_denom_yn = 'Y' GROUP BY 1
)
"""

READMISSION_RATE_BY_YEAR_SQL = _with(_YEARLY.replace("\n)\n,\nyearly", "\n),\nyearly") + """
SELECT y.*, y.readmission_rate - p.readmission_rate AS rate_change
FROM yearly y LEFT JOIN yearly p ON p.snf_year = y.snf_year - 1
""")

READMISSION_RATE_WITH_INTERVAL_SQL = _with(_YEARLY.replace("\n)\n,\nyearly", "\n),\nyearly") + """
, w AS (
    SELECT *, 1.959964 AS z, CAST(denominator_cases AS DOUBLE) AS n,
           CAST(numerator_cases AS DOUBLE) / denominator_cases AS p
    FROM yearly
)
SELECT snf_year, denominator_cases, numerator_cases, readmission_rate,
       (p + z * z / (2 * n)) / (1 + z * z / n)
         - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS ci_low,
       (p + z * z / (2 * n)) / (1 + z * z / n)
         + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS ci_high
FROM w
""".replace("\n)\n\n, w AS", "\n),\nw AS"))

READMISSION_RATE_BY_AGE_BAND_SQL = _with(_CASE_STARTS + """
, aged AS (
    SELECT a.*, floor((a.case_start - b.dob) / 365.25) AS age
    FROM attributed a LEFT JOIN birth b ON a.member_id = b.member_id
    WHERE a.snfrm_denom_yn = 'Y'
)
SELECT CASE WHEN age >= 85 THEN '85+' WHEN age >= 80 THEN '80-84' WHEN age >= 75 THEN '75-79'
            WHEN age >= 70 THEN '70-74' WHEN age >= 65 THEN '65-69' ELSE 'other' END AS age_band,
       CAST(count(*) AS BIGINT) AS denominator_cases,
       CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS BIGINT) AS numerator_cases,
       CAST(count(*) FILTER (WHERE snfrm_numer_yn = 'Y') AS DOUBLE) / count(*) AS readmission_rate
FROM aged GROUP BY 1
""".replace("\n)\n\n, aged AS", "\n),\naged AS"))

_STAY_OUTCOMES = """
, outcomes AS (
    SELECT member_id, prm_fromdate_case, prm_todate_case,
           bool_or(snfrm_denom_yn = 'Y') AS in_denominator,
           bool_or(snfrm_numer_yn = 'Y') AS in_numerator
    FROM flags GROUP BY 1, 2, 3
)
"""

INDEX_STAY_RATE_BY_DIAGNOSIS_SQL = _with(_STAY_OUTCOMES + """
SELECT s.icddiag1, CAST(count(*) AS BIGINT) AS denominator_stays,
       CAST(count(*) FILTER (WHERE o.in_numerator) AS BIGINT) AS numerator_stays,
       CAST(count(*) FILTER (WHERE o.in_numerator) AS DOUBLE) / count(*) AS readmission_rate
FROM outcomes o JOIN stays s
  ON o.member_id = s.member_id AND o.prm_fromdate_case IS NOT DISTINCT FROM s.prm_fromdate_case
 AND o.prm_todate_case = s.prm_todate_case
WHERE o.in_denominator
GROUP BY s.icddiag1
""")

MEMBER_MEASURE_SUMMARY_SQL = _with(_STAY_OUTCOMES + """
SELECT m.member_id, CAST(count(DISTINCT (i.prm_fromdate_case, i.prm_todate_case)) AS BIGINT)
           AS index_stays,
       CAST(coalesce((SELECT count(*) FROM outcomes o WHERE o.member_id = m.member_id
                      AND o.in_denominator), 0) AS BIGINT) AS denominator_stays,
       CAST(coalesce((SELECT count(*) FROM outcomes o WHERE o.member_id = m.member_id
                      AND o.in_numerator), 0) AS BIGINT) AS numerator_stays,
       CAST(coalesce((SELECT count(*) FROM attribution a WHERE a.member_id = m.member_id
                      AND a.snfrm_denom_yn = 'Y'), 0) AS BIGINT) AS snf_cases_denominator,
       CAST(coalesce((SELECT count(*) FROM attribution a WHERE a.member_id = m.member_id
                      AND a.snfrm_numer_yn = 'Y'), 0) AS BIGINT) AS snf_cases_numerator
FROM (SELECT DISTINCT member_id FROM idx) m JOIN idx i ON i.member_id = m.member_id
GROUP BY m.member_id
""")

UNATTRIBUTED_INDEX_STAYS_SQL = over_stages("""
SELECT f.member_id, f.caseadmitid, f.prm_fromdate_case, f.prm_todate_case,
       CASE WHEN bool_or(f.snfrm_numer_yn = 'Y') THEN 'Y' ELSE 'N' END AS snfrm_numer_yn
FROM flags f
WHERE f.snfrm_denom_yn = 'Y'
  AND NOT EXISTS (SELECT 1 FROM snf_cases c WHERE c.member_id = f.member_id
                  AND c.prm_fromdate_case BETWEEN f.prm_todate_case
                                              AND CAST(f.prm_todate_case + 1 AS DATE))
GROUP BY f.member_id, f.caseadmitid, f.prm_fromdate_case, f.prm_todate_case
""")

DAYS_TO_READMISSION_SQL = over_stages("""
SELECT CAST(i.readmit_fromdate - f.prm_todate_case AS INTEGER) AS days,
       CAST(count(*) AS BIGINT) AS readmissions
FROM flags f JOIN idx i
  ON f.member_id = i.member_id
 AND f.prm_fromdate_case IS NOT DISTINCT FROM i.prm_fromdate_case
 AND f.prm_todate_case = i.prm_todate_case
 AND f.planned_readmit_thrusnf_elig_yn IS NOT DISTINCT FROM i.planned_readmit_thrusnf_elig_yn
 AND f.plannedadmit_thrusnf_yn IS NOT DISTINCT FROM i.plannedadmit_thrusnf_yn
WHERE f.snfrm_numer_yn = 'Y' AND i.readmit_fromdate IS NOT NULL
GROUP BY 1
""")

SNF_LENGTH_OF_STAY_SQL = _with(_CASE_STARTS + """
SELECT snfrm_denom_yn, snfrm_numer_yn, CAST(count(*) AS BIGINT) AS cases,
       avg(case_end - case_start) AS avg_length_days,
       CAST(max(case_end - case_start) AS INTEGER) AS max_length_days
FROM attributed GROUP BY 1, 2
""")

READMISSION_RATE_BY_INDEX_LINE_SQL = _with(_STAY_OUTCOMES + """
SELECT s.prm_line, CAST(count(*) AS BIGINT) AS denominator_stays,
       CAST(count(*) FILTER (WHERE o.in_numerator) AS BIGINT) AS numerator_stays,
       CAST(count(*) FILTER (WHERE o.in_numerator) AS DOUBLE) / count(*) AS readmission_rate
FROM outcomes o JOIN stays s
  ON o.member_id = s.member_id AND o.prm_fromdate_case IS NOT DISTINCT FROM s.prm_fromdate_case
 AND o.prm_todate_case = s.prm_todate_case
WHERE o.in_denominator
GROUP BY s.prm_line
""")

READMISSION_SETTING_MIX_SQL = over_stages("""
SELECT r.stay_type AS readmit_stay_type, r.prm_line AS readmit_prm_line,
       CAST(count(*) AS BIGINT) AS readmissions,
       CAST(count(*) FILTER (WHERE i.readmit_fromdate > i.prm_todate_case) AS BIGINT)
           AS after_discharge
FROM flags f
JOIN idx i
  ON f.member_id = i.member_id
 AND f.prm_fromdate_case IS NOT DISTINCT FROM i.prm_fromdate_case
 AND f.prm_todate_case = i.prm_todate_case
 AND f.planned_readmit_thrusnf_elig_yn IS NOT DISTINCT FROM i.planned_readmit_thrusnf_elig_yn
 AND f.plannedadmit_thrusnf_yn IS NOT DISTINCT FROM i.plannedadmit_thrusnf_yn
JOIN stays r
  ON r.member_id = i.member_id
 AND r.prm_fromdate_case IS NOT DISTINCT FROM i.readmit_fromdate
 AND r.prm_todate_case = i.readmit_todate
WHERE f.snfrm_numer_yn = 'Y'
GROUP BY r.stay_type, r.prm_line
""")
