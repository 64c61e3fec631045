"""Data checks as queries over a folder of input tables, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflags.operators import quality
from claimflags.plans.measure_sql import over_stages
from claimflags.plans.measure_queries import measure_plan
from claimflags.session import job_folder
from claimflags.sources.schema import MEASURE_INPUT_SCHEMAS
from claimflags.sources.storage import materialize
from claimflags.sources.tables import read_measure_inputs, read_table


def dangling_readmission_pointers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dangling_readmission_pointers(measure_plan(spark, folder).stays)


def ambiguous_readmission_pointers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ambiguous_readmission_pointers(measure_plan(spark, folder).stays)


def orphan_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_claim_lines(read_table(spark, folder, "outclaims"),
                                      read_table(spark, folder, "members"))


def duplicate_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_claim_lines(read_table(spark, folder, "outclaims"))


def claim_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.claim_column_profile(read_table(spark, folder, "outclaims"))


def claim_volume_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return quality.claim_volume_by_category(read_table(spark, folder, "outclaims"))


def input_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns and types of the four inputs, as read from the folder."""
    tables = {name: read_table(spark, folder, name) for name in MEASURE_INPUT_SCHEMAS}
    return spark.createDataFrame(
        quality.input_schema_rows(tables),
        "table_name string, column_name string, expected_type string, found_type string, "
        "ok boolean")


def input_validation_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write the validation report and return it."""
    out = job_folder(spark, "input_validation_report", run_id)
    return materialize(spark, f"{out}/report", lambda: quality.input_validation_report(
        read_measure_inputs(spark, folder)))


DANGLING_READMISSION_POINTERS_SQL = over_stages("""
SELECT s.member_id, s.prm_fromdate_case, s.prm_todate_case, s.caseadmitid,
       s.prm_readmit_all_cause_caseid, s.stay_type
FROM stays s
WHERE s.prm_readmit_all_cause_caseid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stays t WHERE t.member_id = s.member_id
                  AND t.caseadmitid = s.prm_readmit_all_cause_caseid)
""")

AMBIGUOUS_READMISSION_POINTERS_SQL = over_stages("""
SELECT s.member_id, s.prm_fromdate_case, s.prm_todate_case, s.prm_readmit_all_cause_caseid,
       CAST(count(*) AS BIGINT) AS matches
FROM stays s JOIN stays t
  ON t.member_id = s.member_id AND t.caseadmitid = s.prm_readmit_all_cause_caseid
GROUP BY s.member_id, s.prm_fromdate_case, s.prm_todate_case, s.prm_readmit_all_cause_caseid
HAVING count(*) >= 2
""")

ORPHAN_CLAIM_LINES_SQL = """
SELECT member_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE prm_line LIKE 'I%') AS BIGINT) AS inpatient_lines
FROM outclaims o
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = o.member_id)
GROUP BY member_id
"""

DUPLICATE_CLAIM_LINES_SQL = """
SELECT sequencenumber, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (member_id, caseadmitid, dischargestatus, prm_fromdate_case,
             prm_todate_case, prm_acute_transfer_to_snf_yn, prm_plannedadmit_thrusnf_elig_yn,
             prm_plannedadmit_thrusnf_yn, prm_readmit_potential_yn, prm_readmit_all_cause_yn,
             prm_readmit_all_cause_caseid, prm_admits, icddiag1, prm_line)) = 1 AS identical
FROM outclaims GROUP BY sequencenumber HAVING count(*) >= 2
"""

CLAIM_COLUMN_PROFILE_SQL = """
WITH t AS (SELECT * FROM outclaims),
cols AS (SELECT unnest(['sequencenumber','member_id','caseadmitid','dischargestatus',
    'prm_fromdate_case','prm_todate_case','prm_acute_transfer_to_snf_yn',
    'prm_plannedadmit_thrusnf_elig_yn','prm_plannedadmit_thrusnf_yn','prm_readmit_potential_yn',
    'prm_readmit_all_cause_yn','prm_readmit_all_cause_caseid','prm_admits','icddiag1',
    'prm_line']) AS column_name),
vals AS (
    SELECT c.column_name,
           CASE c.column_name
             WHEN 'sequencenumber' THEN CAST(t.sequencenumber AS VARCHAR)
             WHEN 'member_id' THEN t.member_id
             WHEN 'caseadmitid' THEN t.caseadmitid
             WHEN 'dischargestatus' THEN t.dischargestatus
             WHEN 'prm_fromdate_case' THEN CAST(t.prm_fromdate_case AS VARCHAR)
             WHEN 'prm_todate_case' THEN CAST(t.prm_todate_case AS VARCHAR)
             WHEN 'prm_acute_transfer_to_snf_yn' THEN t.prm_acute_transfer_to_snf_yn
             WHEN 'prm_plannedadmit_thrusnf_elig_yn' THEN t.prm_plannedadmit_thrusnf_elig_yn
             WHEN 'prm_plannedadmit_thrusnf_yn' THEN t.prm_plannedadmit_thrusnf_yn
             WHEN 'prm_readmit_potential_yn' THEN t.prm_readmit_potential_yn
             WHEN 'prm_readmit_all_cause_yn' THEN t.prm_readmit_all_cause_yn
             WHEN 'prm_readmit_all_cause_caseid' THEN t.prm_readmit_all_cause_caseid
             WHEN 'prm_admits' THEN CAST(t.prm_admits AS VARCHAR)
             WHEN 'icddiag1' THEN t.icddiag1
             WHEN 'prm_line' THEN t.prm_line END AS value
    FROM t CROSS JOIN cols c)
SELECT column_name, CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_rows,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values
FROM vals GROUP BY column_name
"""

CLAIM_VOLUME_BY_CATEGORY_SQL = """
SELECT prm_line, CAST(year(prm_fromdate_case) AS INTEGER) AS service_year,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT member_id) AS BIGINT) AS members,
       CAST(count(DISTINCT (member_id, caseadmitid)) FILTER (WHERE caseadmitid IS NOT NULL)
            AS BIGINT) AS cases
FROM outclaims GROUP BY prm_line, year(prm_fromdate_case)
"""

INPUT_VALIDATION_REPORT_SQL = """
WITH seq AS (SELECT sequencenumber, count(*) AS n FROM outclaims GROUP BY 1),
mem AS (SELECT member_id, count(*) AS n FROM members GROUP BY 1),
checks AS (
    SELECT 'outclaims' AS table_name, 'repeated_key' AS check_name,
           (SELECT coalesce(sum(n), 0) FROM seq WHERE n > 1) AS failing_rows
    UNION ALL SELECT 'outclaims', 'null_case_inpatient',
           (SELECT count(*) FROM outclaims WHERE prm_line LIKE 'I%' AND caseadmitid IS NULL)
    UNION ALL SELECT 'outclaims', 'null_date',
           (SELECT count(*) FROM outclaims
            WHERE prm_fromdate_case IS NULL OR prm_todate_case IS NULL)
    UNION ALL SELECT 'outclaims', 'from_after_to',
           (SELECT count(*) FROM outclaims WHERE prm_fromdate_case > prm_todate_case)
    UNION ALL SELECT 'outclaims', 'bad_flag',
           (SELECT count(*) FROM outclaims
            WHERE coalesce(prm_acute_transfer_to_snf_yn NOT IN ('Y', 'N'), false)
               OR coalesce(prm_plannedadmit_thrusnf_elig_yn NOT IN ('Y', 'N'), false)
               OR coalesce(prm_plannedadmit_thrusnf_yn NOT IN ('Y', 'N'), false)
               OR coalesce(prm_readmit_potential_yn NOT IN ('Y', 'N'), false)
               OR coalesce(prm_readmit_all_cause_yn NOT IN ('Y', 'N'), false))
    UNION ALL SELECT 'outclaims', 'null_diagnosis',
           (SELECT count(*) FROM outclaims WHERE icddiag1 IS NULL)
    UNION ALL SELECT 'members', 'null_dob', (SELECT count(*) FROM members WHERE dob IS NULL)
    UNION ALL SELECT 'members', 'repeated_member',
           (SELECT coalesce(sum(n), 0) FROM mem WHERE n > 1)
    UNION ALL SELECT 'member_time', 'bad_coverage',
           (SELECT count(*) FROM member_time
            WHERE cover_medical IS NULL OR cover_medical NOT IN ('Y', 'N'))
    UNION ALL SELECT 'member_time', 'padded_member_id',
           (SELECT count(*) FROM member_time
            WHERE member_id <> regexp_replace(member_id, '^\\s+|\\s+$', '', 'g'))
    UNION ALL SELECT 'member_time', 'repeated_row',
           (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM member_time))
            FROM member_time)
    UNION ALL SELECT 'exclusion_codes', 'repeated_row',
           (SELECT count(*) - (SELECT count(DISTINCT code) + max(CASE WHEN code IS NULL
                                THEN 1 ELSE 0 END) FROM exclusion_codes)
            FROM exclusion_codes)
),
totals AS (
    SELECT 'outclaims' AS table_name, (SELECT count(*) FROM outclaims) AS total_rows
    UNION ALL SELECT 'members', (SELECT count(*) FROM members)
    UNION ALL SELECT 'member_time', (SELECT count(*) FROM member_time)
    UNION ALL SELECT 'exclusion_codes', (SELECT count(*) FROM exclusion_codes)
)
SELECT c.table_name, c.check_name, CAST(c.failing_rows AS BIGINT) AS failing_rows,
       CAST(t.total_rows AS BIGINT) AS total_rows
FROM checks c JOIN totals t ON c.table_name = t.table_name
"""
