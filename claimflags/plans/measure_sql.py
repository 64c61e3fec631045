"""Reference SQL of the measure's stages, for checking the Spark plans.

Written for DuckDB over views named after the input tables. It follows the
measure's definition literally: the post-acute counts come from pairing
each index row with all of the member's SNF and rehab starts and summing,
and coverage from a range join, so it checks the closed-form counts and
day-expanded joins of the Spark plans independently.
"""

# Shared stages: stays, index stays, starts, profile, coverage, flags,
# SNF cases and attribution.
MEASURE_STAGES_SQL = """
WITH birth AS (
    SELECT member_id, min(dob) AS dob FROM members GROUP BY member_id
),
codes AS (
    SELECT DISTINCT code FROM exclusion_codes
),
candidates AS (
    SELECT o.*,
           CASE WHEN c.code IS NULL THEN 'N' ELSE 'Y' END AS ip_denom_exclusion_yn,
           CASE WHEN o.prm_line IN ('I11b', 'I11c') THEN 'IP_Rehab'
                WHEN o.prm_line = 'I31' THEN 'SNF'
                ELSE 'IP_Acute' END AS stay_type
    FROM outclaims o
    JOIN birth b ON o.member_id = b.member_id
    LEFT JOIN codes c ON o.icddiag1 = c.code
    WHERE o.prm_line LIKE 'I%' AND (o.prm_todate_case - b.dob) >= 23742
),
stays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY member_id, prm_fromdate_case, prm_todate_case
            ORDER BY prm_admits DESC NULLS LAST, sequencenumber) AS rn
        FROM candidates)
    WHERE rn = 1
),
link AS (
    SELECT s.*, t.prm_fromdate_case AS readmit_fromdate, t.prm_todate_case AS readmit_todate,
           t.prm_plannedadmit_thrusnf_elig_yn AS planned_readmit_thrusnf_elig_yn,
           t.prm_plannedadmit_thrusnf_yn AS plannedadmit_thrusnf_yn
    FROM stays s
    LEFT JOIN stays t
      ON s.member_id = t.member_id AND s.prm_readmit_all_cause_caseid = t.caseadmitid
),
idx AS (
    SELECT *, prm_todate_case AS risk_window_start,
           CAST(prm_todate_case + 30 AS DATE) AS risk_window_end
    FROM link
    WHERE stay_type = 'IP_Acute' AND prm_acute_transfer_to_snf_yn = 'Y'
),
snf AS (
    SELECT member_id, prm_fromdate_case AS snf_fromdate,
           CAST(max(CASE WHEN dischargestatus IN ('07', '20') THEN 1 ELSE 0 END) AS INTEGER)
               AS snf_exclusion
    FROM stays WHERE stay_type = 'SNF'
    GROUP BY member_id, prm_fromdate_case
),
rehab AS (
    SELECT DISTINCT member_id, prm_fromdate_case AS rehab_fromdate
    FROM stays WHERE stay_type = 'IP_Rehab'
),
profile AS (
    SELECT i.member_id, i.caseadmitid, i.prm_fromdate_case, i.prm_todate_case,
           i.planned_readmit_thrusnf_elig_yn, i.plannedadmit_thrusnf_yn,
           i.prm_readmit_potential_yn, i.prm_readmit_all_cause_yn, i.ip_denom_exclusion_yn,
           CAST(sum(CASE WHEN s.snf_fromdate BETWEEN i.risk_window_start AND i.risk_window_end
                    THEN 1 ELSE 0 END) AS BIGINT) AS count_snf_in_risk_window,
           CAST(sum(CASE WHEN r.rehab_fromdate BETWEEN i.risk_window_start AND i.risk_window_end
                    THEN 1 ELSE 0 END) AS BIGINT) AS count_rehab_in_risk_window,
           CAST(sum(s.snf_exclusion) AS BIGINT) AS snf_exclusion
    FROM idx i
    LEFT JOIN snf s ON i.member_id = s.member_id
    LEFT JOIN rehab r ON i.member_id = r.member_id
    GROUP BY i.member_id, i.caseadmitid, i.prm_fromdate_case, i.prm_todate_case,
             i.planned_readmit_thrusnf_elig_yn, i.plannedadmit_thrusnf_yn,
             i.prm_readmit_potential_yn, i.prm_readmit_all_cause_yn, i.ip_denom_exclusion_yn
),
covered AS (
    SELECT DISTINCT member_id, elig_month FROM member_time WHERE cover_medical = 'Y'
),
windows AS (
    SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
           CAST(date_trunc('month', prm_todate_case - INTERVAL 12 MONTH) AS DATE) AS window_begin,
           last_day(CAST(prm_todate_case + 30 AS DATE)) AS window_end
    FROM idx
),
enrollment AS (
    SELECT w.member_id, w.caseadmitid, w.prm_fromdate_case, w.prm_todate_case,
           CAST(count(c.elig_month) AS BIGINT) AS enrollment_count
    FROM windows w
    LEFT JOIN covered c
      ON w.member_id = c.member_id AND c.elig_month BETWEEN w.window_begin AND w.window_end
    GROUP BY w.member_id, w.caseadmitid, w.prm_fromdate_case, w.prm_todate_case
),
enrolled AS (
    SELECT * FROM enrollment WHERE enrollment_count >= 13
),
conditions AS (
    SELECT p.*,
           coalesce(p.prm_readmit_potential_yn = 'Y', false) AS holds_potential,
           coalesce(p.ip_denom_exclusion_yn = 'N', false) AS holds_diagnosis,
           coalesce(p.count_snf_in_risk_window <= 1, false) AS holds_snf_count,
           coalesce(p.count_rehab_in_risk_window = 0, false) AS holds_rehab,
           coalesce(p.snf_exclusion = 0, false) AS holds_snf_status,
           e.enrollment_count IS NOT NULL AS holds_enrollment
    FROM profile p
    LEFT JOIN enrolled e
      ON p.member_id = e.member_id AND p.caseadmitid = e.caseadmitid
     AND p.prm_fromdate_case = e.prm_fromdate_case AND p.prm_todate_case = e.prm_todate_case
),
flags AS (
    SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
           planned_readmit_thrusnf_elig_yn, plannedadmit_thrusnf_yn,
           CASE WHEN holds_potential AND holds_diagnosis AND holds_snf_count AND holds_rehab
                     AND holds_snf_status AND holds_enrollment
                     AND prm_readmit_all_cause_yn = 'Y'
                     AND planned_readmit_thrusnf_elig_yn = 'Y' AND plannedadmit_thrusnf_yn = 'N'
                THEN 'Y' ELSE 'N' END AS snfrm_numer_yn,
           CASE WHEN holds_potential AND holds_diagnosis AND holds_snf_count AND holds_rehab
                     AND holds_snf_status AND holds_enrollment
                THEN 'Y' ELSE 'N' END AS snfrm_denom_yn
    FROM conditions
),
snf_cases AS (
    SELECT DISTINCT member_id, caseadmitid, prm_fromdate_case, prm_todate_case
    FROM outclaims WHERE prm_line = 'I31'
),
attribution AS (
    SELECT c.member_id, c.caseadmitid,
           CASE WHEN bool_or(f.snfrm_numer_yn = 'Y') THEN 'Y' ELSE 'N' END AS snfrm_numer_yn,
           CASE WHEN bool_or(f.snfrm_denom_yn = 'Y') THEN 'Y' ELSE 'N' END AS snfrm_denom_yn
    FROM snf_cases c
    JOIN flags f
      ON c.member_id = f.member_id
     AND c.prm_fromdate_case BETWEEN f.prm_todate_case AND CAST(f.prm_todate_case + 1 AS DATE)
    GROUP BY c.member_id, c.caseadmitid
),
decorated AS (
    SELECT o.sequencenumber,
           coalesce(a.snfrm_numer_yn, 'N') AS snfrm_numer_yn,
           coalesce(a.snfrm_denom_yn, 'N') AS snfrm_denom_yn
    FROM outclaims o
    LEFT JOIN attribution a ON o.member_id = a.member_id AND o.caseadmitid = a.caseadmitid
)
"""


def over_stages(select: str) -> str:
    """A full statement: the shared stages followed by ``select``."""
    return MEASURE_STAGES_SQL + select


STAY_TYPE_CLASSIFY_SQL = """
SELECT DISTINCT sequencenumber, prm_line,
       CASE WHEN prm_line IN ('I11b', 'I11c') THEN 'IP_Rehab'
            WHEN prm_line = 'I31' THEN 'SNF' ELSE 'IP_Acute' END AS stay_type
FROM outclaims WHERE prm_line LIKE 'I%'
"""

AGE_AT_DISCHARGE_SQL = """
WITH birth AS (SELECT member_id, min(dob) AS dob FROM members GROUP BY member_id)
SELECT DISTINCT o.sequencenumber, o.member_id, b.dob, o.prm_todate_case,
       CAST(o.prm_todate_case - b.dob AS INTEGER) AS age_days,
       coalesce((o.prm_todate_case - b.dob) >= 23742, false) AS meets_age
FROM outclaims o JOIN birth b ON o.member_id = b.member_id
WHERE o.prm_line LIKE 'I%'
"""

DIAGNOSIS_EXCLUSION_SQL = """
SELECT DISTINCT o.sequencenumber, o.icddiag1,
       CASE WHEN EXISTS (SELECT 1 FROM exclusion_codes c WHERE c.code = o.icddiag1)
            THEN 'Y' ELSE 'N' END AS ip_denom_exclusion_yn
FROM outclaims o WHERE o.prm_line LIKE 'I%'
"""

INPATIENT_STAYS_SQL = over_stages("""
SELECT member_id, prm_fromdate_case, prm_todate_case, sequencenumber, caseadmitid,
       dischargestatus, prm_acute_transfer_to_snf_yn, prm_plannedadmit_thrusnf_elig_yn,
       prm_plannedadmit_thrusnf_yn, prm_readmit_potential_yn, prm_readmit_all_cause_yn,
       prm_readmit_all_cause_caseid, prm_admits, icddiag1, prm_line,
       ip_denom_exclusion_yn, stay_type
FROM stays
""")

READMISSION_LINK_SQL = over_stages("""
SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
       prm_readmit_all_cause_caseid, readmit_fromdate, readmit_todate,
       planned_readmit_thrusnf_elig_yn, plannedadmit_thrusnf_yn
FROM link
""")

INDEX_STAYS_SQL = over_stages("""
SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case, readmit_fromdate,
       readmit_todate, planned_readmit_thrusnf_elig_yn, plannedadmit_thrusnf_yn,
       dischargestatus, prm_readmit_potential_yn, prm_readmit_all_cause_yn,
       ip_denom_exclusion_yn, risk_window_start, risk_window_end
FROM idx
""")

SNF_START_DATES_SQL = over_stages("SELECT member_id, snf_fromdate, snf_exclusion FROM snf")

REHAB_START_DATES_SQL = over_stages("SELECT member_id, rehab_fromdate FROM rehab")

POST_ACUTE_PROFILE_SQL = over_stages("""
SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
       planned_readmit_thrusnf_elig_yn, plannedadmit_thrusnf_yn, prm_readmit_potential_yn,
       prm_readmit_all_cause_yn, ip_denom_exclusion_yn, count_snf_in_risk_window,
       count_rehab_in_risk_window, snf_exclusion
FROM profile
""")

COVERED_MONTHS_SQL = """
SELECT DISTINCT member_id, elig_month FROM member_time WHERE cover_medical = 'Y'
"""

ENROLLMENT_WINDOW_SQL = over_stages("""
SELECT DISTINCT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
       window_begin, window_end
FROM windows
""")

CONTINUOUS_ENROLLMENT_SQL = over_stages("""
SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case, enrollment_count
FROM enrolled
""")

MEASURE_FLAGS_SQL = over_stages("""
SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
       planned_readmit_thrusnf_elig_yn, plannedadmit_thrusnf_yn, snfrm_numer_yn, snfrm_denom_yn
FROM flags
""")

SNF_CASES_SQL = """
SELECT DISTINCT member_id, caseadmitid, prm_fromdate_case, prm_todate_case
FROM outclaims WHERE prm_line = 'I31'
"""

SNF_ATTRIBUTION_SQL = over_stages("""
SELECT member_id, caseadmitid, snfrm_numer_yn, snfrm_denom_yn FROM attribution
""")

SNFRM_DECORATE_SQL = over_stages("""
SELECT sequencenumber, snfrm_numer_yn, snfrm_denom_yn FROM decorated
""")

MEMBER_BIRTH_DATES_SQL = """
SELECT member_id, min(dob) AS dob, CAST(count(DISTINCT dob) AS INTEGER) AS dob_values
FROM members GROUP BY member_id
"""

STAY_ADMIT_TIES_SQL = over_stages("""
, lines AS (SELECT DISTINCT member_id, prm_fromdate_case, prm_todate_case, prm_admits,
                   sequencenumber FROM candidates),
top AS (SELECT member_id, prm_fromdate_case, prm_todate_case, max(prm_admits) AS top_admits,
               bool_and(prm_admits IS NULL) AS all_null
        FROM lines GROUP BY 1, 2, 3)
SELECT l.member_id, l.prm_fromdate_case, l.prm_todate_case,
       CAST(count(*) AS BIGINT) AS tied_lines, min(l.sequencenumber) AS chosen_sequencenumber
FROM lines l JOIN top t
  ON l.member_id = t.member_id
 AND l.prm_fromdate_case IS NOT DISTINCT FROM t.prm_fromdate_case
 AND l.prm_todate_case IS NOT DISTINCT FROM t.prm_todate_case
WHERE (t.all_null AND l.prm_admits IS NULL) OR l.prm_admits = t.top_admits
GROUP BY l.member_id, l.prm_fromdate_case, l.prm_todate_case
HAVING count(*) >= 2
""").replace("\n)\n\n, lines AS", "\n),\nlines AS")

MULTI_DATED_COVERAGE_MONTHS_SQL = """
SELECT member_id, CAST(date_trunc('month', elig_month) AS DATE) AS coverage_month,
       CAST(count(DISTINCT elig_month) AS BIGINT) AS covered_dates
FROM member_time WHERE cover_medical = 'Y'
GROUP BY 1, 2 HAVING count(DISTINCT elig_month) >= 2
"""

DENOMINATOR_EXCLUSION_REASONS_SQL = over_stages("""
SELECT member_id, caseadmitid, prm_fromdate_case, prm_todate_case,
       planned_readmit_thrusnf_elig_yn, plannedadmit_thrusnf_yn,
       NOT holds_potential AS fails_potential, NOT holds_diagnosis AS fails_diagnosis,
       NOT holds_snf_count AS fails_snf_count, NOT holds_rehab AS fails_rehab,
       NOT holds_snf_status AS fails_snf_status, NOT holds_enrollment AS fails_enrollment,
       CASE WHEN holds_potential AND holds_diagnosis AND holds_snf_count AND holds_rehab
                 AND holds_snf_status AND holds_enrollment THEN 'Y' ELSE 'N' END
           AS snfrm_denom_yn
FROM conditions
""")

EXCLUSION_WATERFALL_SQL = over_stages("""
, steps AS (
    SELECT 0 AS step, 'index_stays' AS step_name, count(*) AS n FROM conditions
    UNION ALL SELECT 1, 'potential', count(*) FILTER (WHERE holds_potential) FROM conditions
    UNION ALL SELECT 2, 'diagnosis', count(*) FILTER (WHERE holds_potential AND holds_diagnosis)
              FROM conditions
    UNION ALL SELECT 3, 'snf_count', count(*) FILTER (WHERE holds_potential AND holds_diagnosis
              AND holds_snf_count) FROM conditions
    UNION ALL SELECT 4, 'rehab', count(*) FILTER (WHERE holds_potential AND holds_diagnosis
              AND holds_snf_count AND holds_rehab) FROM conditions
    UNION ALL SELECT 5, 'snf_status', count(*) FILTER (WHERE holds_potential AND holds_diagnosis
              AND holds_snf_count AND holds_rehab AND holds_snf_status) FROM conditions
    UNION ALL SELECT 6, 'enrollment', count(*) FILTER (WHERE holds_potential AND holds_diagnosis
              AND holds_snf_count AND holds_rehab AND holds_snf_status AND holds_enrollment)
              FROM conditions
    UNION ALL SELECT 7, 'numerator', count(*) FILTER (WHERE snfrm_numer_yn = 'Y') FROM flags
)
SELECT CAST(step AS INTEGER) AS step, step_name, CAST(n AS BIGINT) AS remaining_rows FROM steps
""").replace("\n)\n\n, steps AS", "\n),\nsteps AS")


def over_claims(claims_sql: str, select: str) -> str:
    """The measure stages over the claim lines ``claims_sql`` instead of ``outclaims``."""
    stages = MEASURE_STAGES_SQL.replace("outclaims", "claim_lines")
    return f"WITH claim_lines AS ({claims_sql})\nSELECT * FROM ({stages}{select})"


SNFRM_DECORATED_CLAIMS_SQL = over_stages("""
SELECT o.sequencenumber, o.member_id, o.caseadmitid, o.dischargestatus, o.prm_fromdate_case,
       o.prm_todate_case, o.prm_acute_transfer_to_snf_yn, o.prm_plannedadmit_thrusnf_elig_yn,
       o.prm_plannedadmit_thrusnf_yn, o.prm_readmit_potential_yn, o.prm_readmit_all_cause_yn,
       o.prm_readmit_all_cause_caseid, o.prm_admits, o.icddiag1, o.prm_line,
       coalesce(a.snfrm_numer_yn, 'N') AS snfrm_numer_yn,
       coalesce(a.snfrm_denom_yn, 'N') AS snfrm_denom_yn
FROM outclaims o
LEFT JOIN attribution a ON o.member_id = a.member_id AND o.caseadmitid = a.caseadmitid
""")

MULTIPLIED_COUNT_EFFECTS_SQL = over_stages("""
SELECT * FROM (
    SELECT member_id, prm_fromdate_case, prm_todate_case,
           CASE WHEN bool_or(denom) THEN 'Y' ELSE 'N' END AS snfrm_denom_yn,
           CASE WHEN bool_or(denom AND readmitted) THEN 'Y' ELSE 'N' END AS snfrm_numer_yn,
           CASE WHEN bool_or(single) THEN 'Y' ELSE 'N' END AS single_denom_yn,
           CASE WHEN bool_or(single AND readmitted) THEN 'Y' ELSE 'N' END AS single_numer_yn
    FROM (
        SELECT c.*,
               holds_potential AND holds_diagnosis AND holds_rehab AND holds_snf_status
                   AND holds_snf_count AND holds_enrollment AS denom,
               holds_potential AND holds_diagnosis AND holds_rehab AND holds_snf_status
                   AND caseadmitid IS NOT NULL AND prm_fromdate_case IS NOT NULL
                   AND (SELECT count(*) FROM snf s WHERE s.member_id = c.member_id
                        AND s.snf_fromdate BETWEEN c.prm_todate_case AND c.prm_todate_case + 30) <= 1
                   AND (SELECT count(DISTINCT date_trunc('month', m.elig_month)) FROM covered m
                        WHERE m.member_id = c.member_id AND m.elig_month BETWEEN
                              date_trunc('month', c.prm_todate_case - INTERVAL 12 MONTH)
                              AND last_day(CAST(c.prm_todate_case + 30 AS DATE))) >= 13 AS single,
               coalesce(prm_readmit_all_cause_yn = 'Y' AND planned_readmit_thrusnf_elig_yn = 'Y'
                        AND plannedadmit_thrusnf_yn = 'N', false) AS readmitted
        FROM conditions c)
    GROUP BY member_id, prm_fromdate_case, prm_todate_case)
WHERE snfrm_denom_yn <> single_denom_yn OR snfrm_numer_yn <> single_numer_yn
""")

READMISSION_COLUMNS_FROM_DATES_SQL = over_stages("""
, acute AS (SELECT * FROM stays WHERE stay_type = 'IP_Acute'),
followed AS (
    SELECT a.member_id, a.prm_fromdate_case, a.prm_todate_case, a.caseadmitid,
           b.caseadmitid AS next_case, b.prm_fromdate_case AS next_start,
           row_number() OVER (PARTITION BY a.member_id, a.prm_fromdate_case, a.prm_todate_case
                              ORDER BY b.prm_fromdate_case, b.prm_todate_case) AS place
    FROM acute a LEFT JOIN acute b
      ON a.member_id = b.member_id AND a.sequencenumber <> b.sequencenumber
     AND b.prm_fromdate_case BETWEEN a.prm_todate_case AND CAST(a.prm_todate_case + 30 AS DATE)
)
SELECT member_id, prm_fromdate_case, prm_todate_case, caseadmitid,
       CASE WHEN EXISTS (SELECT 1 FROM snf_cases c WHERE c.member_id = f.member_id
                         AND c.prm_fromdate_case BETWEEN f.prm_todate_case
                                                     AND CAST(f.prm_todate_case + 1 AS DATE))
            THEN 'Y' ELSE 'N' END AS prm_acute_transfer_to_snf_yn,
       CASE WHEN next_start IS NULL THEN 'N' ELSE 'Y' END AS prm_readmit_all_cause_yn,
       next_case AS prm_readmit_all_cause_caseid, next_start AS readmit_fromdate
FROM followed f WHERE place = 1
""").replace("\n)\n\n, acute AS", "\n),\nacute AS")
