"""Claim updates and written tables as jobs over a folder of input tables.

Jobs that must write a table put it in a run folder under the session's
checkpoint root and return it read back; each step writes once, so a
re-run of the same run resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflags.functions import never_broadcast
from claimflags.operators import drift, reports, updates
from claimflags.plans.measure import MeasurePlan
from claimflags.plans.measure_sql import over_claims
from claimflags.plans.release import release_measure
from claimflags.session import job_folder
from claimflags.sources.schema import CLAIM_COLUMN_NAMES
from claimflags.sources.storage import materialize
from claimflags.sources.tables import read_measure_inputs, read_table


def _claim_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "claim_updates")


def members_to_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return updates.members_to_refresh(read_table(spark, folder, "outclaims"),
                                      _claim_updates(spark, folder))


def claim_updates_merge(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write the merged claims table and return it."""
    out = job_folder(spark, "claim_updates_merge", run_id)
    return materialize(spark, f"{out}/claims", lambda: updates.merge_claim_updates(
        read_table(spark, folder, "outclaims"), _claim_updates(spark, folder)))


def flag_changes_after_updates(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_measure_inputs(spark, folder)
    merged = claim_updates_merge(spark, folder)
    before = MeasurePlan(inputs).decorate().distinct()
    after = MeasurePlan(inputs.replace(outclaims=merged)).decorate()
    return updates.flag_changes(before, after)


def measure_drift_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """How the claim updates shift the measure's counts, by exclusion reason.

    Members that no update touches keep their statuses, so only the others are measured again.
    """
    out = job_folder(spark, "measure_drift_report", run_id)
    inputs, ups = read_measure_inputs(spark, folder), _claim_updates(spark, folder)
    before = materialize(spark, f"{out}/before", lambda: drift.stay_progress(MeasurePlan(inputs).conditions))
    touched = materialize(spark, f"{out}/members", lambda: updates.members_to_refresh(inputs.outclaims, ups))
    merged = materialize(spark, f"{out}/claims", lambda: updates.merge_claim_updates(inputs.outclaims, ups))
    anew = drift.stay_progress(MeasurePlan(updates.restrict_to_members(
        inputs.replace(outclaims=merged), touched, ups)).conditions)
    return drift.measure_drift(before, anew.unionByName(before.join(never_broadcast(touched), "member_id", "left_anti")))


def measure_release_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Take in extract files and corrections, recompute the measure and publish all its tables; return the flags."""
    releases, run = job_folder(spark, "releases", run_id).rsplit("/", 1)
    return release_measure(spark, read_measure_inputs(spark, folder), read_table(spark, folder, "claims_csv"),
                           _claim_updates(spark, folder), releases, run)


def rate_restatement_history(spark: SparkSession, folder: str,
                             run_id: str | None = None) -> DataFrame:
    """How late updates restate each year's rate from one year-end report to the next."""
    out = job_folder(spark, "rate_restatement_history", run_id)
    inputs, ups = read_measure_inputs(spark, folder), _claim_updates(spark, folder)
    years = updates.received_years(ups)
    if not years:
        return spark.createDataFrame([], "as_of date, snf_year int, denominator_cases long, "
                                         "numerator_cases long, readmission_rate double, "
                                         "rate_change double")
    known = updates.inputs_at_year_ends(inputs, ups, years)
    plan = MeasurePlan(known.replace(
        outclaims=materialize(spark, f"{out}/claims", lambda: known.outclaims)))
    rates = materialize(spark, f"{out}/cases", lambda: reports.attributed_with_start(
        plan.snf_attribution, plan.snf_cases))
    return reports.restated_rates(rates)


def snfrm_incremental_refresh(spark: SparkSession, folder: str,
                              run_id: str | None = None) -> DataFrame:
    """Refresh the flag table for the members the claim updates touch.

    Steps, each written once under the run folder: the flag table before
    the updates, the merged claims, the affected members, and the refreshed
    flag table (previous rows of unaffected members plus the recomputed
    rows of affected ones).
    """
    out = job_folder(spark, "snfrm_incremental_refresh", run_id)
    inputs = read_measure_inputs(spark, folder)
    ups = _claim_updates(spark, folder)
    previous = materialize(spark, f"{out}/flags_before",
                           lambda: MeasurePlan(inputs).decorate().distinct())
    merged = materialize(spark, f"{out}/claims_after",
                         lambda: updates.merge_claim_updates(inputs.outclaims, ups))
    affected = materialize(spark, f"{out}/affected_members",
                           lambda: updates.members_to_refresh(inputs.outclaims, ups))
    return materialize(spark, f"{out}/flags_after", lambda: updates.refresh_flags(
        previous, merged, inputs, affected, ups))


def snfrm_decorated_claims(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write the claim lines with both measure flags attached.

    Lines are joined to their flags by case in one pass, so repeated lines
    carry identical flags and the row count equals the input's.
    """
    out = job_folder(spark, "snfrm_decorated_claims", run_id)
    inputs = read_measure_inputs(spark, folder)
    return materialize(spark, f"{out}/decorated_claims",
                       lambda: MeasurePlan(inputs).decorate(CLAIM_COLUMN_NAMES))


MEMBERS_TO_REFRESH_SQL = """
WITH u AS (SELECT DISTINCT update_id, sequencenumber, member_id FROM claim_updates),
o AS (SELECT DISTINCT sequencenumber, member_id FROM outclaims),
a AS (
    SELECT o.member_id, u.update_id FROM u JOIN o ON u.sequencenumber = o.sequencenumber
    UNION SELECT member_id, update_id FROM u WHERE member_id IS NOT NULL
)
SELECT member_id, CAST(count(DISTINCT update_id) AS BIGINT) AS updates FROM a GROUP BY member_id
"""

CLAIM_UPDATES_MERGE_SQL = """
WITH u AS (SELECT DISTINCT * FROM claim_updates),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sequencenumber
                          ORDER BY received_at DESC, update_id DESC) AS rn FROM u)
    WHERE rn = 1
),
base AS (SELECT DISTINCT * FROM outclaims)
SELECT sequencenumber, member_id, caseadmitid, dischargestatus, prm_fromdate_case,
       prm_todate_case, prm_acute_transfer_to_snf_yn, prm_plannedadmit_thrusnf_elig_yn,
       prm_plannedadmit_thrusnf_yn, prm_readmit_potential_yn, prm_readmit_all_cause_yn,
       prm_readmit_all_cause_caseid, prm_admits, icddiag1, prm_line
FROM base WHERE sequencenumber NOT IN (SELECT sequencenumber FROM latest)
UNION ALL
SELECT sequencenumber, member_id, caseadmitid, dischargestatus, prm_fromdate_case,
       prm_todate_case, prm_acute_transfer_to_snf_yn, prm_plannedadmit_thrusnf_elig_yn,
       prm_plannedadmit_thrusnf_yn, prm_readmit_potential_yn, prm_readmit_all_cause_yn,
       prm_readmit_all_cause_caseid, prm_admits, icddiag1, prm_line
FROM latest WHERE change_type <> 'void'
"""


def claims_csv_scan(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Load well-formed extract lines; write them and the quarantine table."""
    from claimflags.sources import claims_csv
    out = job_folder(spark, "claims_csv_scan", run_id)
    lines = read_table(spark, folder, "claims_csv")
    materialize(spark, f"{out}/rejects", lambda: claims_csv.claims_csv_rejects(lines))
    return materialize(spark, f"{out}/claims", lambda: claims_csv.claims_csv_scan(lines))


def claims_csv_rejects(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write and return the quarantine table of malformed extract lines."""
    from claimflags.sources import claims_csv
    out = job_folder(spark, "claims_csv_rejects", run_id)
    lines = read_table(spark, folder, "claims_csv")
    return materialize(spark, f"{out}/rejects", lambda: claims_csv.claims_csv_rejects(lines))


SNFRM_INCREMENTAL_REFRESH_SQL = over_claims(CLAIM_UPDATES_MERGE_SQL, """
SELECT sequencenumber, snfrm_numer_yn, snfrm_denom_yn FROM decorated
""")

_FLAGS_BEFORE_SQL = over_claims("SELECT * FROM outclaims", """
SELECT DISTINCT sequencenumber, snfrm_numer_yn, snfrm_denom_yn FROM decorated
""")

FLAG_CHANGES_AFTER_UPDATES_SQL = f"""
SELECT coalesce(b.sequencenumber, a.sequencenumber) AS sequencenumber,
       b.snfrm_numer_yn AS numer_before, b.snfrm_denom_yn AS denom_before,
       a.snfrm_numer_yn AS numer_after, a.snfrm_denom_yn AS denom_after
FROM ({_FLAGS_BEFORE_SQL}) b
FULL OUTER JOIN ({SNFRM_INCREMENTAL_REFRESH_SQL}) a ON b.sequencenumber = a.sequencenumber
WHERE b.sequencenumber IS NULL OR a.sequencenumber IS NULL
   OR b.snfrm_numer_yn IS DISTINCT FROM a.snfrm_numer_yn
   OR b.snfrm_denom_yn IS DISTINCT FROM a.snfrm_denom_yn
"""

_CSV_FIELDS_SQL = r"""
WITH body AS (
    SELECT file_name, line_number, line,
           list_transform(string_split(regexp_replace(line, '\r$', ''), ','),
                          lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
    FROM claims_csv WHERE line_number <> 1
),
checked AS (
    SELECT *,
           CASE WHEN len(f) <> 15 THEN 'field_count'
                WHEN NOT ((f[1] = '' OR (regexp_matches(f[1], '^-?[0-9]+$')
                                         AND try_cast(f[1] AS BIGINT) IS NOT NULL))
                      AND (f[13] = '' OR (regexp_matches(f[13], '^-?[0-9]+$')
                                          AND try_cast(f[13] AS BIGINT) IS NOT NULL)))
                     THEN 'bad_long'
                WHEN NOT ((f[5] = '' OR (regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                         AND try_strptime(f[5], '%Y-%m-%d') IS NOT NULL))
                      AND (f[6] = '' OR (regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                         AND try_strptime(f[6], '%Y-%m-%d') IS NOT NULL)))
                     THEN 'bad_date'
           END AS reason
    FROM body
)
"""

CLAIMS_CSV_SCAN_SQL = _CSV_FIELDS_SQL + """
SELECT file_name, line_number, CAST(nullif(f[1], '') AS BIGINT) AS sequencenumber,
       nullif(f[2], '') AS member_id, nullif(f[3], '') AS caseadmitid,
       nullif(f[4], '') AS dischargestatus, CAST(nullif(f[5], '') AS DATE) AS prm_fromdate_case,
       CAST(nullif(f[6], '') AS DATE) AS prm_todate_case,
       nullif(f[7], '') AS prm_acute_transfer_to_snf_yn,
       nullif(f[8], '') AS prm_plannedadmit_thrusnf_elig_yn,
       nullif(f[9], '') AS prm_plannedadmit_thrusnf_yn,
       nullif(f[10], '') AS prm_readmit_potential_yn, nullif(f[11], '') AS prm_readmit_all_cause_yn,
       nullif(f[12], '') AS prm_readmit_all_cause_caseid,
       CAST(nullif(f[13], '') AS BIGINT) AS prm_admits, nullif(f[14], '') AS icddiag1,
       nullif(f[15], '') AS prm_line
FROM checked WHERE reason IS NULL
"""

CLAIMS_CSV_REJECTS_SQL = _CSV_FIELDS_SQL + """
SELECT file_name, line_number, reason, line FROM checked WHERE reason IS NOT NULL
"""
