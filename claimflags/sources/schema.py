"""Declared schemas of the measure's inputs and outputs.

Inputs are never read with an inferred schema: the claim extract loader and
the column checks use these declarations.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 claim line columns, in extract file order.
CLAIM_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sequencenumber", T.LongType()),
    ("member_id", T.StringType()),
    ("caseadmitid", T.StringType()),
    ("dischargestatus", T.StringType()),
    ("prm_fromdate_case", T.DateType()),
    ("prm_todate_case", T.DateType()),
    ("prm_acute_transfer_to_snf_yn", T.StringType()),
    ("prm_plannedadmit_thrusnf_elig_yn", T.StringType()),
    ("prm_plannedadmit_thrusnf_yn", T.StringType()),
    ("prm_readmit_potential_yn", T.StringType()),
    ("prm_readmit_all_cause_yn", T.StringType()),
    ("prm_readmit_all_cause_caseid", T.StringType()),
    ("prm_admits", T.LongType()),
    ("icddiag1", T.StringType()),
    ("prm_line", T.StringType()),
]

CLAIM_COLUMN_NAMES = [name for name, _ in CLAIM_COLUMNS]

# The five Y/N flag columns of a claim line.
CLAIM_FLAG_COLUMNS = [
    "prm_acute_transfer_to_snf_yn",
    "prm_plannedadmit_thrusnf_elig_yn",
    "prm_plannedadmit_thrusnf_yn",
    "prm_readmit_potential_yn",
    "prm_readmit_all_cause_yn",
]


def _struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


OUTCLAIMS_SCHEMA = _struct(CLAIM_COLUMNS)
MEMBERS_SCHEMA = _struct([("member_id", T.StringType()), ("dob", T.DateType())])
MEMBER_TIME_SCHEMA = _struct([
    ("member_id", T.StringType()),
    ("elig_month", T.DateType()),
    ("cover_medical", T.StringType()),
])
EXCLUSION_CODES_SCHEMA = _struct([("code", T.StringType())])

# Required input columns and types, by table, in the names the tables use.
MEASURE_INPUT_SCHEMAS: dict[str, T.StructType] = {
    "outclaims": OUTCLAIMS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "member_time": MEMBER_TIME_SCHEMA,
    "exclusion_codes": EXCLUSION_CODES_SCHEMA,
}

CLAIM_UPDATES_SCHEMA = _struct(
    [("update_id", T.LongType()),
     ("received_at", T.TimestampType()),
     ("change_type", T.StringType())] + CLAIM_COLUMNS)

CLAIMS_CSV_SCHEMA = _struct([
    ("file_name", T.StringType()),
    ("line_number", T.LongType()),
    ("line", T.StringType()),
])

DECORATION_SCHEMA = _struct([
    ("sequencenumber", T.LongType()),
    ("snfrm_numer_yn", T.StringType()),
    ("snfrm_denom_yn", T.StringType()),
])
