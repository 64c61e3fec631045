"""Parsing raw claim extract lines; all lines are made up for the test."""

from claimflags.sources.claims_csv import claims_csv_rejects, claims_csv_scan

HEADER = ("﻿sequencenumber,member_id,caseadmitid,dischargestatus,prm_fromdate_case,"
          "prm_todate_case,prm_acute_transfer_to_snf_yn,prm_plannedadmit_thrusnf_elig_yn,"
          "prm_plannedadmit_thrusnf_yn,prm_readmit_potential_yn,prm_readmit_all_cause_yn,"
          "prm_readmit_all_cause_caseid,prm_admits,icddiag1,prm_line")
GOOD = "11,M1,C1,03,2018-01-01,2018-01-15,Y,N,N,Y,Y,C2,1,A150,I11a"
LINES = [
    (1, HEADER, None),
    (2, GOOD, None),
    (3, "12,\"M2\",,,2018-01-01,,N,N,N,N,N,,,x,\"P32\"\r", None),
    (4, "13,M3,C3,01,2018-01-01,2018-01-02,N,N,N,N,N,,0,A1", "field_count"),
    (5, "14,M3,C3,01,2018-01-01,2018-01-02,N,N,N,N,N,,0,A1,I31,extra", "field_count"),
    (6, "X15,M3,C3,01,2018-01-01,2018-01-02,N,N,N,N,N,,0,A1,I31", "bad_long"),
    (7, "16,M3,C3,01,2018-01-01,2018-01-02,N,N,N,N,N,,1.0,A1,I31", "bad_long"),
    (8, "17,M3,C3,01,2018-02-30,2018-01-02,N,N,N,N,N,,1,A1,I31", "bad_date"),
    (9, "99999999999999999999,M3,C3,01,2018-01-01,2018-01-02,N,N,N,N,N,,1,A1,I31", "bad_long"),
    (10, "x" * 20000, "field_count"),
]


def test_scan_and_rejects_partition_the_lines(spark):
    df = spark.createDataFrame([("f.csv", n, text) for n, text, _ in LINES],
                               "file_name string, line_number bigint, line string")
    ok = {r.line_number: r for r in claims_csv_scan(df).collect()}
    bad = {r.line_number: r.reason for r in claims_csv_rejects(df).collect()}
    assert set(ok) == {2, 3}
    assert bad == {n: reason for n, _, reason in LINES if reason}
    assert ok[2].sequencenumber == 11 and ok[2].prm_admits == 1
    assert ok[3].member_id == "M2" and ok[3].prm_line == "P32" and ok[3].caseadmitid is None
    assert ok[3].icddiag1 == "x"


def test_whitespace_integer_is_rejected(spark):
    text = "12,M2,,,2018-01-01,,N,N,N,N,N,, 3,x,P32"
    df = spark.createDataFrame([("f.csv", 3, text)],
                               "file_name string, line_number bigint, line string")
    assert [r.reason for r in claims_csv_rejects(df).collect()] == ["bad_long"]


def test_extract_files_read_with_declared_schema(spark, tmp_path):
    import pytest
    from claimflags.sources.claims_csv import read_claim_extract_files
    folder = tmp_path / "extract"
    folder.mkdir()
    plain_header = HEADER.lstrip("﻿")
    (folder / "a.csv").write_text("\n".join([plain_header, GOOD,
                                             GOOD.replace("2018-01-01", "2018-13-45")]) + "\n")
    rows = read_claim_extract_files(spark, str(folder)).collect()
    assert len(rows) == 2
    good = [r for r in rows if r._corrupt_record is None]
    assert len(good) == 1 and good[0].prm_fromdate_case.isoformat() == "2018-01-01"
    with pytest.raises(Exception):
        read_claim_extract_files(spark, str(folder), mode="FAILFAST").collect()
