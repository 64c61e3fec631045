"""Registered queries over a folder of made-up histories, with results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimflags.operators import reports
from claimflags.operators.stays import STAY_KEY
from claimflags.plans import estimate_queries, measure_queries, quality_queries, report_queries
from claimflags.sources.claims_csv import classify_claim_lines
from tests.scenarios import FACILITY, MEMBERS, OLD_ENOUGH, histories, tables

D = dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("histories"))
    for name, table in tables(spark, histories()).items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def test_start_dates(spark, folder):
    starts = {tuple(r) for r in measure_queries.snf_start_dates(spark, folder).collect()}
    expected = {(m, FACILITY[0], int(m == "died")) for m in MEMBERS if m not in ("young", "went_home")}
    assert starts == expected | {("moved", D(2017, 6, 1), 0), ("went_home", D(2017, 5, 13), 0)}
    rehab = [tuple(r) for r in measure_queries.rehab_start_dates(spark, folder).collect()]
    assert rehab == [("rehabilitated", D(2017, 5, 30))]


def test_birth_dates_and_coverage(spark, folder):
    births = {r.member_id: r.dob for r in measure_queries.member_birth_dates(spark, folder).collect()}
    assert births == {m: D(1960, 1, 1) if m == "young" else OLD_ENOUGH for m in MEMBERS}
    assert measure_queries.multi_dated_coverage_months(spark, folder).isEmpty()


def test_pointers_and_orphans(spark, folder):
    assert quality_queries.dangling_readmission_pointers(spark, folder).isEmpty()
    assert quality_queries.orphan_claim_lines(spark, folder).isEmpty()


def test_rates_by_facility_and_cohort(spark, folder):
    """Line 11 readmits; 21 and 31 only count below the line. One line has no facility."""
    providers = [(11, "F1"), (11, "F1"), (21, "F2"), (31, None), (41, "F3")]
    spark.createDataFrame(providers, "sequencenumber long, provider_id string").write.mode("overwrite").parquet(
        f"{folder}/claim_providers.parquet")
    people = [("returned", D(2016, 1, 1), "aged"), ("returned", D(2017, 5, 11), "esrd"),
              ("returned", D(2017, 5, 12), "disabled"), ("stayed_well", D(2016, 1, 1), "aged"),
              ("stayed_well", D(2017, 1, 1), None), ("planned_return", D(2018, 1, 1), "aged")]
    spark.createDataFrame([(m, d, "F", c) for m, d, c in people],
                          "member_id string, effective_from date, sex string, cohort string"
                          ).write.mode("overwrite").parquet(f"{folder}/member_demographics.parquet")
    facilities = {tuple(r) for r in report_queries.snf_facility_rates(spark, folder).collect()}
    assert facilities == {("F1", 1, 1, 1.0), ("F2", 1, 0, 0.0), (None, 1, 0, 0.0)}
    cohorts = {tuple(r) for r in report_queries.snf_readmission_rate_by_member_cohort(spark, folder).collect()}
    assert cohorts == {("esrd", 1, 1, 1.0), (None, 2, 0, 0.0)}


def test_schema_check_finds_a_wrong_type(spark, folder, tmp_path):
    assert all(r.ok for r in quality_queries.input_schema_check(spark, folder).collect())
    for name, table in tables(spark, histories()).items():
        if name == "members":
            table = table.withColumn("dob", F.col("dob").cast("string"))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    wrong = [r for r in quality_queries.input_schema_check(spark, str(tmp_path)).collect() if not r.ok]
    assert [(r.table_name, r.column_name, r.found_type) for r in wrong] == [("members", "dob", "string")]


def test_written_tables_resume(spark, folder):
    for query, name in ((measure_queries.snfrm_decorate, "flags"),
                        (quality_queries.input_validation_report, "report")):
        first = query(spark, folder, run_id=f"resume-{os.getpid()}")
        files = first.inputFiles()
        assert files and all(f"/{name}/" in f for f in files)
        assert query(spark, folder, run_id=f"resume-{os.getpid()}").inputFiles() == files


def test_extract_lines_are_read_strictly(spark):
    fields = ["11", "m", "c", "01", "2018-01-01", "2018-01-02", *"NNNNN", "", "1", "A1", "I31"]
    text = lambda **changed: ",".join(changed.get(f"f{i}", f) for i, f in enumerate(fields))
    lines = [text() + "\r", text() + "\r\r", text(f0="11\n"), text(f4="2018-01-01\n"), text(f13='"A 1"')]
    rows = spark.createDataFrame([("f", i + 2, x) for i, x in enumerate(lines)],
                                 "file_name string, line_number long, line string")
    found = {r.line_number: r for r in classify_claim_lines(rows).collect()}
    assert [found[i].reason for i in range(2, 7)] == [None, None, "bad_long", "bad_date", None]
    assert found[2].prm_line == "I31" and found[3].prm_line == "I31\r" and found[6].icddiag1 == "A 1"


def test_interval_holds_the_rate(spark):
    trials = spark.createDataFrame([(k, n) for n in (1, 7, 69, 1000) for k in (0, n)], "k long, n long")
    low, high = reports.wilson_interval("k", "n")
    for r in trials.select((F.col("k") / F.col("n")).alias("rate"), low.alias("low"), high.alias("high")).collect():
        assert 0 <= r.low <= r.rate <= r.high <= 1


def test_risk_model_ranks_readmissions(spark, data_root):
    folder = f"{data_root}/sf0.1"
    outcomes = reports.stay_outcomes(measure_queries.measure_flags(spark, folder))
    scores = estimate_queries.readmission_risk_model(spark, folder)
    rows = reports.null_safe_join(scores, outcomes, STAY_KEY).select("risk_score", "in_numerator").toPandas()
    good, ranks = rows["in_numerator"].astype(bool), rows["risk_score"].rank()
    assert min(good.sum(), (~good).sum()) >= 100
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area >= 0.6
