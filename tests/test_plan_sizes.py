"""What the planner must not do, however small the tables seem."""

import re

import pytest

from claimflags import MeasurePlan
from claimflags.operators import (coverage, episodes, follow_up, matching, quality, risk_model, stays,
                                  timeline)
from claimflags.plans import estimate_queries, measure_queries, release, report_queries
from claimflags.sources.tables import read_table
from tests.scenarios import histories, tables


@pytest.fixture(scope="module")
def measure(spark):
    return MeasurePlan(tables(spark, histories()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def from_dates(measure):
    return episodes.readmission_columns_from_dates(measure.shared_stays, measure.snf_cases)


@pytest.mark.parametrize("build", [
    lambda m: m.measure_flags, lambda m: m.continuous_enrollment, from_dates,
    lambda m: follow_up.followed_stays(m.index_stays, from_dates(m), m.inputs.member_time)])
def test_days_and_months_of_a_window_are_not_broadcast(measure, build):
    joins = re.findall(r"(\w+Join) \[member_id#\d+, (?:_day|_month|coverage_month|coverage_year)#", plan_of(build(measure)))
    assert joins and set(joins) == {"SortMergeJoin"}


@pytest.mark.parametrize("build", [
    lambda inputs: coverage.multi_dated_coverage_months(inputs.member_time),
    lambda inputs: timeline.member_coverage_summary(inputs.member_time), quality.input_validation_report])
def test_coverage_rows_are_grouped_by_year(measure, build):
    plan = build(measure.inputs)._jdf.queryExecution().analyzed().toString()
    grouped = re.findall(r"Aggregate \[(member_id.*?)\], \[", plan)
    assert any("year(" in keys for keys in grouped)
    assert not any(re.search(r"trunc|, elig_month", keys) for keys in grouped)


def test_orphans_are_counted_without_a_join(measure):
    assert "Join" not in plan_of(quality.orphan_claim_lines(measure.inputs.outclaims, measure.inputs.members))


def test_readmission_targets_are_not_broadcast(measure):
    assert "BroadcastHashJoin" not in plan_of(measure.index_stays)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The tables as files, whose size the planner knows. Facilities, cohorts and extract lines are made up for the test."""
    path = str(tmp_path_factory.mktemp("tables"))
    others = {
        "claim_providers": spark.createDataFrame([(11, "F1"), (21, "F2")], "sequencenumber long, provider_id string"),
        "claim_hospitals": spark.createDataFrame([(10, "H1"), (20, "H1")], "sequencenumber long, hospital_id string"),
        "claims_csv": spark.createDataFrame([("a.csv", 1, "1,x")], "file_name string, line_number long, line string"),
    }
    for name, table in (tables(spark, histories()) | others).items():
        table.write.parquet(f"{path}/{name}.parquet")
    return path


def discharge_terms(build):
    """``build`` over the stays, ages and readmissions by date that it takes its terms from."""
    def terms(spark, folder):
        plan = measure_queries.measure_plan(spark, folder)
        return build(plan, stays.discharge_ages(plan.inputs.outclaims, plan.inputs.members), from_dates(plan))
    return terms


def risk_terms(spark, folder):
    plan = measure_queries.measure_plan(spark, folder)
    return risk_model.model_frame(plan.measure_flags, plan.shared_stays, stays.member_birth_dates(plan.inputs.members))


# Tables that grow with the members or their claims; only excluded diagnoses and case-mix cells may be broadcast.
@pytest.mark.parametrize("query", [
    measure_queries.inpatient_stays,
    measure_queries.denominator_exclusion_reasons,
    measure_queries.snf_attribution,
    report_queries.days_to_readmission,
    lambda spark, folder: release.extract_rejects(read_table(spark, folder, "claims_csv")),
    risk_terms,
    discharge_terms(lambda plan, ages, dates: follow_up.hazard_terms(
        follow_up.followed_stays(plan.index_stays, dates, plan.inputs.member_time), plan.shared_stays, ages)),
    discharge_terms(lambda plan, ages, dates: matching.discharged_stays(plan.shared_stays, ages, dates)),
    measure_queries.exclusion_waterfall,
    lambda spark, folder: measure_queries.measure_plan(spark, folder).decorate(),
    report_queries.index_stay_rate_by_diagnosis,
    report_queries.member_measure_summary,
    measure_queries.multiplied_count_effects,
    report_queries.readmission_rate_by_age_band,
    report_queries.readmission_rate_by_month,
    report_queries.readmission_setting_mix,
    report_queries.risk_standardized_readmission_ratio,
    estimate_queries.sampled_audit_cases,
    report_queries.snf_facility_rates,
])
def test_growing_tables_are_not_broadcast(spark, folder, query):
    keys = re.findall(r"BroadcastHashJoin \[(.*?)#", plan_of(query(spark, folder)))
    assert set(keys) <= {"icddiag1", "_cell_age"}
