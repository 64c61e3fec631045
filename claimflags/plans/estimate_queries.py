"""Estimates, the audit sample and the risk model as queries over a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflags.operators import estimates, reports, risk_model, stays
from claimflags.plans.measure_queries import measure_plan
from claimflags.sources.tables import read_table


def approx_distinct_members_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_members_by_month(read_table(spark, folder, "outclaims"))


def approx_snf_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from claimflags.operators.attribution import snf_cases
    return estimates.approx_snf_length_quantiles(snf_cases(read_table(spark, folder, "outclaims")))


def approx_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.top_diagnoses(measure_plan(spark, folder).stays)


def sampled_audit_cases(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return estimates.sampled_audit_cases(
        reports.attributed_with_start(plan.snf_attribution, plan.snf_cases))


def readmission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    plan = measure_plan(spark, folder)
    return risk_model.readmission_risk_scores(
        plan.measure_flags, plan.shared_stays, stays.member_birth_dates(plan.inputs.members))
