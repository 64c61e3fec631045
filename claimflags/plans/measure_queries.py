"""The measure's stages as queries over a folder of input tables.

Each function takes a session and the folder holding ``outclaims``,
``members``, ``member_time`` and ``exclusion_codes`` and returns the
stage's DataFrame; ``snfrm_decorate`` also writes the flag table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflags.operators import attribution, coverage, episodes, stays
from claimflags.plans.measure import MeasurePlan
from claimflags.session import job_folder
from claimflags.sources.storage import materialize
from claimflags.sources.tables import read_measure_inputs, read_table


def measure_plan(spark: SparkSession, folder: str) -> MeasurePlan:
    return MeasurePlan(read_measure_inputs(spark, folder))


def stay_type_classify(spark: SparkSession, folder: str) -> DataFrame:
    return stays.stay_type_classify(read_table(spark, folder, "outclaims"))


def age_at_discharge(spark: SparkSession, folder: str) -> DataFrame:
    return stays.age_at_discharge(read_table(spark, folder, "outclaims"),
                                  read_table(spark, folder, "members"))


def diagnosis_exclusion(spark: SparkSession, folder: str) -> DataFrame:
    return stays.diagnosis_exclusion(read_table(spark, folder, "outclaims"),
                                     read_table(spark, folder, "exclusion_codes"))


def member_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    return stays.member_birth_dates(read_table(spark, folder, "members"))


def stay_admit_ties(spark: SparkSession, folder: str) -> DataFrame:
    return stays.stay_admit_ties(read_table(spark, folder, "outclaims"),
                                 read_table(spark, folder, "members"))


def inpatient_stays(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).stays


def readmission_link(spark: SparkSession, folder: str) -> DataFrame:
    return episodes.readmission_link(measure_plan(spark, folder).stays)


def index_stays(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).index_stays


def snf_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).snf_start_dates


def rehab_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).rehab_start_dates


def post_acute_profile(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).post_acute_profile


def covered_months(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.covered_months(read_table(spark, folder, "member_time"))


def multi_dated_coverage_months(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.multi_dated_coverage_months(read_table(spark, folder, "member_time"))


def enrollment_window(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.enrollment_window(measure_plan(spark, folder).index_stays)


def continuous_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).continuous_enrollment


def measure_flags(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).measure_flags


def multiplied_count_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Index stays in or out of the measure only because a start or month counts repeatedly."""
    return attribution.multiplied_count_effects(measure_plan(spark, folder).profile_counts)


def readmission_columns_from_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer and readmission columns for claims that come without them, or to audit them."""
    plan = measure_plan(spark, folder)
    return episodes.readmission_columns_from_dates(plan.shared_stays, plan.snf_cases)


def denominator_exclusion_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.denominator_exclusion_reasons(measure_plan(spark, folder).conditions)


def exclusion_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.exclusion_waterfall(measure_plan(spark, folder).conditions)


def snf_cases(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.snf_cases(read_table(spark, folder, "outclaims"))


def snf_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return measure_plan(spark, folder).snf_attribution


def snfrm_decorate(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Write the flag table, keyed by claim line, and return it."""
    out = job_folder(spark, "snfrm_decorate", run_id)
    return materialize(spark, f"{out}/flags", lambda: measure_plan(spark, folder).decorate())
