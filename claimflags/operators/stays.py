"""From claim lines to classified inpatient stays.

A stay is the one inpatient line kept per member and admission/discharge
date pair. Lines of different cases or settings with equal dates collapse
into one stay, and only the kept line's values count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.functions import age_days, is_inpatient, meets_age, never_broadcast, stay_type, yes_no
from claimflags.sources.schema import CLAIM_COLUMN_NAMES

STAY_KEY = ["member_id", "prm_fromdate_case", "prm_todate_case"]


def inpatient_lines(outclaims: DataFrame) -> DataFrame:
    """Lines whose service category starts with 'I' (pushed to the scan)."""
    return outclaims.where(is_inpatient())


def stay_type_classify(outclaims: DataFrame) -> DataFrame:
    """Care setting of every inpatient line, one row per line key."""
    return (inpatient_lines(outclaims)
            .select("sequencenumber", "prm_line", stay_type().alias("stay_type"))
            .distinct())


def member_birth_dates(members: DataFrame) -> DataFrame:
    """One birth date per member: the earliest non-null one.

    ``dob_values`` counts distinct non-null birth dates; two or more mark a
    conflict. Grouping by member is a partial (map-side) aggregate, so
    repeated member rows never fan out a later join.
    """
    return (members.groupBy("member_id")
            .agg(F.min("dob").alias("dob"),
                 F.count_distinct("dob").cast("int").alias("dob_values")))


def discharge_ages(outclaims: DataFrame, members: DataFrame) -> DataFrame:
    """Age at discharge per distinct (member, discharge date) of inpatient lines.

    The age rule depends only on the member and the discharge date, so it
    is decided once per distinct pair. A member has at most one row per
    calendar day here, so the join to the one-row-per-member birth dates
    never meets a member holding a large share of the lines. Members
    without a member row have no rows; a NULL discharge date is kept.
    """
    births = member_birth_dates(members).select("member_id", "dob")
    pairs = inpatient_lines(outclaims).select("member_id", "prm_todate_case").distinct()
    return (pairs.join(never_broadcast(births), "member_id")
            .withColumn("age_days", age_days())
            .withColumn("meets_age", meets_age(F.col("age_days"))))


def passing_discharges(outclaims: DataFrame, members: DataFrame) -> DataFrame:
    """(member, discharge date) pairs meeting the age rule."""
    return (discharge_ages(outclaims, members).where(F.col("meets_age"))
            .select("member_id", "prm_todate_case"))


def age_at_discharge(outclaims: DataFrame, members: DataFrame) -> DataFrame:
    """Age at discharge of every inpatient line whose member has a row.

    Lines take their age from their (member, discharge date) pair; the
    join is keyed by both, NULL dates matching each other, so a member
    with many lines is spread over its discharge dates.
    """
    ages = discharge_ages(outclaims, members).select(
        F.col("member_id").alias("_age_member"), F.col("prm_todate_case").alias("_age_todate"),
        "dob", "age_days", "meets_age")
    lines = inpatient_lines(outclaims).select("sequencenumber", "member_id",
                                              "prm_todate_case").distinct()
    cond = ((F.col("member_id") == F.col("_age_member"))
            & F.col("prm_todate_case").eqNullSafe(F.col("_age_todate")))
    return lines.join(ages, cond).select(
        "sequencenumber", "member_id", "dob", "prm_todate_case", "age_days", "meets_age")


def _code_set(exclusion_codes: DataFrame) -> DataFrame:
    return exclusion_codes.select(F.col("code")).where(F.col("code").isNotNull()).distinct()


def with_diagnosis_exclusion(lines: DataFrame, exclusion_codes: DataFrame) -> DataFrame:
    """Add ``ip_denom_exclusion_yn``: 'Y' iff ``icddiag1`` is an exact code.

    The code set is distinct, so repeated codes cannot multiply lines; its
    size is checked by the planner, which broadcasts it when small.
    """
    codes = _code_set(exclusion_codes).withColumnRenamed("code", "_excluded_code")
    return (lines.join(codes, lines["icddiag1"] == codes["_excluded_code"], "left")
            .withColumn("ip_denom_exclusion_yn", yes_no(F.col("_excluded_code").isNotNull()))
            .drop("_excluded_code"))


def diagnosis_exclusion(outclaims: DataFrame, exclusion_codes: DataFrame) -> DataFrame:
    """Exclusion flag of every inpatient line's primary diagnosis."""
    lines = inpatient_lines(outclaims).select("sequencenumber", "icddiag1").distinct()
    return with_diagnosis_exclusion(lines, exclusion_codes).select(
        "sequencenumber", "icddiag1", "ip_denom_exclusion_yn")


def _kept_line_order() -> F.Column:
    """Order that makes the kept line the greatest of its stay.

    Highest ``prm_admits`` first (NULL lowest), then the lowest line key;
    ``bitwise_not`` reverses the key order without overflow.
    """
    return F.struct(F.col("prm_admits").isNotNull().alias("_has_admits"),
                    F.col("prm_admits").alias("_admits"),
                    F.bitwise_not(F.col("sequencenumber")).alias("_key_desc"))


def inpatient_stays(outclaims: DataFrame, members: DataFrame,
                    exclusion_codes: DataFrame) -> DataFrame:
    """One classified line per member and admission/discharge date pair.

    Candidates are inpatient lines meeting the age rule. All lines of a
    stay share its member and discharge date, so the stay either passes the
    rule whole or not at all: lines are reduced to stays first and the rule
    is applied to the stays. The kept line is chosen with ``max_by`` in a
    grouped aggregate straight over the scan, so it is reduced map-side
    before the shuffle and a member or date pair holding a large share of
    the lines never lands whole in one task; the age filter is then a join
    on (member, discharge date).
    """
    payload = [c for c in CLAIM_COLUMN_NAMES if c not in STAY_KEY]
    # Lines without a member never pass the age rule; dropping them before
    # the aggregate keeps them out of the shuffle.
    kept = (inpatient_lines(outclaims).where(F.col("member_id").isNotNull())
            .groupBy(*STAY_KEY)
            .agg(F.max_by(F.struct(*payload), _kept_line_order()).alias("_kept"))
            .select(*STAY_KEY, *[F.col(f"_kept.{c}").alias(c) for c in payload]))
    aged = kept.join(never_broadcast(passing_discharges(outclaims, members)),
                     ["member_id", "prm_todate_case"], "left_semi").select(*kept.columns)
    stays = with_diagnosis_exclusion(aged, exclusion_codes)
    return stays.select(
        *STAY_KEY, "sequencenumber", "caseadmitid", "dischargestatus",
        "prm_acute_transfer_to_snf_yn", "prm_plannedadmit_thrusnf_elig_yn",
        "prm_plannedadmit_thrusnf_yn", "prm_readmit_potential_yn",
        "prm_readmit_all_cause_yn", "prm_readmit_all_cause_caseid", "prm_admits",
        "icddiag1", "prm_line", "ip_denom_exclusion_yn", stay_type().alias("stay_type"))


def stay_admit_ties(outclaims: DataFrame, members: DataFrame) -> DataFrame:
    """Stays whose kept line is decided by a tie on ``prm_admits``.

    One row per stay where two or more distinct line keys share the stay's
    highest admission count; the lowest of them is the kept line.
    """
    candidates = (inpatient_lines(outclaims).where(F.col("member_id").isNotNull())
                  .select(*STAY_KEY, "prm_admits", "sequencenumber").distinct())
    per_admits = (candidates.groupBy(*STAY_KEY, "prm_admits")
                  .agg(F.count("*").alias("tied_lines"),
                       F.min("sequencenumber").alias("chosen_sequencenumber")))
    top = (per_admits.groupBy(*STAY_KEY)
           .agg(F.max_by(F.struct("tied_lines", "chosen_sequencenumber"),
                         F.struct(F.col("prm_admits").isNotNull(), F.col("prm_admits")))
                .alias("_top")))
    ties = (top.select(*STAY_KEY, F.col("_top.tied_lines").alias("tied_lines"),
                       F.col("_top.chosen_sequencenumber").alias("chosen_sequencenumber"))
            .where(F.col("tied_lines") >= 2))
    # The age rule holds for a whole stay or for none of its lines.
    return ties.join(passing_discharges(outclaims, members),
                     ["member_id", "prm_todate_case"], "left_semi").select(*ties.columns)
