"""Index stays, their readmissions and the post-acute care around them.

An index stay is an acute stay that ended in a transfer to a skilled
nursing facility. Its readmission is found by following the stay's
readmission pointer (a case id) within the member; the pointer is trusted,
so the readmission's dates and setting are not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.functions import day_offsets, month_start, never_broadcast, yes_no
from claimflags.operators.coverage import coverage_in_window
from claimflags.operators.stays import STAY_KEY
from claimflags.spec import SPEC, STAY_ACUTE, STAY_REHAB, STAY_SNF, YES

READMIT_PAIR = ["planned_readmit_thrusnf_elig_yn", "plannedadmit_thrusnf_yn"]


def readmission_targets(stays: DataFrame) -> DataFrame:
    """Stays as targets of a readmission pointer, keyed by member and case."""
    return stays.where(F.col("caseadmitid").isNotNull()).select(
        F.col("member_id").alias("_target_member"),
        F.col("caseadmitid").alias("_target_case"),
        F.col("prm_fromdate_case").alias("readmit_fromdate"),
        F.col("prm_todate_case").alias("readmit_todate"),
        F.col("prm_plannedadmit_thrusnf_elig_yn").alias("planned_readmit_thrusnf_elig_yn"),
        F.col("prm_plannedadmit_thrusnf_yn").alias("plannedadmit_thrusnf_yn"),
    )


def _link(pointing: DataFrame, stays: DataFrame) -> DataFrame:
    targets = never_broadcast(readmission_targets(stays))
    cond = ((pointing["member_id"] == targets["_target_member"])
            & (pointing["prm_readmit_all_cause_caseid"] == targets["_target_case"]))
    return pointing.join(targets, cond, "left").drop("_target_member", "_target_case")


def readmission_link(stays: DataFrame) -> DataFrame:
    """Each stay with every stay of the member its pointer names.

    A NULL pointer or case id never matches; a stay without a match keeps
    one row with NULL readmission columns; a pointer naming several stays
    gives several rows.
    """
    return _link(stays, stays).select(
        "member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case",
        "prm_readmit_all_cause_caseid", "readmit_fromdate", "readmit_todate", *READMIT_PAIR)


def index_stays(stays: DataFrame) -> DataFrame:
    """Acute stays transferred to a SNF, with readmissions and risk window.

    The index filter runs before the self-join, so only index stays probe
    the readmission targets.
    """
    index = stays.where((F.col("stay_type") == STAY_ACUTE)
                        & (F.col("prm_acute_transfer_to_snf_yn") == YES))
    linked = _link(index, stays)
    return linked.select(
        "member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case",
        "readmit_fromdate", "readmit_todate", *READMIT_PAIR,
        "dischargestatus", "prm_readmit_potential_yn", "prm_readmit_all_cause_yn",
        "ip_denom_exclusion_yn",
        F.col("prm_todate_case").alias("risk_window_start"),
        F.date_add("prm_todate_case", SPEC.risk_window_days).alias("risk_window_end"))


def snf_start_dates(stays: DataFrame) -> DataFrame:
    """Each member's SNF start dates, with 1 if any ended in status 07 or 20."""
    excluded = F.coalesce(F.col("dischargestatus").isin(*SPEC.snf_excluded_statuses),
                          F.lit(False))
    return (stays.where(F.col("stay_type") == STAY_SNF)
            .groupBy("member_id", F.col("prm_fromdate_case").alias("snf_fromdate"))
            .agg(F.max(excluded).cast("int").alias("snf_exclusion")))


def rehab_start_dates(stays: DataFrame) -> DataFrame:
    """Distinct start dates of each member's inpatient rehabilitation stays."""
    return (stays.where(F.col("stay_type") == STAY_REHAB)
            .select("member_id", F.col("prm_fromdate_case").alias("rehab_fromdate"))
            .distinct())


PROFILE_COLUMNS = [
    "member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case", *READMIT_PAIR,
    "prm_readmit_potential_yn", "prm_readmit_all_cause_yn", "ip_denom_exclusion_yn",
    "count_snf_in_risk_window", "count_rehab_in_risk_window", "snf_exclusion",
]


def post_acute_starts(stays: DataFrame) -> DataFrame:
    """Per member and start date of a SNF or rehab stay, what starts then.

    ``is_snf_start`` and ``is_rehab_start`` mark the date as a SNF / rehab
    start date; ``snf_excluded`` is whether a SNF stay starting then ended
    in status 07 or 20 (NULL when no SNF stay starts then). One grouped
    aggregate serves both the risk-window counts and the member totals.
    """
    snf = F.col("stay_type") == STAY_SNF
    excluded = F.coalesce(F.col("dischargestatus").isin(*SPEC.snf_excluded_statuses),
                          F.lit(False))
    return (stays.where(F.col("stay_type").isin(STAY_SNF, STAY_REHAB))
            .groupBy("member_id", F.col("prm_fromdate_case").alias("start_date"))
            .agg(F.max(snf).alias("is_snf_start"),
                 F.max(F.when(snf, excluded)).alias("snf_excluded"),
                 F.max(F.col("stay_type") == STAY_REHAB).alias("is_rehab_start")))


def _totals_from_starts(starts: DataFrame) -> DataFrame:
    return starts.groupBy("member_id").agg(
        F.count_if(F.col("is_snf_start")).cast("long").alias("snf_starts"),
        F.sum(F.when(F.col("is_snf_start"), F.col("snf_excluded").cast("long")))
        .alias("snf_excluded"),
        F.count_if(F.col("is_rehab_start")).cast("long").alias("rehab_starts"))


def discharge_facts(discharges: DataFrame, starts: DataFrame) -> DataFrame:
    """SNF and rehab starts in the risk window of each (member, discharge date).

    Each discharge is expanded to the calendar months of its risk window. A
    month meets at most one row with the SNF and rehab start dates in it.
    """
    by_month = (starts.where(F.col("start_date").isNotNull())
                .groupBy("member_id", month_start("start_date").alias("_month"))
                .agg(F.collect_list(F.struct("start_date", "is_snf_start", "is_rehab_start"))
                     .alias("_starts")))
    last_day = F.date_add("prm_todate_case", SPEC.risk_window_days)
    months = discharges.select("member_id", "prm_todate_case", F.explode(F.sequence(
        month_start("prm_todate_case"), month_start(last_day), F.expr("interval 1 month"))).alias("_month"))
    facts = never_broadcast(months).join(never_broadcast(by_month), ["member_id", "_month"], "left")

    def in_window(kind: str) -> F.Column:
        return F.sum(F.array_size(F.filter("_starts", lambda s: s[kind] & s["start_date"].between(
            F.col("prm_todate_case"), last_day))).cast("long"))

    return facts.groupBy("member_id", "prm_todate_case").agg(
        in_window("is_snf_start").alias("snf_in_window"), in_window("is_rehab_start").alias("rehab_in_window"))


def profile_counts(index: DataFrame, stays: DataFrame,
                   coverage: DataFrame | None = None) -> DataFrame:
    """Profile rows with their counts, and coverage if ``coverage`` is given.

    ``coverage`` holds covered dates per member and year; with it
    each row also carries ``covered_in_window`` and ``months_in_window``, the
    covered dates and months of its coverage window. The column ``_d`` keeps the number of index rows behind
    each profile row.
    """
    profile_key = [*STAY_KEY, *READMIT_PAIR]
    # The stay's own columns are fixed by the stay key, so grouping by them
    # too keeps one row per profile key.
    rows = (index.groupBy(*profile_key, "caseadmitid", "prm_readmit_potential_yn",
                          "prm_readmit_all_cause_yn", "ip_denom_exclusion_yn")
            .agg(F.count("*").alias("_d")))
    starts = post_acute_starts(stays)
    discharges = index.select("member_id", "prm_todate_case").distinct()
    # The member totals join the distinct discharges (at most one per member
    # and day) rather than the profile rows, and the rows then join on
    # (member, discharge date): no join is keyed by member alone on a side
    # that grows with a member's history.
    facts = (discharges.join(never_broadcast(_totals_from_starts(starts)), "member_id", "left")
             .join(never_broadcast(discharge_facts(discharges, starts)), ["member_id", "prm_todate_case"], "left"))
    if coverage is not None:
        facts = facts.join(never_broadcast(coverage_in_window(discharges, coverage)),
                           ["member_id", "prm_todate_case"], "left")
    joined = rows.join(never_broadcast(facts), ["member_id", "prm_todate_case"], "left")
    d = F.col("_d")
    s = F.coalesce(F.col("snf_in_window"), F.lit(0))
    r = F.coalesce(F.col("rehab_in_window"), F.lit(0))
    big_s = F.coalesce(F.col("snf_starts"), F.lit(0))
    big_r = F.coalesce(F.col("rehab_starts"), F.lit(0))
    return joined.select(
        "*",
        (d * s * F.greatest(big_r, F.lit(1))).cast("long").alias("count_snf_in_risk_window"),
        (d * r * F.greatest(big_s, F.lit(1))).cast("long").alias("count_rehab_in_risk_window"),
        F.when(big_s > 0, d * F.col("snf_excluded") * F.greatest(big_r, F.lit(1)))
        .cast("long").alias("snf_exclusion"))


def post_acute_profile(index: DataFrame, stays: DataFrame) -> DataFrame:
    """SNF and rehab counts per index stay and readmission flag pair.

    The counts keep the multiplicative counting of pairing every index row
    with every SNF start and every rehab start of the member, without
    building those pairs: with d index rows for the pair, s SNF and r rehab
    starts in the window, and S, R, x the member's totals,

    - count_snf_in_risk_window = d * s * max(R, 1)
    - count_rehab_in_risk_window = d * r * max(S, 1)
    - snf_exclusion = d * x * max(R, 1), NULL when S = 0.
    """
    return profile_counts(index, stays).select(*PROFILE_COLUMNS)


def readmission_columns_from_dates(stays: DataFrame, snf_cases: DataFrame) -> DataFrame:
    """Transfer and readmission columns of acute stays, from stay dates alone.

    A stay was transferred if a SNF case of the member starts on its discharge
    day or the day after. Its readmission is the member's other acute stay that
    starts first from the discharge to the end of the risk window; of those
    starting together, the one discharged first.

    Each discharge date is joined to the acute stays of its window day by day.
    Two candidates a day are enough, since only one can be the stay itself, so
    a member with very many stays is never paired with itself.
    """
    acute = stays.where(F.col("stay_type") == STAY_ACUTE).select(*STAY_KEY, "caseadmitid")
    first_two = lambda found: F.slice(F.array_sort(found), 1, 2)
    by_day = (acute.where(F.col("prm_fromdate_case").isNotNull())
              .groupBy("member_id", F.col("prm_fromdate_case").alias("_day"))
              .agg(first_two(F.collect_list(F.struct("prm_fromdate_case", "prm_todate_case",
                                                     "caseadmitid"))).alias("_starts")))
    window_days = (acute.select("member_id", "prm_todate_case").distinct()
                   .withColumn("_offset", F.explode(day_offsets(SPEC.risk_window_days)))
                   .withColumn("_day", F.date_add("prm_todate_case", F.col("_offset"))))
    candidates = (never_broadcast(window_days)
                  .join(by_day, ["member_id", "_day"])
                  .groupBy("member_id", "prm_todate_case")
                  .agg(first_two(F.flatten(F.collect_list("_starts"))).alias("_candidates")))
    transfers = (snf_cases.select("member_id", F.explode(day_offsets(SPEC.transfer_gap_days))
                                  .alias("_offset"), "prm_fromdate_case")
                 .select("member_id", F.date_sub("prm_fromdate_case", F.col("_offset"))
                         .alias("prm_todate_case")).distinct()
                 .withColumn("_transferred", F.lit(True)))
    others = F.filter("_candidates", lambda c: ~(
        c["prm_fromdate_case"].eqNullSafe(F.col("prm_fromdate_case"))
        & (c["prm_todate_case"] == F.col("prm_todate_case"))))
    return (acute.join(never_broadcast(candidates), ["member_id", "prm_todate_case"], "left")
            .join(never_broadcast(transfers), ["member_id", "prm_todate_case"], "left")
            .withColumn("_readmission", F.get(others, F.lit(0)))
            .select(*STAY_KEY, "caseadmitid",
                    yes_no(F.col("_transferred")).alias("prm_acute_transfer_to_snf_yn"),
                    yes_no(F.col("_readmission").isNotNull()).alias("prm_readmit_all_cause_yn"),
                    F.col("_readmission.caseadmitid").alias("prm_readmit_all_cause_caseid"),
                    F.col("_readmission.prm_fromdate_case").alias("readmit_fromdate")))
