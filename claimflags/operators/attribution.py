"""Measure decisions and their attribution to skilled-nursing cases.

The denominator and numerator are decided per index stay profile row, then
moved to the SNF case that starts on the discharge day or the day after,
and finally spread to every claim line of that case.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflags.functions import day_offsets, is_yes, never_broadcast, yes_no
from claimflags.operators.episodes import PROFILE_COLUMNS, READMIT_PAIR
from claimflags.operators.stays import STAY_KEY
from claimflags.spec import NO, SPEC, YES

PROFILE_KEY = ["member_id", "prm_fromdate_case", "prm_todate_case", *READMIT_PAIR]

# Denominator conditions, in the order the exclusion waterfall applies them.
DENOMINATOR_CONDITIONS = ["potential", "diagnosis", "snf_count", "rehab", "snf_status",
                          "enrollment"]


def _holds(enrolled: F.Column) -> dict[str, F.Column]:
    return {
        "potential": is_yes("prm_readmit_potential_yn"),
        "diagnosis": F.coalesce(F.col("ip_denom_exclusion_yn") == NO, F.lit(False)),
        "snf_count": F.coalesce(F.col("count_snf_in_risk_window") <= 1, F.lit(False)),
        "rehab": F.coalesce(F.col("count_rehab_in_risk_window") == 0, F.lit(False)),
        "snf_status": F.coalesce(F.col("snf_exclusion") == 0, F.lit(False)),
        "enrollment": F.coalesce(enrolled, F.lit(False)),
    }


def _enrollment_count() -> F.Column:
    k = F.sum("_d").over(Window.partitionBy(*STAY_KEY))
    return k * F.coalesce(F.col("covered_in_window"), F.lit(0))


def _enrolled(count: F.Column) -> F.Column:
    return (F.col("caseadmitid").isNotNull() & F.col("prm_fromdate_case").isNotNull()
            & (count >= SPEC.min_enrolled_dates))


def conditions_from_counts(counts: DataFrame) -> DataFrame:
    """Denominator conditions of profile rows that carry their coverage count.

    ``counts`` comes from ``episodes.profile_counts`` with the covered dates
    of each discharge (``covered_in_window``). The stay's enrollment count is
    k * m, k being the stay's index rows (the sum of ``_d`` over its profile
    rows, a window over one stay's few rows); like the equi-join it
    replaces, a NULL case id or admission date fails coverage.
    """
    holds = _holds(_enrolled(_enrollment_count()))
    return counts.select(
        *PROFILE_COLUMNS,
        *[holds[name].alias(f"holds_{name}") for name in DENOMINATOR_CONDITIONS])


def _denominator(conditions: DataFrame) -> F.Column:
    out = F.lit(True)
    for name in DENOMINATOR_CONDITIONS:
        out = out & F.col(f"holds_{name}")
    return out


def _numerator(conditions: DataFrame) -> F.Column:
    return _denominator(conditions) & readmitted()


def readmitted() -> F.Column:
    """The pointed-to stay counts as an unplanned readmission."""
    return (is_yes("prm_readmit_all_cause_yn")
            & is_yes("planned_readmit_thrusnf_elig_yn")
            & F.coalesce(F.col("plannedadmit_thrusnf_yn") == NO, F.lit(False)))


def flags_from_conditions(cond: DataFrame) -> DataFrame:
    """The two flags from profile rows carrying their conditions."""
    return cond.select(
        "member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case", *READMIT_PAIR,
        yes_no(_numerator(cond)).alias("snfrm_numer_yn"),
        yes_no(_denominator(cond)).alias("snfrm_denom_yn"))


def multiplied_count_effects(counts: DataFrame) -> DataFrame:
    """Index stays whose flags change when SNF starts and months count once.

    The measure multiplies both counts by other rows of the stay and member
    (see ``episodes.post_acute_profile``) and counts two covered dates of a
    month twice. The ``single_`` flags use the distinct SNF start dates in
    the risk window and the distinct covered months instead. ``counts`` comes
    from ``episodes.profile_counts`` with coverage; a stay is in a flag if
    any of its profile rows is.
    """
    holds = _holds(_enrolled(_enrollment_count()))
    once = holds | {
        "snf_count": F.coalesce("snf_in_window", F.lit(0)) <= 1,
        "enrollment": _enrolled(F.coalesce("months_in_window", F.lit(0)))}
    denom, single = (reduce(and_, conditions.values()) for conditions in (holds, once))
    flags = {"snfrm_denom_yn": denom, "snfrm_numer_yn": denom & readmitted(),
             "single_denom_yn": single, "single_numer_yn": single & readmitted()}
    return (counts.select(*STAY_KEY, *[flag.alias(name) for name, flag in flags.items()])
            .groupBy(*STAY_KEY).agg(*[yes_no(F.max(name)).alias(name) for name in flags])
            .where("snfrm_denom_yn <> single_denom_yn or snfrm_numer_yn <> single_numer_yn"))


def denominator_exclusion_reasons(cond: DataFrame) -> DataFrame:
    """Which denominator conditions each profile row fails."""
    return cond.select(
        "member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case", *READMIT_PAIR,
        *[(~F.col(f"holds_{n}")).alias(f"fails_{n}") for n in DENOMINATOR_CONDITIONS],
        yes_no(_denominator(cond)).alias("snfrm_denom_yn"))


def exclusion_waterfall(cond: DataFrame) -> DataFrame:
    """Rows surviving each denominator condition in turn, then the numerator.

    One aggregate pass counts all eight steps; the result is stacked into
    one row per step.
    """
    counts = [F.count("*").alias("s0")]
    running = F.lit(True)
    for i, name in enumerate(DENOMINATOR_CONDITIONS, start=1):
        running = running & F.col(f"holds_{name}")
        counts.append(F.count_if(running).alias(f"s{i}"))
    counts.append(F.count_if(_numerator(cond)).alias("s7"))
    totals = cond.agg(*counts)
    names = ["index_stays", *DENOMINATOR_CONDITIONS, "numerator"]
    steps = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(n).alias("step_name"),
                               F.col(f"s{i}").cast("long").alias("remaining_rows"))
                      for i, n in enumerate(names)])
    return totals.select(F.inline(steps))


def snf_cases(outclaims: DataFrame) -> DataFrame:
    """Distinct SNF cases of the raw claim lines (no age rule, no stay reduction)."""
    return (outclaims.where(F.col("prm_line") == SPEC.snf_line)
            .select("member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case")
            .distinct())


def flags_by_discharge(flags: DataFrame) -> DataFrame:
    """Whether any profile row discharged that day is in each flag, per member."""
    return (flags.groupBy("member_id", "prm_todate_case")
            .agg(F.max(F.col("snfrm_denom_yn") == YES).alias("_denom"),
                 F.max(F.col("snfrm_numer_yn") == YES).alias("_numer")))


def snf_attribution(flags: DataFrame, cases: DataFrame) -> DataFrame:
    """Best flags among the index stays discharged 0 or 1 day before each SNF case.

    Flags are first reduced to one row per member and discharge date, then
    each date is expanded to the days a SNF case may start on, and joined
    to the cases on (member, start day): an equi-join with no pairing of a
    member's every stay with every case. Cases sharing a case id merge.
    """
    by_day = (flags_by_discharge(flags)
              .select("member_id", "_denom", "_numer",
                      F.explode(day_offsets(SPEC.transfer_gap_days)).alias("_offset"),
                      "prm_todate_case")
              .select("member_id", "_denom", "_numer",
                      F.date_add("prm_todate_case", F.col("_offset")).alias("_start")))
    starts = cases.select("member_id", "caseadmitid", F.col("prm_fromdate_case").alias("_start"))
    return (starts.join(never_broadcast(by_day), ["member_id", "_start"])
            .groupBy("member_id", "caseadmitid")
            .agg(yes_no(F.max("_numer")).alias("snfrm_numer_yn"),
                 yes_no(F.max("_denom")).alias("snfrm_denom_yn")))


def decorate_lines(outclaims: DataFrame, attribution: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """Attach the case flags to every claim line; others get 'N' and 'N'.

    Lines with a NULL case id or member cannot match and are passed through
    without joining, so a member with very many such lines, or the many
    lines naming no member, never form a hot join key. Row count equals the
    input's.
    """
    keep = columns or ["sequencenumber"]
    flagged_cols = [*keep, "snfrm_numer_yn", "snfrm_denom_yn"]
    joinable = F.col("caseadmitid").isNotNull() & F.col("member_id").isNotNull()
    with_case = outclaims.where(joinable)
    without_case = outclaims.where(~joinable)
    joined = (with_case.join(never_broadcast(attribution), ["member_id", "caseadmitid"], "left")
              .select(*keep,
                      F.coalesce("snfrm_numer_yn", F.lit(NO)).alias("snfrm_numer_yn"),
                      F.coalesce("snfrm_denom_yn", F.lit(NO)).alias("snfrm_denom_yn")))
    passed = without_case.select(*keep, F.lit(NO).alias("snfrm_numer_yn"),
                                 F.lit(NO).alias("snfrm_denom_yn"))
    return joined.select(*flagged_cols).unionByName(passed.select(*flagged_cols))
