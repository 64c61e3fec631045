"""Reports over the measure's flags.

Rates count skilled-nursing cases (one row of the attribution per member
and case id), never claim lines, since a case has several lines. All
reports are grouped aggregates over the already reduced flag tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.functions import never_broadcast, rate
from claimflags.operators.episodes import READMIT_PAIR
from claimflags.spec import SPEC, YES

STAY_KEY = ["member_id", "prm_fromdate_case", "prm_todate_case"]
# Two-sided 95 percent normal quantile used by the Wilson score interval.
WILSON_Z = 1.959964
# Age bands of the member at the start of the SNF case, lower bounds in years.
AGE_BANDS = [(85, "85+"), (80, "80-84"), (75, "75-79"), (70, "70-74"), (65, "65-69")]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping the left keys.

    The right side's key columns are renamed before the join, so joining
    two frames derived from the same stage stays unambiguous.
    """
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_right_{k}"))
        cond = term if cond is None else cond & term
    return left.join(never_broadcast(renamed), cond, how).drop(*[f"_right_{k}" for k in keys])


def discharge_birth_dates(stays: DataFrame, births: DataFrame) -> DataFrame:
    """Birth date per distinct dated (member, discharge date) of ``stays``.

    A member has at most one row per calendar day here, so the member-keyed
    lookup never meets a member holding a large share of the stays; stays
    join the result on (member, discharge date). Undated discharges have no
    row, and their age is NULL either way.
    """
    pairs = (stays.where(F.col("prm_todate_case").isNotNull())
             .select("member_id", "prm_todate_case").distinct())
    return pairs.join(never_broadcast(births.select("member_id", "dob")), "member_id", "left")


def _case_counts(df: DataFrame, *group: str | F.Column) -> DataFrame:
    return (df.groupBy(*group)
            .agg(F.count_if(F.col("snfrm_denom_yn") == YES).cast("long").alias("denominator_cases"),
                 F.count_if(F.col("snfrm_numer_yn") == YES).cast("long").alias("numerator_cases")))


def snf_readmission_rate(attribution: DataFrame) -> DataFrame:
    """The overall rate: numerator cases over denominator cases."""
    return _case_counts(attribution).withColumn(
        "readmission_rate", rate("numerator_cases", "denominator_cases"))


def case_spans(cases: DataFrame) -> DataFrame:
    """Earliest admission and latest discharge of each (member, case id)."""
    return cases.groupBy("member_id", "caseadmitid").agg(
        F.min("prm_fromdate_case").alias("case_start"),
        F.max("prm_todate_case").alias("case_end"))


def attributed_with_start(attribution: DataFrame, cases: DataFrame) -> DataFrame:
    """Attribution rows with their case's start date (case ids compared null-safely)."""
    return null_safe_join(attribution, case_spans(cases), ["member_id", "caseadmitid"], "left")


def _rates_by(df: DataFrame, key: F.Column, name: str) -> DataFrame:
    counts = _case_counts(df.where(F.col("snfrm_denom_yn") == YES), key.alias(name))
    return counts.withColumn("readmission_rate", rate("numerator_cases", "denominator_cases"))


def readmission_rate_by_month(attribution: DataFrame, cases: DataFrame) -> DataFrame:
    df = attributed_with_start(attribution, cases)
    return _rates_by(df, F.trunc("case_start", "month"), "snf_month")


def readmission_rate_by_year(attribution: DataFrame, cases: DataFrame) -> DataFrame:
    """Yearly rate with the change from the previous calendar year."""
    df = attributed_with_start(attribution, cases)
    yearly = _rates_by(df, F.year("case_start"), "snf_year")
    prev = yearly.select((F.col("snf_year") + 1).alias("snf_year"),
                         F.col("readmission_rate").alias("_prev_rate"))
    return (yearly.join(prev, "snf_year", "left")
            .withColumn("rate_change", F.col("readmission_rate") - F.col("_prev_rate"))
            .drop("_prev_rate"))


def restated_rates(attributed: DataFrame) -> DataFrame:
    """Yearly rates per year-end report, with the change since the report before.

    ``attributed`` has the cases with their start; member ids begin with the
    report's year (see ``updates.inputs_at_year_ends``).
    Years after the report's own are left out.
    """
    df = attributed.where(F.col("snfrm_denom_yn") == YES)
    report_year = F.substring_index("member_id", "/", 1).cast("int")
    rates = (_case_counts(df, report_year.alias("_report"), F.year("case_start").alias("snf_year"))
             .where(F.col("snf_year") <= F.col("_report"))
             .withColumn("readmission_rate", rate("numerator_cases", "denominator_cases")))
    before = rates.select((F.col("_report") + 1).alias("_report"), "snf_year",
                          F.col("readmission_rate").alias("_rate_before"))
    return (rates.join(before, ["_report", "snf_year"], "left")
            .select(F.make_date("_report", F.lit(12), F.lit(31)).alias("as_of"), "snf_year",
                    "denominator_cases", "numerator_cases", "readmission_rate",
                    (F.col("readmission_rate") - F.col("_rate_before")).alias("rate_change")))


def wilson_interval(successes: str, trials: str, z: float = WILSON_Z) -> tuple[F.Column, F.Column]:
    """Wilson score interval bounds for successes out of trials.

    Rounding may put a bound past the rate or past 0 or 1, so both are held there.
    """
    n = F.col(trials).cast("double")
    p = F.col(successes).cast("double") / n
    z2 = z * z
    center = (p + F.lit(z2) / (2 * n)) / (1 + F.lit(z2) / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + F.lit(z2) / (4 * n * n)) / (1 + F.lit(z2) / n)
    return (F.greatest(F.least(center - half, p), F.lit(0.0)),
            F.least(F.greatest(center + half, p), F.lit(1.0)))


def readmission_rate_with_interval(attribution: DataFrame, cases: DataFrame) -> DataFrame:
    yearly = readmission_rate_by_year(attribution, cases).drop("rate_change")
    low, high = wilson_interval("numerator_cases", "denominator_cases")
    return yearly.select("*", low.alias("ci_low"),
                         high.alias("ci_high"))


def age_band(age_years: F.Column) -> F.Column:
    out = F.lit("other")
    for low, label in reversed(AGE_BANDS):
        out = F.when(age_years >= low, F.lit(label)).otherwise(out)
    return F.coalesce(out, F.lit("other"))


def readmission_rate_by_age_band(attribution: DataFrame, cases: DataFrame,
                                 births: DataFrame) -> DataFrame:
    """Rate by the member's age band at the SNF case start; 'other' if unknown or under 65."""
    started = attributed_with_start(attribution, cases)
    # Ages are looked up per member and start date, so a member with many cases stays small.
    dates = started.select("member_id", "case_start").distinct().join(
        never_broadcast(births.select("member_id", "dob")), "member_id", "left")
    df = null_safe_join(started, dates, ["member_id", "case_start"])
    age = F.floor(F.datediff("case_start", "dob") / F.lit(365.25))
    return _rates_by(df, age_band(age), "age_band")


def billing_facility(lines: DataFrame, billing: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """The facility ``column`` that billed each group of claim lines, where a line names one.

    Lines of one group may name several: the line with the most admissions decides, then the
    lowest line key.
    """
    billed = billing.where(F.col(column).isNotNull()).select("sequencenumber", column)
    order = F.struct("prm_admits", -F.col("sequencenumber"))
    return (lines.select(*keys, "sequencenumber", "prm_admits").join(never_broadcast(billed), "sequencenumber")
            .groupBy(*keys).agg(F.max_by(column, order).alias(column)))


def case_facilities(outclaims: DataFrame, providers: DataFrame) -> DataFrame:
    """The nursing facility of each (member, case id)."""
    return billing_facility(outclaims.where(F.col("prm_line") == SPEC.snf_line), providers, "provider_id",
                            ["member_id", "caseadmitid"])


def readmission_rate_by_facility(attribution: DataFrame, outclaims: DataFrame,
                                 providers: DataFrame) -> DataFrame:
    """Rate per facility that billed the case; NULL where no line of the case names one."""
    df = null_safe_join(attribution, case_facilities(outclaims, providers), ["member_id", "caseadmitid"], "left")
    return _rates_by(df, F.col("provider_id"), "provider_id")


def readmission_rate_by_cohort(attribution: DataFrame, cases: DataFrame,
                               demographics: DataFrame) -> DataFrame:
    """Rate by the enrollment cohort in force when the case started; NULL if unknown.

    The cohort is looked up per member and start date, so a member with many
    cases meets its few demographic rows once per date.
    """
    started = attributed_with_start(attribution, cases)
    dates = (started.where(F.col("snfrm_denom_yn") == YES).select("member_id", "case_start").distinct())
    in_force = (dates.join(never_broadcast(demographics.select("member_id", "effective_from", "cohort")), "member_id")
                .where(F.col("effective_from") <= F.col("case_start"))
                .groupBy("member_id", "case_start")
                .agg(F.max_by("cohort", "effective_from").alias("cohort")))
    df = null_safe_join(started, in_force, ["member_id", "case_start"], "left")
    return _rates_by(df, F.col("cohort"), "cohort")


def stay_outcomes(flags: DataFrame) -> DataFrame:
    """Per index stay: whether any profile row is in the denominator / numerator."""
    return flags.groupBy(*STAY_KEY).agg(
        F.max(F.col("snfrm_denom_yn") == YES).alias("in_denominator"),
        F.max(F.col("snfrm_numer_yn") == YES).alias("in_numerator"))


def index_stay_rate_by(flags: DataFrame, stays: DataFrame, column: str) -> DataFrame:
    """Denominator and numerator index stays per value of a stay column, as stored."""
    outcomes = stay_outcomes(flags).where(F.col("in_denominator"))
    df = null_safe_join(outcomes, stays.select(*STAY_KEY, column), STAY_KEY)
    return (df.groupBy(column)
            .agg(F.count("*").cast("long").alias("denominator_stays"),
                 F.count_if(F.col("in_numerator")).cast("long").alias("numerator_stays"))
            .withColumn("readmission_rate", rate("numerator_stays", "denominator_stays")))


def index_stay_rate_by_diagnosis(flags: DataFrame, stays: DataFrame) -> DataFrame:
    """Denominator and numerator index stays per primary diagnosis."""
    return index_stay_rate_by(flags, stays, "icddiag1")


def readmission_rate_by_index_line(flags: DataFrame, stays: DataFrame) -> DataFrame:
    """Denominator and numerator index stays per acute service category of the index stay."""
    return index_stay_rate_by(flags, stays, "prm_line")


def readmission_setting_mix(flags: DataFrame, index: DataFrame, stays: DataFrame) -> DataFrame:
    """Care setting of the stays that numerator readmission pointers name.

    The pointer is trusted, so a numerator readmission can be a SNF or rehab
    stay, or precede the index stay; this counts (index stay, readmission)
    rows of numerator profile rows by the named stay's setting and category,
    and how many start after the index discharge.
    """
    numer = flags.where(F.col("snfrm_numer_yn") == YES).select(*STAY_KEY, *READMIT_PAIR)
    linked = index.where(F.col("readmit_todate").isNotNull()).select(
        *STAY_KEY, *READMIT_PAIR, "readmit_fromdate", "readmit_todate")
    rows = null_safe_join(numer, linked, [*STAY_KEY, *READMIT_PAIR])
    named = stays.select("member_id", F.col("prm_fromdate_case").alias("readmit_fromdate"),
                         F.col("prm_todate_case").alias("readmit_todate"),
                         F.col("stay_type").alias("readmit_stay_type"),
                         F.col("prm_line").alias("readmit_prm_line"))
    df = null_safe_join(rows, named, ["member_id", "readmit_fromdate", "readmit_todate"])
    after = F.coalesce(F.col("readmit_fromdate") > F.col("prm_todate_case"), F.lit(False))
    return (df.groupBy("readmit_stay_type", "readmit_prm_line")
            .agg(F.count("*").cast("long").alias("readmissions"),
                 F.count_if(after).cast("long").alias("after_discharge")))


def member_measure_summary(index: DataFrame, flags: DataFrame,
                           attribution: DataFrame) -> DataFrame:
    """Index stays, denominator/numerator stays and flagged SNF cases per member."""
    stays_per_member = (index.select(*STAY_KEY).distinct()
                        .groupBy("member_id").agg(F.count("*").cast("long").alias("index_stays")))
    outcomes = (stay_outcomes(flags).groupBy("member_id")
                .agg(F.count_if(F.col("in_denominator")).cast("long").alias("denominator_stays"),
                     F.count_if(F.col("in_numerator")).cast("long").alias("numerator_stays")))
    cases = (attribution.groupBy("member_id")
             .agg(F.count_if(F.col("snfrm_denom_yn") == YES).cast("long")
                  .alias("snf_cases_denominator"),
                  F.count_if(F.col("snfrm_numer_yn") == YES).cast("long")
                  .alias("snf_cases_numerator")))
    out = (stays_per_member.join(never_broadcast(outcomes), "member_id", "left")
           .join(never_broadcast(cases), "member_id", "left"))
    return out.select("member_id", "index_stays",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["denominator_stays", "numerator_stays",
                                  "snf_cases_denominator", "snf_cases_numerator"]])


def unattributed_index_stays(flags: DataFrame, cases: DataFrame, gap_days: int = 1) -> DataFrame:
    """Denominator index stays with no SNF case starting on discharge or the day after.

    Each SNF case start marks the discharge dates it could follow (the start
    and the day before); the stays are anti-joined on (member, discharge).
    """
    key = ["member_id", "caseadmitid", "prm_fromdate_case", "prm_todate_case"]
    denom = flags.where(F.col("snfrm_denom_yn") == YES).groupBy(*key).agg(
        F.max(F.col("snfrm_numer_yn") == YES).alias("_numer"))
    reachable = (cases.where(F.col("prm_fromdate_case").isNotNull())
                 .select("member_id", F.explode(F.sequence(
                     F.date_sub("prm_fromdate_case", gap_days),
                     F.col("prm_fromdate_case"))).alias("prm_todate_case"))
                 .distinct())
    return (denom.join(never_broadcast(reachable), ["member_id", "prm_todate_case"], "left_anti")
            .select(*key, F.when(F.col("_numer"), F.lit("Y")).otherwise(F.lit("N"))
                    .alias("snfrm_numer_yn")))


def days_to_readmission(flags: DataFrame, index: DataFrame) -> DataFrame:
    """Days from index discharge to readmission over numerator rows."""
    numer = flags.where(F.col("snfrm_numer_yn") == YES).select(*STAY_KEY, *READMIT_PAIR)
    linked = index.where(F.col("readmit_fromdate").isNotNull()).select(
        *STAY_KEY, *READMIT_PAIR, "readmit_fromdate")
    df = null_safe_join(numer, linked, [*STAY_KEY, *READMIT_PAIR])
    return (df.groupBy(F.datediff("readmit_fromdate", "prm_todate_case").alias("days"))
            .agg(F.count("*").cast("long").alias("readmissions")))


def snf_length_of_stay(attribution: DataFrame, cases: DataFrame) -> DataFrame:
    """SNF case length by measure outcome."""
    df = attributed_with_start(attribution, cases).withColumn(
        "length_days", F.datediff("case_end", "case_start"))
    return df.groupBy("snfrm_denom_yn", "snfrm_numer_yn").agg(
        F.count("*").cast("long").alias("cases"),
        F.avg("length_days").alias("avg_length_days"),
        F.max("length_days").cast("int").alias("max_length_days"))


def risk_standardized_readmission_ratio(flags: DataFrame, stays: DataFrame,
                                        births: DataFrame) -> DataFrame:
    """Risk-standardised readmission by acute service category of the index stay.

    The case-mix model is indirect standardisation: a stay's expected
    probability is the overall rate of its case-mix cell (age band at
    discharge and diagnosis chapter, the first letter of ``icddiag1``).
    Per group, expected = sum of expected probabilities, the observed/
    expected ratio compares the group with the population, and the
    risk-standardised rate is that ratio times the overall rate.
    """
    outcomes = stay_outcomes(flags).where(F.col("in_denominator"))
    df = null_safe_join(outcomes, stays.select(*STAY_KEY, "icddiag1", "prm_line"), STAY_KEY)
    df = (df.join(never_broadcast(discharge_birth_dates(df, births)), ["member_id", "prm_todate_case"], "left")
          .withColumn("_age", F.floor(F.datediff("prm_todate_case", "dob") / F.lit(365.25)))
          .withColumn("_cell_age", age_band(F.col("_age")))
          .withColumn("_cell_dx", F.coalesce(F.upper(F.substring("icddiag1", 1, 1)), F.lit("?")))
          .withColumn("_y", F.col("in_numerator").cast("double")))
    # Stays are reduced to counts per (group, cell) map-side first; the cell
    # rates and the group sums are then computed over that small table, so
    # no stay-level row is joined and a common cell is never a hot key.
    cell = ["_cell_age", "_cell_dx"]
    per_cell = df.groupBy(F.col("prm_line").alias("group_id"), *cell).agg(
        F.count("*").alias("_n"), F.sum("_y").alias("_obs"))
    cells = per_cell.groupBy(*cell).agg((F.sum("_obs") / F.sum("_n")).alias("_expected"))
    overall = (per_cell.agg((F.sum("_obs") / F.sum("_n")).alias("_overall"))
               .withColumn("_one", F.lit(1)))
    groups = per_cell.join(cells, cell).groupBy("group_id").agg(
        F.sum("_n").cast("long").alias("stays"),
        F.sum("_obs").alias("observed"),
        F.sum(F.col("_n") * F.col("_expected")).alias("expected"))
    ratio = F.when(F.col("expected") > 0, F.col("observed") / F.col("expected"))
    # The overall rate is one row, so broadcasting it is bounded.
    return (groups.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one", "left")
            .select("group_id", "stays", "observed", "expected", ratio.alias("oe_ratio"),
                    (ratio * F.col("_overall")).alias("risk_standardized_rate")))
