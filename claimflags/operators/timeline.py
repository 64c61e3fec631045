"""Members' histories in time order: coverage spans, stay gaps, episodes.

Ordered scans over a member's stays are split in two levels so that a
member with a very large history is never one task: rows are windowed
within (member, calendar month) and a small per-member window over the
month summaries carries values across months. Per-member windows are only
used over calendar months, which a member has a bounded number of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflags.functions import month_start
from claimflags.operators.coverage import covered_months
from claimflags.spec import YES

STAY_KEY = ["member_id", "prm_fromdate_case", "prm_todate_case"]


def _month_index(date: str) -> F.Column:
    """Months since year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def enrollment_spans(member_time: DataFrame) -> DataFrame:
    """Maximal runs of consecutive covered calendar months per member.

    A member has one row per covered calendar month here, a number bounded
    by the months of history, so the per-member window is small.
    """
    months = (covered_months(member_time)
              .select("member_id", month_start("elig_month").alias("month")).distinct()
              .withColumn("_idx", _month_index("month")))
    run = F.col("_idx") - F.row_number().over(
        Window.partitionBy("member_id").orderBy("month"))
    return (months.withColumn("_run", run)
            .groupBy("member_id", "_run")
            .agg(F.min("month").alias("span_start"), F.max("month").alias("_last"),
                 F.count("*").cast("int").alias("months"))
            .select("member_id", "span_start", F.last_day("_last").alias("span_end"), "months"))


def member_coverage_summary(member_time: DataFrame) -> DataFrame:
    """Covered and uncovered months and first/last covered month per member."""
    covered = F.coalesce(F.col("cover_medical") == YES, F.lit(False))
    # One bit per calendar month, so a member takes one small group a year.
    bit = F.expr("shiftleft(1, coalesce(month(elig_month), 0))")
    month = month_start("elig_month")
    per_year = member_time.groupBy("member_id", F.year("elig_month").alias("_year")).agg(
        F.bit_or(bit).alias("_seen"), F.bit_or(F.when(covered, bit).otherwise(0)).alias("_covered"),
        F.min(F.when(covered, month)).alias("_first"), F.max(F.when(covered, month)).alias("_last"))
    return per_year.groupBy("member_id").agg(
        F.sum(F.bit_count("_covered")).cast("long").alias("covered_months"),
        F.sum(F.bit_count("_seen") - F.bit_count("_covered")).cast("long").alias("uncovered_months"),
        F.min("_first").alias("first_covered"), F.max("_last").alias("last_covered"))


def stay_gaps(stays: DataFrame) -> DataFrame:
    """Each stay with the previous stay's discharge and the days since it.

    Order per member: admission date, then discharge date with NULL last.
    The previous stay is found within the (member, admission month) first;
    the first stay of a month takes the last stay of the member's closest
    earlier month, found over the month summaries.
    """
    rows = (stays.where(F.col("prm_fromdate_case").isNotNull())
            .select(*STAY_KEY, "stay_type")
            .withColumn("_month", month_start("prm_fromdate_case")))
    order = [F.col("prm_fromdate_case"), F.col("prm_todate_case").asc_nulls_last()]
    in_month = Window.partitionBy("member_id", "_month").orderBy(*order)
    rows = (rows.withColumn("_prev", F.lag("prm_todate_case").over(in_month))
            .withColumn("_first", F.row_number().over(in_month) == 1))
    last_key = F.struct(F.col("prm_fromdate_case"), F.col("prm_todate_case").isNull(),
                        F.col("prm_todate_case"))
    month_last = (rows.groupBy("member_id", "_month")
                  .agg(F.max_by("prm_todate_case", last_key).alias("_month_last")))
    carry = month_last.select(
        "member_id", "_month",
        F.lag("_month_last").over(Window.partitionBy("member_id").orderBy("_month"))
        .alias("_carry"))
    out = rows.join(carry, ["member_id", "_month"])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return out.select(*STAY_KEY, "stay_type", prev.alias("prev_todate"),
                      F.datediff("prm_fromdate_case", prev).alias("days_since_prev"))


def care_episodes(stays: DataFrame) -> DataFrame:
    """Group stays into episodes linked by same-day or next-day transfers.

    Stays a and b are linked when a.from <= b.from <= a.to + 1. In order of
    admission (ties by later discharge first), a stay starts a new episode
    exactly when its admission is more than one day after every earlier
    stay's discharge. The running maximum discharge and the running episode
    count are computed within (member, admission month) and carried across
    months from the per-member month summaries.
    """
    rows = (stays.where(F.col("prm_fromdate_case").isNotNull()
                        & F.col("prm_todate_case").isNotNull())
            .select(*STAY_KEY).withColumn("_month", month_start("prm_fromdate_case")))
    order = [F.col("prm_fromdate_case"), F.col("prm_todate_case").desc()]
    in_month = Window.partitionBy("member_id", "_month").orderBy(*order)
    before = in_month.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_before", F.max("prm_todate_case").over(before))
    month_max = rows.groupBy("member_id", "_month").agg(F.max("prm_todate_case").alias("_mmax"))
    by_member = Window.partitionBy("member_id").orderBy("_month")
    carry = month_max.select(
        "member_id", "_month",
        F.max("_mmax").over(by_member.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry_max"))
    rows = rows.join(carry, ["member_id", "_month"])
    prior_max = F.greatest(F.col("_max_before"), F.col("_carry_max"))
    starts = F.coalesce(F.col("prm_fromdate_case") > F.date_add(prior_max, 1), F.lit(True))
    rows = (rows.withColumn("_start", starts.cast("int"))
            .withColumn("_starts_in_month", F.sum("_start").over(
                in_month.rowsBetween(Window.unboundedPreceding, 0))))
    month_starts = rows.groupBy("member_id", "_month").agg(F.sum("_start").alias("_ms"))
    offsets = month_starts.select(
        "member_id", "_month",
        F.coalesce(F.sum("_ms").over(by_member.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    rows = (rows.join(offsets, ["member_id", "_month"])
            .withColumn("_episode", F.col("_offset") + F.col("_starts_in_month")))
    episodes = rows.groupBy("member_id", "_episode").agg(
        F.min("prm_fromdate_case").alias("episode_start"),
        F.max("prm_todate_case").alias("episode_end"),
        F.count("*").cast("long").alias("episode_stays"))
    return rows.join(episodes, ["member_id", "_episode"]).select(
        *STAY_KEY, "episode_start", "episode_end", "episode_stays")


def _day_span(stays: DataFrame) -> tuple | None:
    """Earliest date and number of days covered by both date columns."""
    row = stays.agg(
        F.min(F.least("prm_fromdate_case", "prm_todate_case")).alias("lo"),
        F.max(F.greatest("prm_fromdate_case", "prm_todate_case")).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], (row["hi"] - row["lo"]).days + 1


def overlapping_stay_counts(stays: DataFrame) -> DataFrame:
    """For each stay, how many other stays of the member overlap its dates.

    Stays a and b overlap when a.from <= b.to and b.from <= a.to (sharing one
    day counts). Only stays with both dates are counted. A stay admitted
    after its discharge is taken as recorded: the same rule decides what it
    overlaps, and it does not overlap itself.

    Counting b with b.from <= a.to and b.to >= a.from for every a is a
    two-dimensional dominance count; it is done exactly without pairing a
    member's stays. Days are numbered from the earliest date. The prefix
    b.from <= a.to is split into dyadic blocks of admission days (at most one
    block per bit of a.to + 1), and every stay b is filed under the block
    holding its admission day at each level. Within one (member, level,
    block) a window running over discharge days in falling order gives, at
    each query day y, the number of filed stays with discharge on or after y.
    Stays are first reduced to counts per (member, level, block, discharge
    day) and queries to distinct (member, level, block, admission day), so
    every window holds at most two rows per day of the date range, however
    many stays one member has. Each stay gathers one count per set bit and
    the sum, less the stay itself when its own dates overlap, is the answer.
    """
    rows = (stays.where(F.col("prm_fromdate_case").isNotNull()
                        & F.col("prm_todate_case").isNotNull())
            .select(*STAY_KEY, "stay_type"))
    span = _day_span(rows)
    if span is None:
        return rows.withColumn("overlaps", F.lit(0).cast("long"))
    first_day, days = span
    levels = F.explode(F.sequence(F.lit(0), F.lit(max(days.bit_length() - 1, 0))))
    numbered = rows.select(
        *STAY_KEY, "stay_type",
        F.datediff("prm_fromdate_case", F.lit(first_day)).alias("_from"),
        F.datediff("prm_todate_case", F.lit(first_day)).alias("_to"))

    filed = (numbered.select("member_id", "_from", "_to", levels.alias("_level"))
             .groupBy("member_id", "_level", F.expr("shiftright(_from, _level)").alias("_block"),
                      F.col("_to").alias("_day"))
             .agg(F.count("*").alias("_n")))

    asked = (numbered.select(*STAY_KEY, "stay_type", "_from", (F.col("_to") + 1).alias("_end"),
                             levels.alias("_level"))
             .where(F.expr("shiftright(_end, _level) & 1") == 1)
             .select(*STAY_KEY, "stay_type", "_level",
                     (F.expr("shiftright(_end, _level)") - 1).alias("_block"),
                     F.col("_from").alias("_day")))

    block = ["member_id", "_level", "_block"]
    events = (filed.withColumn("_query", F.lit(False))
              .unionByName(asked.select(*block, "_day").distinct()
                           .withColumn("_n", F.lit(0).cast("long"))
                           .withColumn("_query", F.lit(True))))
    later_first = (Window.partitionBy(*block)
                   .orderBy(F.col("_day").desc(), F.col("_query").asc())
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answers = (events.withColumn("_count", F.sum("_n").over(later_first))
               .where(F.col("_query")).select(*block, "_day", "_count"))

    self_overlap = (F.col("prm_fromdate_case") <= F.col("prm_todate_case")).cast("long")
    return (asked.join(answers, [*block, "_day"])
            .groupBy(*STAY_KEY, "stay_type").agg(F.sum("_count").alias("_total"))
            .select(*STAY_KEY, "stay_type", (F.col("_total") - self_overlap).alias("overlaps")))
