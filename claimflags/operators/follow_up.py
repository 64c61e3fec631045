"""Time from the index discharge to readmission, for members whose coverage may end first.

A stay is followed by day for at most the 30 days of the risk window, so whatever its
risk sets need is a sum per day: no step holds more than 31 rows on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflags.functions import month_start, never_broadcast
from claimflags.operators.reports import null_safe_join
from claimflags.operators.risk_model import prior_stay_counts
from claimflags.operators.stays import STAY_KEY
from claimflags.operators.timeline import enrollment_spans
from claimflags.spec import SPEC

TERMS = ["age_years", "length_days", "prior_stays"]


def followed_stays(index: DataFrame, from_dates: DataFrame, member_time: DataFrame) -> DataFrame:
    """Each index stay with its last followed day and how following it ended.

    Days count from the discharge. ``outcome`` is 'readmitted', 'lost' (coverage ended) or
    'completed' (the whole window passed). Stays discharged outside any coverage span are left out.
    ``from_dates`` holds the readmissions found by date (``episodes.readmission_columns_from_dates``).
    Spans are joined month by month, so a member with many stays is spread over months.
    """
    months = enrollment_spans(member_time).select(
        "member_id", "span_end", F.explode(F.sequence("span_start", "span_end", F.expr("interval 1 month")))
        .alias("_month"))
    stays = (index.select(*STAY_KEY).distinct().where(F.col("prm_todate_case").isNotNull())
             .withColumn("_month", month_start("prm_todate_case")).join(never_broadcast(months), ["member_id", "_month"]))
    df = null_safe_join(stays, from_dates.select(*STAY_KEY, "readmit_fromdate"), STAY_KEY, "left")
    readmitted = F.datediff("readmit_fromdate", "prm_todate_case")
    lost = F.datediff("span_end", "prm_todate_case")
    day = F.least(readmitted, lost, F.lit(SPEC.risk_window_days))
    outcome = (F.when(readmitted == day, "readmitted").when(lost == day, "lost").otherwise("completed"))
    return df.select(*STAY_KEY, day.alias("day"), outcome.alias("outcome"))


def readmission_free_curve(followed: DataFrame) -> DataFrame:
    """Per day since discharge, the share of stays still free of readmission.

    The product-limit estimate: each day keeps the share of those still followed who are not
    readmitted on it, so a member whose coverage ends counts until then.
    """
    counts = followed.groupBy("day").agg(
        F.count("*").alias("_ended"), *[F.count_if(F.col("outcome") == name).alias(name) for name in ("readmitted", "lost")])
    days = followed.sparkSession.range(SPEC.risk_window_days + 1).select(F.col("id").cast("int").alias("day"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    # 31 rows: one task orders them.
    later, sooner = (Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0) for order in (F.desc("day"), F.asc("day")))
    kept = F.when(F.col("at_risk") > 0, 1 - F.col("readmitted") / F.col("at_risk")).otherwise(1.0)
    return (days.join(counts, "day", "left")
            .select("day", F.sum(count("_ended")).over(later).alias("at_risk"),
                    count("readmitted").alias("readmitted"), count("lost").alias("lost"))
            .withColumn("readmission_free_share", F.product(kept).over(sooner)))


def hazard_terms(followed: DataFrame, stays: DataFrame, ages: DataFrame) -> DataFrame:
    """Followed stays with their age, length and earlier stays; those without an admission date are left out.

    ``ages`` has ``age_days`` per member and discharge date.
    """
    per_discharge = (ages.where(F.col("prm_todate_case").isNotNull()).select("member_id", "prm_todate_case", "age_days")
                     .join(never_broadcast(prior_stay_counts(stays)), ["member_id", "prm_todate_case"]))
    return (followed.where(F.col("prm_fromdate_case").isNotNull())
            .join(never_broadcast(per_discharge), ["member_id", "prm_todate_case"])
            .select("day", (F.col("outcome") == "readmitted").alias("readmitted"),
                    (F.col("age_days") / 365.25).alias("age_years"),
                    F.datediff("prm_todate_case", "prm_fromdate_case").cast("double").alias("length_days"), "prior_stays"))


def _step(rows: DataFrame, terms: list[F.Column], beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, its slope and curvature, from sums per followed day."""
    size = len(terms)
    score = sum((t * float(b) for t, b in zip(terms, beta)), F.lit(0.0))
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    weight = F.exp(score)
    sums = rows.groupBy("day").agg(
        F.sum(weight), *[F.sum(weight * t) for t in terms], *[F.sum(weight * terms[i] * terms[j]) for i, j in pairs],
        F.count_if("readmitted"), F.sum(F.when(F.col("readmitted"), score)),
        *[F.sum(F.when(F.col("readmitted"), t)) for t in terms]).orderBy(F.desc("day")).collect()
    value, slope, curve = 0.0, np.zeros(size), np.zeros((size, size))
    at_risk = np.zeros(1 + size + len(pairs))
    for row in sums:  # from the last day back, so everybody followed longer is already in
        at_risk += np.array(row[1:1 + len(at_risk)], float)
        events, total, *own = (x or 0.0 for x in row[1 + len(at_risk):])
        mean, square = at_risk[1:1 + size] / at_risk[0], np.zeros((size, size))
        for (i, j), s in zip(pairs, at_risk[1 + size:] / at_risk[0]):
            square[i, j] = square[j, i] = s
        value += total - events * np.log(at_risk[0])
        slope += np.array(own) - events * mean
        curve += events * (square - np.outer(mean, mean))
    return value, slope, curve


def proportional_hazards(rows: DataFrame, terms: list[str] = TERMS, most_steps: int = 60) -> DataFrame:
    """Coefficients of a proportional hazards model of readmission, by Newton steps over all rows.

    ``rows`` has ``day`` (last followed), ``readmitted`` and the terms, and is read once a step. Returns
    ``term``, ``coefficient``, ``hazard_ratio`` and ``standard_error``; all null if the likelihood has no
    single finite maximum: without readmissions, with terms that depend on each other, or where a term
    parts the readmitted from all others.
    """
    spread = rows.agg(*[f(t) for t in terms for f in (F.avg, F.stddev_pop)]).first()
    means, widths = np.array([x or 0.0 for x in spread], float).reshape(-1, 2).T
    result = np.full((len(terms), 3), np.nan)
    if (widths > 0).all():
        scaled = [(F.col(t) - float(m)) / float(w) for t, m, w in zip(terms, means, widths)]
        beta = np.zeros(len(terms))
        value, slope, curve = _step(rows, scaled, beta)
        for _ in range(most_steps):
            if np.linalg.eigvalsh(curve)[0] <= 1e-9 * max(np.trace(curve), 1e-9):
                break
            move = np.linalg.solve(curve, slope)
            while True:
                after = _step(rows, scaled, beta + move)
                if after[0] >= value - 1e-9 * (1 + abs(value)) or np.abs(move).max() < 1e-12:
                    break
                move /= 2
            beta, (value, slope, curve) = beta + move, after
            if np.abs(move).max() < 1e-9:
                result = np.column_stack([beta / widths, np.exp(beta / widths),
                                          np.sqrt(np.diag(np.linalg.inv(curve))) / widths])
                break
    known = not np.isnan(result).any()
    return rows.sparkSession.createDataFrame(
        [(t, *(map(float, r) if known else (None,) * 3)) for t, r in zip(terms, result)],
        "term string, coefficient double, hazard_ratio double, standard_error double")
