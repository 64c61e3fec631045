"""Facility rates and follow-up after discharge, against plain computations."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimflags.operators.follow_up import proportional_hazards
from claimflags.operators.stabilized_rates import stabilized_rates
from claimflags.plans import history_queries, measure_queries


def rates(spark, counts):
    rows = [(f"F{i}", n, k, k / n) for i, (k, n) in enumerate(counts)]
    return spark.createDataFrame(rows, "provider_id string, denominator_cases long, numerator_cases long, "
                                       "readmission_rate double")


def log_likelihood(counts, mean, spread):
    a, b = mean * (1 / spread - 1), (1 - mean) * (1 / spread - 1)
    g = math.lgamma
    return sum(g(a + k) - g(a) + g(b + n - k) - g(b) - g(a + b + n) + g(a + b) for k, n in counts)


def test_stabilized_rates_are_likeliest(spark):
    rng = np.random.default_rng(2)
    sizes = [1, 1, 2, 3, 7, 20, 60, 400, 9000] * 12
    counts = [(int(rng.binomial(n, rng.beta(2, 9))), n) for n in sizes]
    found = stabilized_rates(rates(spark, counts)).collect()
    # Two facilities of different size give a, b back: stabilized * (n + a + b) = k + a.
    one, two = (next(r for r in found if r.denominator_cases == n) for n in (7, 60))
    rows = [[r.stabilized_rate - 1, r.stabilized_rate] for r in (one, two)]
    a, b = np.linalg.solve(rows, [r.numerator_cases - r.stabilized_rate * r.denominator_cases for r in (one, two)])
    mean, spread = a / (a + b), 1 / (a + b + 1)
    best = log_likelihood(counts, mean, spread)
    for m in (mean * 0.999, mean * 1.001):
        assert log_likelihood(counts, m, spread) < best
    for s in (spread * 0.999, spread * 1.001):
        assert log_likelihood(counts, mean, s) < best
    assert best >= max(log_likelihood(counts, m, s) for m in np.linspace(0.02, 0.98, 40) for s in np.logspace(-6, -0.01, 60))
    for r in found:
        assert r.stabilized_rate == pytest.approx((r.numerator_cases + a) / (r.denominator_cases + a + b))
        assert min(r.readmission_rate, mean) - 1e-9 <= r.stabilized_rate <= max(r.readmission_rate, mean) + 1e-9


@pytest.mark.parametrize("counts, expected", [
    ([(1, 1), (0, 1), (0, 1)], [1 / 3] * 3),  # one case each tells nothing of the spread
    ([(2, 10)] * 6, [0.2] * 6),               # more even than chance
    ([(5, 5), (0, 9), (7, 7), (0, 2)], [1, 0, 1, 0]),
    ([(0, 4), (0, 1)], [0, 0]), ([(3, 3)], [1]), ([], [])])
def test_stabilized_rates_at_the_bounds(spark, counts, expected):
    found = {r.provider_id: r.stabilized_rate for r in stabilized_rates(rates(spark, counts)).collect()}
    assert [found[f"F{i}"] for i in range(len(counts))] == pytest.approx(expected)


def follow(spark, folder):
    """(stay, last day, outcome) walked day by day from the collected stages."""
    stays = {tuple(r) for r in measure_queries.index_stays(spark, folder).select(
        "member_id", "prm_fromdate_case", "prm_todate_case").collect() if r.prm_todate_case}
    spans = defaultdict(list)
    for r in history_queries.enrollment_spans(spark, folder).collect():
        spans[r.member_id].append((r.span_start, r.span_end))
    back = {(r.member_id, r.prm_fromdate_case, r.prm_todate_case): r.readmit_fromdate
            for r in measure_queries.readmission_columns_from_dates(spark, folder).collect()}
    for stay in stays:
        ends = [end for start, end in spans[stay[0]] if start <= stay[2] <= end]
        for day in range(31) if ends else ():
            date = stay[2] + dt.timedelta(days=day)
            outcome = "readmitted" if back[stay] == date else "lost" if ends[0] == date else None
            if outcome or day == 30:
                yield stay, day, outcome
                break


@pytest.mark.parametrize("rows", [
    [], [(5, False, float(i)) for i in range(9)],               # no readmission
    [(5, True, 1.0)] * 4, [(3, i > 5, float(i > 5)) for i in range(9)]])  # equal terms; parted by the term
def test_hazards_without_a_single_maximum(spark, rows):
    table = spark.createDataFrame(rows, "day int, readmitted boolean, x double")
    assert [tuple(r) for r in proportional_hazards(table, ["x"]).collect()] == [("x", None, None, None)]
