"""Facility rates drawn towards the average by how little each facility's counts say.

True rates are taken to follow one beta distribution with mean m, and a facility's
numerator cases to be binomial. With t = 1 / (a + b), a and b being the beta
parameters, a facility with k of n cases adds to the log-likelihood

    sum over j < k of log(m + j t) + sum over j < n - k of log(1 - m + j t)
    - sum over j < n of log(1 + j t),

which holds from t = 0 (all true rates equal) on. Only the distinct values of k, n - k
and n matter, and those are few: distinct counts that add up to N cases are at most
the square root of 2 N.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST = 16  # terms added one by one; the others follow from Stirling's series


def _log_gamma_rest(x: np.ndarray) -> np.ndarray:
    return 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5)


def rising_sums(start: float, step: float, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of log(start + j step) and of 1 / (start + j step) over j below each length."""
    if step == 0:
        return lengths * np.log(start), lengths / start
    j = np.arange(FIRST)
    terms = np.where(j < lengths[:, None], start + j * step, 1.0)
    logs, inverses = np.log(terms).sum(axis=1), np.where(j < lengths[:, None], 1 / terms, 0).sum(axis=1)
    more = np.maximum(lengths - FIRST, 0)
    low = (start + FIRST * step) / step
    high = low + more
    growth = np.log1p(more / low)
    logs += np.where(more > 0, more * np.log(low * step) + (high - 0.5) * growth - more
                     + _log_gamma_rest(high) - _log_gamma_rest(low), 0)
    digamma_rest = lambda x: -1 / (2 * x) - 1 / (12 * x ** 2) + 1 / (120 * x ** 4) - 1 / (252 * x ** 6)
    inverses += np.where(more > 0, (growth + digamma_rest(high) - digamma_rest(low)) / step, 0)
    return logs, inverses


class RateSpread:
    """The likelihood of all facilities' counts, from how many facilities have each count."""

    def __init__(self, numerators: dict[int, int], others: dict[int, int], cases: dict[int, int]):
        self.parts = [(np.array(list(c), float), np.array(list(c.values()), float))
                      for c in (numerators, others, cases)]

    def _sums(self, mean: float, step: float):
        for start, (values, facilities) in zip((mean, 1 - mean, 1.0), self.parts):
            logs, inverses = rising_sums(start, step, values)
            # The sums of j / (start + j step), which the slope along the step is made of.
            weighted = (values * (values - 1) / 2 / start if step == 0 else (values - start * inverses) / step)
            yield facilities @ logs, facilities @ inverses, facilities @ weighted

    def log_likelihood(self, mean: float, step: float) -> float:
        k, rest, n = (logs for logs, _, _ in self._sums(mean, step))
        return k + rest - n

    def best_mean(self, step: float) -> float:
        """The likelihood has one peak along the mean, so its slope is halved in."""
        low, high = 0.0, 1.0
        while high - low > 1e-15 and low < (middle := (low + high) / 2) < high:
            (_, up, _), (_, down, _), _ = self._sums(middle, step)
            low, high = (middle, high) if up > down else (low, middle)
        return (low + high) / 2

    def slope(self, step: float) -> float:
        """How the likelihood at the best mean changes with the step."""
        k, rest, n = (weighted for _, _, weighted in self._sums(self.best_mean(step), step))
        return k + rest - n

    def fit(self) -> tuple[float, float]:
        """The likeliest mean and step; infinity if every facility's rate is 0 or 1 for good."""
        (k, k_count), (rest, rest_count), (n, n_count) = self.parts
        ones, zeros = k @ k_count, rest @ rest_count
        if not ones or not zeros:
            return float(ones > 0), 0.0
        steps = [0.0, *np.logspace(-7, 7, 57)]
        slopes = [self.slope(s) for s in steps]
        peaks = [0.0]
        for low, high, before, after in zip(steps, steps[1:], slopes, slopes[1:]):
            if before > 0 >= after:
                while high - low > 1e-14 * high and low < (middle := (low + high) / 2) < high:
                    low, high = (middle, high) if self.slope(middle) > 0 else (low, middle)
                peaks.append((low + high) / 2)
        fits = [(self.log_likelihood(self.best_mean(s), s), self.best_mean(s), s) for s in peaks]
        facilities = n_count.sum()
        pure_ones, pure_zeros = (facilities - c[v > 0].sum() for v, c in ((rest, rest_count), (k, k_count)))
        if pure_ones + pure_zeros == facilities:
            share = pure_ones / facilities
            fits.append((pure_ones * np.log(share) + pure_zeros * np.log(1 - share), share, np.inf))
        best = max(fit[0] for fit in fits)
        # Of equally likely steps the smallest holds.
        return next((mean, step) for value, mean, step in fits if value >= best - 1e-10 * (1 + abs(best)))


def stabilized_rates(rates: DataFrame) -> DataFrame:
    """Add each facility's expected true rate, ``stabilized_rate``, to its counts.

    ``rates`` has ``denominator_cases`` (1 or more), ``numerator_cases`` and
    ``readmission_rate`` per facility and is read twice. The expected rate lies between the facility's own and the
    mean; with few cases it is near the mean.
    """
    counts = [F.col("numerator_cases"), F.col("denominator_cases") - F.col("numerator_cases"),
              F.col("denominator_cases")]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), c.alias("value")) for i, c in enumerate(counts)]))
    found = rates.select(values.alias("v")).groupBy("v.part", "v.value").count().collect()
    if not found:
        return rates.withColumn("stabilized_rate", F.lit(None).cast("double"))
    mean, step = RateSpread(*({r.value: r["count"] for r in found if r.part == i} for i in range(3))).fit()
    own = F.col("readmission_rate")
    drawn = own if step == np.inf else ((F.col("numerator_cases") * F.lit(step) + F.lit(mean))
                                        / (F.col("denominator_cases") * F.lit(step) + F.lit(1.0)))
    # Rounding may put the result past one of its bounds.
    bounded = F.greatest(F.least(drawn, F.greatest(own, F.lit(mean))), F.least(own, F.lit(mean)))
    return rates.withColumn("stabilized_rate", bounded)
