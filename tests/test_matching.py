"""Pairs of stays discharged to skilled nursing and home."""

import random

import pytest

from claimflags.operators.matching import CALIPER, GRID, match_balance, matched_rates, matched_stays

SCHEMA = "sequencenumber long, destination string, propensity double, readmitted string, age_years double"


def check_pairs(rows):
    """No two stays of different destinations are nearer to each other than each is to its partner."""
    stays = {r.sequencenumber: r for r in rows}
    gap = {}
    for r in rows:
        partner = stays.get(r.matched_sequencenumber)
        assert (partner is None) == (r.matched_sequencenumber is None)
        if partner:
            assert partner.matched_sequencenumber == r.sequencenumber and partner.destination != r.destination
        gap[r.sequencenumber] = abs(r.propensity - partner.propensity) if partner else float("inf")
        assert not partner or gap[r.sequencenumber] <= CALIPER
    home = [r for r in rows if r.destination == "home"]
    for a in rows:
        for b in home if a.destination == "snf" else ():
            apart = abs(a.propensity - b.propensity)
            assert apart > CALIPER or apart >= min(gap[a.sequencenumber], gap[b.sequencenumber])
    return sum(r.matched_sequencenumber is not None for r in rows) // 2


@pytest.mark.parametrize("snf, home, values", [(150, 80, 3000), (90, 200, 12), (40, 40, 1), (30, 0, 50), (0, 0, 1)])
def test_pairs_are_stable(spark, snf, home, values):
    rng = random.Random(snf)
    rows = [(i, "snf" if i < snf else "home", rng.randrange(values) * (GRID // values) / GRID, rng.choice("YN"), i * 1.0)
            for i in range(snf + home)]
    found = matched_stays(spark.createDataFrame(rows, SCHEMA))
    pairs = check_pairs(found.collect())
    assert found.count() == len(rows) and pairs <= min(snf, home)
    assert pairs == min(snf, home) or values > 1
    rates = matched_rates(found).first()
    of = lambda name: [r.readmitted == "Y" for r in found.collect() if r.matched_sequencenumber is not None and r.destination == name]
    assert rates.pairs == pairs and (not pairs or rates.difference == pytest.approx(
        (sum(of("snf")) - sum(of("home"))) / pairs))
    assert match_balance(found, ("age_years",)).count() == 1
