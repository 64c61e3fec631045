"""Queries on the smallest table set against their reference SQL in DuckDB."""

import collections

import duckdb
import pytest

from claimflags.plans import (estimate_queries, measure_sql,
                              report_queries, update_queries)

TABLES = ["outclaims", "members", "member_time", "exclusion_codes", "claim_updates",
          "claims_csv"]


@pytest.fixture(scope="module")
def duck(small_folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_folder}/{t}.parquet')")
    return con


def _rows(rows):
    return collections.Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_restated_rates_match_each_year_end(spark, small_folder, duck):
    """Each report equals the yearly rates over the claims merged up to its year end."""
    found = update_queries.rate_restatement_history(spark, small_folder).collect()
    rates = {(r.as_of.year, r.snf_year): r for r in found}
    first, last = duck.sql("SELECT min(year(timezone('UTC', received_at))), "
                           "max(year(timezone('UTC', received_at))) FROM claim_updates").fetchall()[0]
    expected = {}
    for year in range(first, last + 1):
        known = f"FROM (SELECT * FROM claim_updates WHERE year(timezone('UTC', received_at)) <= {year})"
        merged = update_queries.CLAIM_UPDATES_MERGE_SQL.replace("FROM claim_updates", known)
        rows = duck.sql(measure_sql.over_claims(merged, """
            SELECT year(s.start), count(*), count(*) FILTER (WHERE a.snfrm_numer_yn = 'Y')
            FROM attribution a JOIN (SELECT member_id, caseadmitid, min(prm_fromdate_case) AS start
                                     FROM snf_cases GROUP BY ALL) s
              ON a.member_id = s.member_id AND a.caseadmitid IS NOT DISTINCT FROM s.caseadmitid
            WHERE a.snfrm_denom_yn = 'Y' GROUP BY 1""")).fetchall()
        expected |= {(year, r[0]): (r[1], r[2]) for r in rows if r[0] <= year}
    assert expected and len(rates) == len(found)
    assert {k: (r.denominator_cases, r.numerator_cases) for k, r in rates.items()} == expected
    for (year, snf_year), row in rates.items():
        before = rates.get((year - 1, snf_year))
        change = before and row.readmission_rate - before.readmission_rate
        assert row.rate_change == (change and pytest.approx(change))


def test_risk_standardized_ratio_balances_observed_and_expected(spark, small_folder, duck):
    """Indirect standardisation: expected readmissions sum to the observed ones."""
    rows = report_queries.risk_standardized_readmission_ratio(spark, small_folder).collect()
    stays, numer = duck.execute(measure_sql.over_stages("""
        , outcomes AS (
            SELECT member_id, prm_fromdate_case, prm_todate_case,
                   bool_or(snfrm_numer_yn = 'Y') AS numer
            FROM flags GROUP BY 1, 2, 3 HAVING bool_or(snfrm_denom_yn = 'Y'))
        SELECT count(*), count(*) FILTER (WHERE numer) FROM outcomes""")).fetchone()
    assert sum(r["stays"] for r in rows) == stays
    assert sum(r["observed"] for r in rows) == pytest.approx(numer)
    assert sum(r["expected"] for r in rows) == pytest.approx(numer)
    overall = numer / stays
    for r in rows:
        if r["oe_ratio"] is not None:
            assert r["oe_ratio"] == pytest.approx(r["observed"] / r["expected"])
            assert r["risk_standardized_rate"] == pytest.approx(r["oe_ratio"] * overall)


def test_risk_model_scores_each_later_stay_once(spark, small_folder):
    scored = estimate_queries.readmission_risk_model(spark, small_folder).collect()
    keys = [(r["member_id"], r["prm_fromdate_case"], r["prm_todate_case"]) for r in scored]
    assert len(keys) == len(set(keys))
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in scored)
    assert all(r["prm_todate_case"].year == 2019 for r in scored if r["prm_todate_case"])

