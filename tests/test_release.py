"""Periodic releases and drift between extracts, on made-up histories and the smallest table set."""

from collections import Counter

import pytest

from claimflags import MeasurePlan
from claimflags.operators import reports
from claimflags.operators.attribution import denominator_exclusion_reasons, flags_from_conditions
from claimflags.plans.release import RELEASE_TABLES, published_release, release_measure
from claimflags.sources.schema import CLAIM_UPDATES_SCHEMA, CLAIMS_CSV_SCHEMA, OUTCLAIMS_SCHEMA
from claimflags.sources.tables import bind_inputs
from tests.scenarios import facility_line, histories, tables
from tests.test_updates import T, _update, _void


def text(row):
    return ",".join("" if value is None else str(value) for value in row)


def test_release(spark, tmp_path):
    """Made-up extracts: a correction overruled by a later file, a new line, and two lines set aside."""
    died = facility_line(21, "stayed_well", status="20")
    lines = [("b", 2, text(died)), ("a", 9, text(facility_line(21, "stayed_well"))), ("a", 1, "header"),
             ("a", 3, text(facility_line(100, "rehabilitated"))), ("a", 4, text(facility_line(None, "returned"))), ("a", 5, "x,y")]
    ups = [_void(1, T(2019, 1, 1), 12), _update(2, T(2019, 1, 1), "replace", facility_line(100, "moved", status="07"))]
    inputs = bind_inputs(tables(spark, histories()))
    extracts, ups = spark.createDataFrame(lines, CLAIMS_CSV_SCHEMA), spark.createDataFrame(ups, CLAIM_UPDATES_SCHEMA)
    folder = str(tmp_path)
    assert published_release(spark, folder) == {}
    flags = release_measure(spark, inputs, extracts, ups, folder, "first")
    claims = {r[0]: r for r in histories()} | {21: died, 100: facility_line(100, "moved", status="07")}
    del claims[12]
    found = published_release(spark, folder)
    assert list(found) == RELEASE_TABLES
    assert sorted(map(tuple, found["claims"].select(OUTCLAIMS_SCHEMA.names).collect()), key=lambda r: r[0]) == [
        claims[k] for k in sorted(claims)]
    plan = MeasurePlan(inputs.replace(outclaims=spark.createDataFrame(list(claims.values()), OUTCLAIMS_SCHEMA)))
    assert sorted(map(tuple, flags.collect())) == sorted(map(tuple, plan.decorate().collect()))
    assert found["rates"].collect() == reports.readmission_rate_by_year(plan.snf_attribution, plan.snf_cases).collect()
    assert {(r.line_number, r.reason) for r in found["rejects"].collect()} == {(4, "no_key"), (5, "field_count")}
    again = release_measure(spark, inputs, extracts, ups, folder, "first")
    assert again.inputFiles() == flags.inputFiles()
    with pytest.raises(ValueError, match="line_number"):
        release_measure(spark, inputs, extracts.drop("line_number"), ups, folder, "second")
    assert not (tmp_path / "second").exists()
