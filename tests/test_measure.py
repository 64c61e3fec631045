"""The measure on hand-built claim histories."""

import datetime as dt

import pytest

from claimflags import MeasurePlan, SnfrmDecorator, calculate_snfrm_decorator
from tests.scenarios import (ACUTE, EXPECTED_FLAGS, FACILITY, RETURN, acute_line, days, facility_line,
                             histories, months, rehab_line, return_line, tables, usual_history,
                             usual_tables, year_of_cover)


D = dt.date


def flags(df):
    return {r.sequencenumber: (r.snfrm_numer_yn, r.snfrm_denom_yn) for r in df.collect()}


def snf_flags(spark, **kw):
    """Flags of line 2, the usual member's facility line."""
    return flags(calculate_snfrm_decorator(usual_tables(spark, **kw)))[2]


def test_every_way_in_and_out_of_the_measure(spark):
    rows = calculate_snfrm_decorator(tables(spark, histories())).collect()
    assert len(rows) == len(histories())
    assert {r.sequencenumber: tuple(r)[1:] for r in rows} == {
        row[0]: EXPECTED_FLAGS.get(row[0], ("N", "N")) for row in histories()}


def test_decorator_contract(spark):
    out = SnfrmDecorator().calc_decorator(dfs_input=tables(spark, histories()))
    assert out.columns == ["sequencenumber", "snfrm_numer_yn", "snfrm_denom_yn"]
    assert all(SnfrmDecorator.validate_decor_column_name(c) for c in out.columns[1:])
    assert not SnfrmDecorator.validate_decor_column_name("numer")


def test_older_input_names_bind(spark):
    t = tables(spark, histories())
    t["member"] = t.pop("members")
    t["reference"] = t.pop("exclusion_codes")
    assert flags(calculate_snfrm_decorator(t))[11] == ("Y", "Y")


def test_missing_table_or_column_fails(spark):
    t = tables(spark, histories())
    with pytest.raises(KeyError):
        calculate_snfrm_decorator({k: v for k, v in t.items() if k != "member_time"})
    t["members"] = t["members"].drop("dob")
    with pytest.raises(ValueError):
        calculate_snfrm_decorator(t)


@pytest.mark.parametrize("dob,expected", [(days(ACUTE[1], -23_741), ("N", "N")),
                                          (days(ACUTE[1], -23_742), ("Y", "Y"))])
def test_age_threshold_in_days(spark, dob, expected):
    assert snf_flags(spark, members=[("usual", dob)]) == expected


@pytest.mark.parametrize("members", [[], [("usual", None)]])
def test_missing_birth_date_drops_stays(spark, members):
    assert snf_flags(spark, members=members) == ("N", "N")


def test_duplicate_member_and_code_rows_change_nothing(spark):
    t = usual_tables(spark, members=[("usual", D(1938, 9, 7))] * 3,
                        codes=["C349", "C349", "A999"])
    out = calculate_snfrm_decorator(t)
    assert out.count() == 3 and flags(out)[2] == ("Y", "Y")


@pytest.mark.parametrize("start,expected", [(days(ACUTE[1], 30), ("N", "N")),
                                            (days(ACUTE[1], 31), ("Y", "Y"))])
def test_second_snf_start_in_window(spark, start, expected):
    extra = [facility_line(30, "usual", (start, days(start, 5)), case="second")]
    assert snf_flags(spark, extra=extra) == expected


def test_rehab_starts_multiply_snf_count(spark):
    one = [rehab_line(30, "usual", (D(2015, 8, 4), D(2015, 8, 13)))]
    two = one + [rehab_line(31, "usual", (D(2015, 10, 4), D(2015, 10, 13)), case="rh2")]
    assert snf_flags(spark, extra=one) == ("Y", "Y")
    assert snf_flags(spark, extra=two) == ("N", "N")


def test_snf_status_excludes_without_date_limit(spark):
    extra = [facility_line(30, "usual", (D(2015, 8, 4), D(2015, 8, 20)), status="07", case="old")]
    assert snf_flags(spark, extra=extra) == ("N", "N")
    assert snf_flags(spark, replace={2: facility_line(2, "usual", status="20")}) == ("N", "N")


@pytest.mark.parametrize("gaps,expected", [(1, ("Y", "Y")), (2, ("N", "N"))])
def test_coverage_threshold(spark, gaps, expected):
    mt = year_of_cover("usual")[gaps:]
    assert snf_flags(spark, member_time=mt) == expected


def test_two_dates_in_a_month_count_twice(spark):
    mt = (months("usual", (2016, 12), (2017, 6), day=2)
          + months("usual", (2016, 12), (2017, 6)))
    assert snf_flags(spark, member_time=mt) == ("Y", "Y")


@pytest.mark.parametrize("start,expected", [(days(ACUTE[1], 1), ("Y", "Y")),
                                            (days(ACUTE[1], 2), ("N", "N"))])
def test_snf_case_must_start_within_a_day(spark, start, expected):
    snf = facility_line(2, "usual", (start, FACILITY[1]))
    assert snf_flags(spark, replace={2: snf}) == expected


def test_flags_reach_every_line_of_the_snf_case(spark):
    extra = [(40, "usual", "facility", None, D(2017, 5, 15), D(2017, 5, 15), "N", "N",
              "N", "N", "N", None, 0, "Z000", "P32")]
    got = flags(calculate_snfrm_decorator(usual_tables(spark, extra=extra)))
    assert got[2] == ("Y", "Y") and got[40] == ("Y", "Y")


def test_null_index_case_fails_enrollment(spark):
    idx = acute_line(1, "usual", case=None)
    assert snf_flags(spark, replace={1: idx}) == ("N", "N")


def test_planned_readmission_keeps_denominator(spark):
    readmit = return_line(3, "usual", planned="Y")
    assert snf_flags(spark, replace={3: readmit}) == ("N", "Y")


def test_no_claim_lines_gives_empty_result(spark):
    t = usual_tables(spark)
    t["outclaims"] = t["outclaims"].limit(0)
    out = calculate_snfrm_decorator(t)
    assert out.count() == 0 and len(out.columns) == 3


def test_invariants_and_partitioning(spark):
    claims = histories() + usual_history()[:1]
    t = tables(spark, claims)
    base = sorted(tuple(r) for r in calculate_snfrm_decorator(t).collect())
    assert len(base) == len(claims)
    assert all(r[1] in "YN" and r[2] in "YN" for r in base)
    assert all(r[2] == "Y" for r in base if r[1] == "Y")
    t2 = {k: v.repartition(7) for k, v in t.items()}
    assert sorted(tuple(r) for r in calculate_snfrm_decorator(t2).collect()) == base


def test_plan_stays_in_the_jvm_without_pairing(spark):
    plan = MeasurePlan(tables(spark, histories())).decorate()
    text = plan._jdf.queryExecution().executedPlan().toString()
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"]:
        assert node not in text


@pytest.mark.parametrize("admits,expected", [(0, ("Y", "Y")), (2, ("N", "N"))])
def test_stay_keeps_line_with_most_admissions(spark, admits, expected):
    extra = [acute_line(30, "usual", diagnosis="C349",
                        admits=admits)]
    assert snf_flags(spark, extra=extra) == expected


def test_admission_tie_keeps_lowest_line_key(spark):
    extra = [acute_line(30, "usual", diagnosis="C349")]
    assert snf_flags(spark, extra=extra) == ("Y", "Y")


def test_pointer_matching_two_stays_doubles_snf_count(spark):
    extra = [return_line(30, "usual", (D(2017, 7, 3), D(2017, 7, 9)))]
    assert snf_flags(spark, extra=extra) == ("N", "N")


def test_pointer_matches_with_different_plans_double_coverage(spark):
    extra = [return_line(30, "usual", (D(2017, 7, 3), D(2017, 7, 9)), planned="Y")]
    mt = months("usual", (2016, 12), (2017, 6))
    assert snf_flags(spark, extra=extra, member_time=mt) == ("Y", "Y")


def test_readmission_dates_are_not_checked(spark):
    readmit = return_line(3, "usual", (days(RETURN[0], 130), days(RETURN[1], 130)))
    assert snf_flags(spark, replace={3: readmit}) == ("Y", "Y")


@pytest.mark.parametrize("change", [{"potential": "N"}, {"transfer": "N"}])
def test_index_stay_needs_potential_and_transfer(spark, change):
    row = list(acute_line(1, "usual"))
    if "potential" in change:
        row[9] = change["potential"]
    else:
        row[6] = change["transfer"]
    assert snf_flags(spark, replace={1: tuple(row)}) == ("N", "N")


def test_snf_stay_without_discharge_date(spark):
    snf = facility_line(2, "usual", (FACILITY[0], None))
    assert snf_flags(spark, replace={2: snf}) == ("N", "N")
    old = [facility_line(30, "usual", (D(2015, 8, 4), D(2015, 8, 20)), status="01", case="old")]
    assert snf_flags(spark, replace={2: snf}, extra=old) == ("Y", "Y")


def test_best_flags_among_competing_index_stays(spark):
    row = list(acute_line(30, "usual", (days(ACUTE[0], 1), ACUTE[1]), case="other"))
    row[10] = "N"
    assert snf_flags(spark, extra=[tuple(row)]) == ("Y", "Y")


def test_acute_line_with_snf_dates_replaces_the_snf_stay(spark):
    extra = [acute_line(30, "usual", FACILITY, case="acute2",
                        admits=2, pointer=None)]
    assert snf_flags(spark, extra=extra) == ("N", "N")


def test_mistyped_input_column_fails_before_work(spark):
    t = tables(spark, histories())
    t["outclaims"] = t["outclaims"].withColumn("prm_admits", t["outclaims"]["prm_admits"].cast("int"))
    with pytest.raises(ValueError):
        calculate_snfrm_decorator(t)
