"""Small hand-built claim histories for the measure's tests.

All members, cases, dates and histories are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from claimflags.sources.schema import (EXCLUSION_CODES_SCHEMA, MEMBER_TIME_SCHEMA,
                                       MEMBERS_SCHEMA, OUTCLAIMS_SCHEMA)

D = dt.date


# The usual history: an acute stay, a nursing facility from the day after, and a return to hospital.
ACUTE = (D(2017, 5, 2), D(2017, 5, 10))
FACILITY = (D(2017, 5, 11), D(2017, 5, 24))
RETURN = (D(2017, 5, 24), D(2017, 5, 29))
OLD_ENOUGH = D(1938, 9, 7)


def days(date, count):
    return date + dt.timedelta(days=count)


def line(seq, member, case, category, dates, status="01", transfer="N", eligible="N", planned="N",
         potential="N", returned="N", pointer=None, admits=1, diagnosis="J189"):
    return (seq, member, case, status, *dates, transfer, eligible, planned, potential, returned,
            pointer, admits, diagnosis, category)


def acute_line(seq, member, dates=ACUTE, case="acute", pointer="return", **values):
    """An acute stay that ended in a transfer to a nursing facility."""
    usual = {"status": "03", "transfer": "Y", "potential": "Y", "returned": "Y" if pointer else "N"}
    return line(seq, member, case, "I12", dates, pointer=pointer, **usual | values)


def facility_line(seq, member, dates=FACILITY, case="facility", **values):
    return line(seq, member, case, "I31", dates, **{"status": "01"} | values)


def return_line(seq, member, dates=RETURN, case="return", **values):
    """An unplanned stay that counts as a readmission."""
    return line(seq, member, case, "I12", dates, **{"eligible": "Y"} | values)


def rehab_line(seq, member, dates, case="rehab"):
    return line(seq, member, case, "I11b", dates)


def months(member, first, last, day=20, cover="Y"):
    year, month = first
    rows = []
    while (year, month) <= last:
        rows.append((member, D(year, month, day), cover))
        year, month = year + month // 12, month % 12 + 1
    return rows


def year_of_cover(member):
    """The 14 months from a year before the acute stay's discharge to the end of the risk window."""
    return months(member, (2016, 5), (2017, 6))


def histories():
    """One member for each way in or out of the measure."""
    return [
        acute_line(10, "returned"), facility_line(11, "returned"), return_line(12, "returned"),
        acute_line(20, "stayed_well", pointer=None), facility_line(21, "stayed_well"),
        acute_line(30, "planned_return"), facility_line(31, "planned_return"),
        return_line(32, "planned_return", planned="Y"),
        acute_line(40, "cancer", diagnosis="C349"), facility_line(41, "cancer"), return_line(42, "cancer"),
        acute_line(50, "died", pointer=None), facility_line(51, "died", status="20"),
        acute_line(60, "moved"), facility_line(61, "moved"), return_line(62, "moved"),
        facility_line(63, "moved", (D(2017, 6, 1), D(2017, 6, 20)), case="second"),
        acute_line(70, "rehabilitated"), facility_line(71, "rehabilitated"),
        return_line(72, "rehabilitated"), rehab_line(73, "rehabilitated", (D(2017, 5, 30), D(2017, 6, 8))),
        acute_line(80, "uninsured"), facility_line(81, "uninsured"), return_line(82, "uninsured"),
        acute_line(90, "young"), facility_line(91, "young"), return_line(92, "young"),
        acute_line(95, "went_home", pointer=None), facility_line(96, "went_home", (D(2017, 5, 13), D(2017, 5, 30))),
    ]


MEMBERS = sorted({row[1] for row in histories()})
# (numerator, denominator) of facility lines, by the measure's rules; all other lines are N and N.
# A second facility or rehabilitation start within the window, an excluded diagnosis, a death, missing
# coverage and an age under 65 leave the denominator; a facility start after two days is no transfer.
EXPECTED_FLAGS = {11: ("Y", "Y"), 21: ("N", "Y"), 31: ("N", "Y")}


def tables(spark, claims, members=None, member_time=None, codes=("C349", "C50")):
    if members is None:
        members = [(m, D(1960, 1, 1) if m == "young" else OLD_ENOUGH) for m in MEMBERS]
    if member_time is None:
        member_time = [row for m in MEMBERS if m != "uninsured" for row in year_of_cover(m)]
    return {
        "outclaims": spark.createDataFrame(claims, OUTCLAIMS_SCHEMA),
        "members": spark.createDataFrame(members, MEMBERS_SCHEMA),
        "member_time": spark.createDataFrame(member_time, MEMBER_TIME_SCHEMA),
        "exclusion_codes": spark.createDataFrame([(c,) for c in codes], EXCLUSION_CODES_SCHEMA),
    }


def usual_history(extra=(), replace=None):
    """Lines 1 to 3 of one member who returned to hospital, with lines replaced or added."""
    rows = {1: acute_line(1, "usual"), 2: facility_line(2, "usual"), 3: return_line(3, "usual")}
    return list((rows | (replace or {})).values()) + list(extra)


def usual_tables(spark, extra=(), replace=None, members=None, member_time=None, codes=("C349",)):
    members = [("usual", OLD_ENOUGH)] if members is None else members
    member_time = year_of_cover("usual") if member_time is None else member_time
    return tables(spark, usual_history(extra, replace), members, member_time, codes)
