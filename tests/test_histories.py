"""Readmission chains, care episodes and overlaps against brute force on made-up stays."""

import datetime as dt
import random

from pyspark.sql import functions as F

from claimflags.operators.chains import readmission_chains
from claimflags.operators.timeline import care_episodes, overlapping_stay_counts, stay_gaps

D = dt.date
STAYS = ("member_id string, prm_fromdate_case date, prm_todate_case date, caseadmitid string, "
         "prm_readmit_all_cause_caseid string, prm_plannedadmit_thrusnf_elig_yn string, "
         "prm_plannedadmit_thrusnf_yn string, stay_type string")


def _random_stays(seed=3, members=4, per_member=25):
    rng = random.Random(seed)
    rows, seen = [], set()
    for m in range(members):
        for _ in range(per_member):
            start = D(2018, 1, 1) + dt.timedelta(days=rng.randrange(120))
            end = start + dt.timedelta(days=rng.randrange(-3, 12))  # some swapped dates
            if (m, start, end) in seen:
                continue
            seen.add((m, start, end))
            case = f"C{rng.randrange(15)}"
            pointer = rng.choice([None, "none", f"C{rng.randrange(15)}"])
            rows.append((f"M{m}", start, end, case, pointer, "Y", "N", "IP_Acute"))
    return rows


def test_care_episodes_match_connected_components(spark):
    rows = _random_stays()
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5])
           for r in care_episodes(spark.createDataFrame(rows, STAYS)).collect()}
    for member in {r[0] for r in rows}:
        stays = [(r[1], r[2]) for r in rows if r[0] == member]
        parent = list(range(len(stays)))

        def find(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i
        for i, a in enumerate(stays):
            for j, b in enumerate(stays):
                if a[0] <= b[0] <= a[1] + dt.timedelta(days=1):
                    parent[find(i)] = find(j)
        groups = {}
        for i in range(len(stays)):
            groups.setdefault(find(i), []).append(stays[i])
        for group in groups.values():
            want = (min(s[0] for s in group), max(s[1] for s in group), len(group))
            for s in group:
                assert got[(member, s[0], s[1])] == want


def test_stay_gaps_follow_member_order(spark):
    rows = _random_stays(seed=5)
    got = {(r[0], r[1], r[2]): r[4] for r in stay_gaps(spark.createDataFrame(rows, STAYS)).collect()}
    for member in {r[0] for r in rows}:
        ordered = sorted((r[1], r[2]) for r in rows if r[0] == member)
        prev = None
        for s in ordered:
            assert got[(member, s[0], s[1])] == prev
            prev = s[1]


def test_readmission_chains_match_breadth_first_search(spark):
    rows = _random_stays(seed=7, members=3, per_member=15)
    stays = spark.createDataFrame(rows, STAYS)
    index = stays.select("member_id", "prm_fromdate_case", "prm_todate_case")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in readmission_chains(stays, index).collect()}
    for r in rows:
        me = (r[0], r[1], r[2])
        edges = {}
        for a in rows:
            for b in rows:
                if a[0] == b[0] and a[4] is not None and a[4] == b[3]:
                    edges.setdefault((a[0], a[1], a[2]), set()).add((b[0], b[1], b[2]))
        depth, frontier, seen = 0, {me}, {me: 0}
        while frontier:
            depth += 1
            nxt = {n for f in frontier for n in edges.get(f, ()) if n not in seen}
            for n in nxt:
                seen[n] = depth
            frontier = nxt
        reach = [d for n, d in seen.items() if n != me]
        assert got[me] == (len(reach), max(reach) if reach else 0), me


def _brute_overlaps(rows):
    dated = [r for r in rows if r[1] is not None and r[2] is not None]
    return {(a[0], a[1], a[2]): sum(
        1 for b in dated
        if b[0] == a[0] and (b[1], b[2]) != (a[1], a[2]) and a[1] <= b[2] and b[1] <= a[2])
        for a in dated}


def test_overlapping_stay_counts_match_all_pairs(spark):
    rows = _random_stays(seed=7, members=5, per_member=60)
    # A member with one stay, and stays with a missing date, which are not counted.
    rows += [("M9", D(2018, 3, 1), D(2018, 3, 4), "C1", None, "Y", "N", "SNF"),
             ("M0", None, D(2018, 2, 1), "C2", None, "Y", "N", "IP_Acute"),
             ("M0", D(2018, 2, 1), None, "C3", None, "Y", "N", "IP_Acute")]
    got = {(r[0], r[1], r[2]): r[4]
           for r in overlapping_stay_counts(spark.createDataFrame(rows, STAYS)).collect()}
    assert got == _brute_overlaps(rows)


def test_overlaps_touching_swapped_and_wide_ranges(spark):
    rows = [
        # Touching on one day counts both ways.
        ("A", D(2019, 1, 1), D(2019, 1, 5), "C1", None, "Y", "N", "IP_Acute"),
        ("A", D(2019, 1, 5), D(2019, 1, 9), "C2", None, "Y", "N", "SNF"),
        ("A", D(2019, 1, 10), D(2019, 1, 10), "C3", None, "Y", "N", "SNF"),
        # Admission after discharge: overlaps by the same rule, never itself.
        ("A", D(2019, 1, 8), D(2019, 1, 2), "C4", None, "Y", "N", "IP_Acute"),
        ("A", D(2019, 1, 4), D(2019, 1, 3), "C5", None, "Y", "N", "IP_Acute"),
        # Dates decades apart exercise many levels.
        ("B", D(1901, 6, 1), D(2030, 1, 1), "C6", None, "Y", "N", "IP_Acute"),
        ("B", D(1950, 1, 1), D(1950, 1, 1), "C7", None, "Y", "N", "IP_Acute"),
        ("B", D(2030, 1, 1), D(2030, 1, 1), "C8", None, "Y", "N", "IP_Acute"),
        ("B", D(2030, 1, 2), D(2030, 1, 2), "C9", None, "Y", "N", "IP_Acute"),
    ]
    got = {(r[0], r[1], r[2]): r[4]
           for r in overlapping_stay_counts(spark.createDataFrame(rows, STAYS)).collect()}
    assert got == _brute_overlaps(rows)
    assert got[("A", D(2019, 1, 1), D(2019, 1, 5))] == 2
    assert got[("B", D(1901, 6, 1), D(2030, 1, 1))] == 2


def test_overlaps_of_one_pooled_member(spark):
    # Many stays of one member on a short date range.
    rows = _random_stays(seed=11, members=1, per_member=400)
    got = overlapping_stay_counts(spark.createDataFrame(rows, STAYS))
    assert {(r[0], r[1], r[2]): r[4] for r in got.collect()} == _brute_overlaps(rows)
    assert got.schema.simpleString() == (
        "struct<member_id:string,prm_fromdate_case:date,prm_todate_case:date,"
        "stay_type:string,overlaps:bigint>")


def test_overlaps_of_no_dated_stays(spark):
    rows = [("A", None, D(2019, 1, 5), "C1", None, "Y", "N", "IP_Acute")]
    assert overlapping_stay_counts(spark.createDataFrame(rows, STAYS)).count() == 0
