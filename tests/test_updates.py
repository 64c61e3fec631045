"""Claim updates: merge, refresh and streams on made-up updates."""

import datetime as dt
import os
import tempfile

import pytest
from claimflags.operators.reconcile import compare_flag_tables
from tests.scenarios import facility_line, histories

D = dt.date
T = dt.datetime


def _update(uid, when, change, row):
    return (uid, when, change) + tuple(row)


def _void(uid, when, seq):
    return (uid, when, "void", seq) + (None,) * 14


def _updates():
    """Made-up corrections of the histories, with a replay and a straggler."""
    new_snf = facility_line(21, "stayed_well", status="20")
    late_old = facility_line(21, "stayed_well", status="02")
    added = facility_line(100, "rehabilitated", (D(2017, 5, 15), D(2017, 5, 18)), case="extra")
    return [
        _update(1, T(2019, 1, 2), "replace", new_snf),
        _update(2, T(2019, 1, 1), "replace", late_old),  # arrives later, older received_at
        _update(3, T(2019, 2, 1), "add", added),
        _update(3, T(2019, 2, 1), "add", added),  # replay
        _void(4, T(2019, 3, 1), 12),
    ]


def test_flag_reconciliation_reports_every_difference(spark):
    expected = spark.createDataFrame(
        [(1, "Y", "Y"), (2, "N", "N"), (3, "N", None), (4, "N", "Y")],
        "sequencenumber bigint, snfrm_numer_yn string, snfrm_denom_yn string")
    actual = spark.createDataFrame(
        [(1, "Y", "Y"), (2, "Y", None), (3, "N", None), (5, "N", "N")],
        "sequencenumber bigint, snfrm_numer_yn string, snfrm_denom_yn string")
    got = sorted(tuple(r) for r in compare_flag_tables(expected, actual).collect())
    assert got == [
        (2, "snfrm_denom_yn", "N", None), (2, "snfrm_numer_yn", "N", "Y"),
        (4, "snfrm_denom_yn", "Y", None), (4, "snfrm_numer_yn", "N", None),
        (5, "snfrm_denom_yn", None, "N"), (5, "snfrm_numer_yn", None, "N"),
    ]


def _memberless_case():
    """Made-up claims and updates that add, move and delete lines naming no member."""
    claims = histories() + [
        facility_line(200, None, case="orphan"),
        facility_line(201, None, (D(2017, 7, 1), D(2017, 7, 9)), case="orphan"),
    ]
    ups = [
        _update(1, T(2019, 1, 1), "add",
                facility_line(300, None, (D(2017, 5, 12), D(2017, 5, 16)))),
        _update(2, T(2019, 1, 2), "replace",
                facility_line(11, None)),
        _void(3, T(2019, 1, 3), 200),
    ]
    return claims, ups
