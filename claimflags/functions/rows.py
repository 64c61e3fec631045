"""Functions on whole row sets, shared by the measure's steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Rows for an equi-join that sorts both sides, however small these rows seem.

    The planner takes rows expanded from an array for as many as there were before, and a
    compressed table for as large as its files. It would then gather many times its broadcast
    threshold on the driver.
    """
    return rows.hint("merge")
