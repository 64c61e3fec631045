"""Comparing two keyed flag tables.

A full outer join on the key finds keys on either side; every flag column
whose values differ (NULL being a value) gives one row, and a key missing on
one side gives a row for every flag column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FLAGS = ["snfrm_numer_yn", "snfrm_denom_yn"]


def compare_flag_tables(expected: DataFrame, actual: DataFrame, key: str = "sequencenumber",
                        columns: list[str] | None = None) -> DataFrame:
    """(key, column_name, expected_value, actual_value) for every difference."""
    cols = columns or DEFAULT_FLAGS
    e = expected.select(key, *[F.col(c).cast("string").alias(f"_e_{c}") for c in cols],
                        F.lit(True).alias("_in_e"))
    a = actual.select(key, *[F.col(c).cast("string").alias(f"_a_{c}") for c in cols],
                      F.lit(True).alias("_in_a"))
    joined = e.join(a, key, "full")
    one_sided = F.col("_in_e").isNull() | F.col("_in_a").isNull()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_e_{c}").alias("expected_value"),
                               F.col(f"_a_{c}").alias("actual_value"),
                               (one_sided | ~F.col(f"_e_{c}").eqNullSafe(F.col(f"_a_{c}")))
                               .alias("_differs"))
                      for c in cols])
    return (joined.select(key, F.inline(cells)).where(F.col("_differs"))
            .select(key, "column_name", "expected_value", "actual_value"))
