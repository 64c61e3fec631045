"""How the measure's counts shift between two claim extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.operators.attribution import DENOMINATOR_CONDITIONS, readmitted
from claimflags.operators.stays import STAY_KEY

# How far a stay gets, in order: the first condition it fails, or the flag it reaches.
STATUSES = [*DENOMINATOR_CONDITIONS, "denominator", "numerator"]
ABSENT = "absent"


def stay_progress(conditions: DataFrame) -> DataFrame:
    """The furthest status, as its place in ``STATUSES``, that any profile row of a stay gets."""
    place = F.when(readmitted(), STATUSES.index("numerator")).otherwise(STATUSES.index("denominator"))
    for i in reversed(range(len(DENOMINATOR_CONDITIONS))):
        place = F.when(~F.col(f"holds_{DENOMINATOR_CONDITIONS[i]}"), i).otherwise(place)
    return conditions.groupBy(*STAY_KEY).agg(F.max(place).alias("place"))


def measure_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Index stays per pair of statuses, and what each pair adds to the measure's counts.

    Both inputs come from ``stay_progress``; a stay that one lacks is 'absent' there. The changes
    add up to those of the distinct denominator and numerator stays.
    """
    sides = (before.select(*STAY_KEY, F.col("place").alias("_before"))
             .unionByName(after.select(*STAY_KEY, F.col("place").alias("_after")), allowMissingColumns=True)
             .groupBy(*STAY_KEY).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after")))
    name = lambda place: F.coalesce(F.get(F.array(*map(F.lit, STATUSES)), F.col(place)), F.lit(ABSENT))
    counts = (sides.groupBy(name("_before").alias("status_before"), name("_after").alias("status_after"))
              .agg(F.count("*").cast("long").alias("index_stays")))

    def change(*reached: str) -> F.Column:
        inside = lambda column: F.col(column).isin(*reached).cast("long")
        return F.col("index_stays") * (inside("status_after") - inside("status_before"))

    return counts.withColumns({"denominator_change": change("denominator", "numerator"),
                               "numerator_change": change("numerator")})
