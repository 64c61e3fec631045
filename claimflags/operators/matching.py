"""Readmissions after discharge to skilled nursing against those after discharge home.

Stays of the two kinds are paired by their chance of going to skilled nursing, given what was
known at discharge. Chances are kept on a grid of 1/8192, so that the pairing is settled on
the number of stays per grid value, a table of fixed size, and each stay then finds its
partner by its number within the value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflags.functions import is_yes, never_broadcast
from claimflags.operators.risk_model import prior_stay_counts, risk_pipeline
from claimflags.operators.stays import STAY_KEY
from claimflags.spec import STAY_ACUTE, YES

GRID = 8192  # a power of two, so that grid values and their differences are exact
CALIPER = 0.05
SLICES = 256
RANK_BITS = 44


def discharged_stays(stays: DataFrame, ages: DataFrame, from_dates: DataFrame) -> DataFrame:
    """Acute stays that went to skilled nursing ('snf') or home, with what was known at discharge.

    ``ages`` has ``age_days`` per member and discharge date, ``from_dates`` the readmissions found by date.
    """
    day = ["member_id", "prm_todate_case"]
    known = ages.select(*day, "age_days").join(never_broadcast(prior_stay_counts(stays)), day)
    destination = F.when(is_yes("prm_acute_transfer_to_snf_yn"), "snf").when(F.col("dischargestatus") == "01", "home")
    unknown = lambda column: F.coalesce(column, F.lit("?"))
    return (stays.where((F.col("stay_type") == STAY_ACUTE) & F.col("prm_fromdate_case").isNotNull())
            .withColumn("destination", destination).where(F.col("destination").isNotNull()).join(never_broadcast(known), day)
            .join(never_broadcast(from_dates.select(*STAY_KEY, F.col("prm_readmit_all_cause_yn").alias("readmitted"))), STAY_KEY)
            .select("sequencenumber", "destination", "readmitted", (F.col("age_days") / 365.25).alias("age_years"),
                    F.datediff("prm_todate_case", "prm_fromdate_case").cast("double").alias("length_days"), "prior_stays",
                    unknown("prm_line").alias("service_line"),
                    unknown(F.upper(F.substring("icddiag1", 1, 1))).alias("dx_chapter")))


def with_propensity(stays: DataFrame) -> DataFrame:
    """Add ``propensity``, the estimated chance of discharge to skilled nursing, by logistic regression.

    ``stays`` is read many times. If all went the same way, that is certain.
    """
    labelled = stays.withColumn("label", (F.col("destination") == "snf").cast("double"))
    seen = labelled.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        return stays.withColumn("propensity", F.lit(float(seen[0] or 0.0)))
    scored = risk_pipeline().fit(labelled).transform(labelled)
    return scored.select(*stays.columns, (F.round(vector_to_array("probability")[1] * GRID) / GRID).alias("propensity"))


def nearest_pairs(snf: np.ndarray, home: np.ndarray, reach: int) -> np.ndarray:
    """Pair counts per grid value, the nearest first, up to ``reach`` steps apart.

    Returns rows of (snf value, home value, first snf stay, first home stay, pairs). After the pairs of one distance,
    each value lacks stays of one kind within it, so no two stays are nearer to each other than to their partners.
    """
    left, blocks = {"snf": snf.copy(), "home": home.copy()}, []
    for distance in range(reach + 1):
        for shift in {distance, -distance}:
            at = np.arange(max(0, -shift), len(snf) - max(0, shift))
            count = np.minimum(left["snf"][at], left["home"][at + shift])
            at, count = at[count > 0], count[count > 0]
            blocks.append(np.column_stack([at, at + shift, snf[at] - left["snf"][at],
                                           home[at + shift] - left["home"][at + shift], count]))
            left["snf"][at] -= count
            left["home"][at + shift] -= count
    return np.concatenate(blocks)


def _numbered(stays: DataFrame) -> DataFrame:
    """Number the stays of each destination and grid value from 0, in slices so that none is one task's work."""
    group = ["destination", "cell"]
    rows = stays.select("*", (F.col("propensity") * GRID).cast("int").alias("cell"),
                        F.pmod(F.xxhash64("sequencenumber"), F.lit(SLICES)).alias("_slice"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*group, "_slice").count().select(
        *group, "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*group, "_slice").orderBy("sequencenumber")
    return (rows.join(never_broadcast(starts), [*group, "_slice"])
            .withColumn("rank", F.col("_start") + F.row_number().over(within) - 1).drop("_slice", "_start"))


def _pair_numbers(blocks: np.ndarray):
    """Give each stay the number of its pair, by looking up its grid value and number among the blocks."""
    first_pair = np.cumsum(blocks[:, 4]) - blocks[:, 4]
    sides = {}
    for name, cell, start in (("snf", 0, 2), ("home", 1, 3)):
        key = (blocks[:, cell] << RANK_BITS) + blocks[:, start]
        order = np.argsort(key)
        sides[name] = key[order], first_pair[order], blocks[order, 4]

    def number(batches):
        for batch in batches:
            destination = np.array(batch.column("destination").to_pylist())
            key = (batch.column("cell").to_numpy().astype(np.int64) << RANK_BITS) + batch.column("rank").to_numpy()
            pair = np.full(len(key), -1)
            for name, (starts, pairs, counts) in sides.items():
                rows = np.flatnonzero(destination == name)
                place = np.searchsorted(starts, key[rows], "right") - 1
                offset = key[rows] - starts[place]
                found = (place >= 0) & (offset < counts[place])
                pair[rows[found]] = (pairs[place] + offset)[found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sequencenumber"), pa.array(pair, mask=pair < 0)], ["sequencenumber", "pair"])
    return number


def matched_stays(stays: DataFrame) -> DataFrame:
    """Add ``matched_sequencenumber``: the stay of the other destination that each is compared with.

    Partners differ by at most ``CALIPER`` in propensity, and no two stays of different destinations
    within it are nearer to each other than each is to its partner. ``stays`` is read several times; its line keys
    are unique. Stays without a partner have NULL.
    """
    numbered = _numbered(stays)
    counts = {name: np.zeros(GRID + 1, np.int64) for name in ("snf", "home")}
    for row in numbered.groupBy("destination", "cell").count().collect():
        counts[row.destination][row.cell] = row["count"]
    blocks = nearest_pairs(counts["snf"], counts["home"], int(CALIPER * GRID))
    if not len(blocks):
        return stays.withColumn("matched_sequencenumber", F.lit(None).cast("long"))
    pairs = (numbered.select("sequencenumber", "destination", "cell", "rank")
             .mapInArrow(_pair_numbers(blocks), "sequencenumber long, pair long").where(F.col("pair").isNotNull())
             .groupBy("pair").agg(F.min("sequencenumber").alias("_a"), F.max("sequencenumber").alias("_b")))
    partners = pairs.select(F.inline(F.array(
        F.struct(F.col("_a").alias("sequencenumber"), F.col("_b").alias("matched_sequencenumber")),
        F.struct(F.col("_b").alias("sequencenumber"), F.col("_a").alias("matched_sequencenumber")))))
    return stays.join(never_broadcast(partners), "sequencenumber", "left")


def matched_rates(matched: DataFrame) -> DataFrame:
    """Readmission rates of both matched groups and their difference, in one row."""
    rate = lambda name: F.avg(F.when(F.col("destination") == name, (F.col("readmitted") == YES).cast("double")))
    return (matched.where(F.col("matched_sequencenumber").isNotNull())
            .agg(F.count_if(F.col("destination") == "snf").alias("pairs"), rate("snf").alias("snf_rate"),
                 rate("home").alias("home_rate"))
            .withColumn("difference", F.col("snf_rate") - F.col("home_rate")))


def match_balance(matched: DataFrame, terms: tuple[str, ...] = ("age_years", "length_days")) -> DataFrame:
    """How far apart the groups' means are, in standard deviations, before and after matching."""
    def apart(term: str, matched_only: bool) -> F.Column:
        inside = F.col("matched_sequencenumber").isNotNull() if matched_only else F.lit(True)
        of = lambda f, name: f(F.when(inside & (F.col("destination") == name), F.col(term)))
        spread = F.sqrt((of(F.var_pop, "snf") + of(F.var_pop, "home")) / 2)
        return F.when(spread > 0, (of(F.avg, "snf") - of(F.avg, "home")) / spread)
    rows = [F.struct(F.lit(t).alias("term"), apart(t, False).alias("before"), apart(t, True).alias("after")) for t in terms]
    return matched.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
