"""Sequences of inpatient care that many members pass through."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANY_LENGTH = 2 ** 31 - 1


def care_sequences(stays: DataFrame) -> DataFrame:
    """Each member's service categories in order of admission, then discharge.

    A member has at most one stay per pair of dates, so the calendar bounds the length of a sequence.
    """
    steps = F.array_sort(F.collect_list(F.struct("prm_fromdate_case", "prm_todate_case", "prm_line")))
    return (stays.where(F.col("prm_fromdate_case").isNotNull()).groupBy("member_id")
            .agg(F.transform(steps, lambda s: F.array(s["prm_line"])).alias("sequence")))


def frequent_pathways(sequences: DataFrame, least_share: float = 0.05, least_members: int = 10) -> DataFrame:
    """Pathways of two or more steps that enough members follow, other stays in between allowed.

    ``sequences`` is read several times. A member counts once per pathway. Returns ``pathway``,
    ``members`` and ``member_share`` (of all members with a sequence).
    """
    total = sequences.count()
    least = max(ceil(least_share * total - 1e-9), least_members)
    if total < least:
        return sequences.sparkSession.createDataFrame([], "pathway array<string>, members long, member_share double")
    # Half a member less than needed, so that rounding the share cannot ask for one more.
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(
        sequences.select("sequence"))
    return (found.select(F.flatten("sequence").alias("pathway"), F.col("freq").alias("members"),
                         (F.col("freq") / total).alias("member_share"))
            .where(F.size("pathway") >= 2))
