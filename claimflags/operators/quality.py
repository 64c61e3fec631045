"""Data checks on the measure's inputs and stays.

Each check is a grouped aggregate or a key-equality join, so it runs in one
or two shuffles whatever the table size, and no check pairs rows of a member
with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflags.functions import days_seen, is_inpatient
from claimflags.sources.schema import CLAIM_COLUMN_NAMES, CLAIM_FLAG_COLUMNS, MEASURE_INPUT_SCHEMAS
from claimflags.sources.tables import MeasureInputs
from claimflags.spec import NO, YES

STAY_KEY = ["member_id", "prm_fromdate_case", "prm_todate_case"]


def _case_counts(stays: DataFrame) -> DataFrame:
    """Stays per member and case id, the targets a pointer can name."""
    return (stays.where(F.col("caseadmitid").isNotNull())
            .groupBy(F.col("member_id").alias("_m"), F.col("caseadmitid").alias("_case"))
            .agg(F.count("*").alias("matches")))


def dangling_readmission_pointers(stays: DataFrame) -> DataFrame:
    """Stays whose non-null pointer names no stay of the same member."""
    targets = _case_counts(stays)
    pointing = stays.where(F.col("prm_readmit_all_cause_caseid").isNotNull())
    cond = ((pointing["member_id"] == targets["_m"])
            & (pointing["prm_readmit_all_cause_caseid"] == targets["_case"]))
    return (pointing.join(targets, cond, "left_anti")
            .select(*STAY_KEY, "caseadmitid", "prm_readmit_all_cause_caseid", "stay_type"))


def ambiguous_readmission_pointers(stays: DataFrame) -> DataFrame:
    """Stays whose pointer names two or more stays of the same member."""
    targets = _case_counts(stays).where(F.col("matches") >= 2)
    cond = ((stays["member_id"] == targets["_m"])
            & (stays["prm_readmit_all_cause_caseid"] == targets["_case"]))
    return (stays.join(targets, cond)
            .select(*STAY_KEY, "prm_readmit_all_cause_caseid", F.col("matches").cast("long")))


def orphan_claim_lines(outclaims: DataFrame, members: DataFrame) -> DataFrame:
    """Members with claim lines but no member row, with their line counts.

    Claim lines and member rows are counted per member in one aggregate
    (map-side), so no join has to hold or sort the members.
    """
    lines = outclaims.select("member_id", F.coalesce(is_inpatient(), F.lit(False)).alias("_inpatient"))
    known = (members.where(F.col("member_id").isNotNull())
             .select("member_id", F.lit(None).cast("boolean").alias("_inpatient")))
    return (lines.unionByName(known).groupBy("member_id")
            .agg(F.count("*").alias("_rows"), F.count("_inpatient").alias("lines"),
                 F.count_if("_inpatient").alias("inpatient_lines"))
            .where(F.col("_rows") == F.col("lines"))
            .select("member_id", F.col("lines").cast("long"), F.col("inpatient_lines").cast("long")))


def duplicate_claim_lines(outclaims: DataFrame) -> DataFrame:
    """Line keys delivered more than once, and whether all copies are equal.

    Rows are compared by two checksums of all their columns, so a key and a
    few numbers are all that is shuffled of a line.
    """
    # The text form also tells apart which column is NULL, which the plain hash skips.
    sums = [F.xxhash64(*CLAIM_COLUMN_NAMES), F.xxhash64(F.to_json(F.struct(*CLAIM_COLUMN_NAMES)))]
    return (outclaims.select("sequencenumber", F.struct(*sums).alias("_sum")).groupBy("sequencenumber")
            .agg(F.count("*").alias("copies"), F.min("_sum").alias("_lo"), F.max("_sum").alias("_hi"))
            .where(F.col("copies") >= 2)
            .select("sequencenumber", F.col("copies").cast("long"),
                    (F.col("_lo") == F.col("_hi")).alias("identical")))


def claim_column_profile(outclaims: DataFrame) -> DataFrame:
    """NULL rows and distinct non-null values of every claim column.

    The table is unpivoted to (column, value) and reduced per value first,
    so low-cardinality columns collapse map-side before any shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"))
                      for c in CLAIM_COLUMN_NAMES])
    per_value = (outclaims.select(F.inline(pairs))
                 .groupBy("column_name", "value").agg(F.count("*").alias("_rows")))
    return (per_value.groupBy("column_name")
            .agg(F.sum(F.when(F.col("value").isNull(), F.col("_rows")).otherwise(0))
                 .cast("long").alias("null_rows"),
                 F.count("value").cast("long").alias("distinct_values")))


def claim_volume_by_category(outclaims: DataFrame) -> DataFrame:
    """Lines, distinct members and distinct cases per category and year.

    Distinct counts are taken by grouping in stages (case, then member,
    then category and year) instead of several distinct aggregates, so each
    stage is a plain partial aggregate.
    """
    year = F.year("prm_fromdate_case").alias("service_year")
    per_case = (outclaims.groupBy("prm_line", year, "member_id", "caseadmitid")
                .agg(F.count("*").alias("_lines")))
    per_member = (per_case.groupBy("prm_line", "service_year", "member_id")
                  .agg(F.sum("_lines").alias("_lines"), F.count("caseadmitid").alias("_cases")))
    return (per_member.groupBy("prm_line", "service_year")
            .agg(F.sum("_lines").cast("long").alias("lines"),
                 F.count("*").cast("long").alias("members"),
                 F.sum("_cases").cast("long").alias("cases")))


def input_schema_rows(inputs: dict[str, DataFrame]) -> list[tuple]:
    """(table, column, expected type, found type, ok) for every required column."""
    rows = []
    for table, schema in MEASURE_INPUT_SCHEMAS.items():
        found = {f.name: f.dataType.simpleString() for f in inputs[table].schema.fields}
        for field in schema.fields:
            expected = field.dataType.simpleString()
            actual = found.get(field.name)
            rows.append((table, field.name, expected, actual, actual == expected))
    return rows


def _checks(df: DataFrame, table: str, **checks: F.Column) -> DataFrame:
    """One row per named check: rows of ``df`` where the check's condition holds."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    items = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                               F.col(name).cast("long").alias("failing_rows"))
                      for name in checks])
    return counts.select(F.inline(items))


def _repeated_key_rows(df: DataFrame, table: str, check: str, key: str) -> DataFrame:
    """Rows whose key occurs more than once, counted per key first."""
    return (df.groupBy(key).agg(F.count("*").alias("_n"))
            .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                 .cast("long").alias("failing_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    "failing_rows"))


def _surplus_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows minus distinct rows."""
    return (df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("failing_rows"))
            .select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("check_name"),
                    "failing_rows"))


def _surplus_dated_rows(df: DataFrame, table: str, date: str) -> DataFrame:
    """Rows minus distinct rows; each year's dates of otherwise equal rows make one group."""
    others = [c for c in df.columns if c != date]
    distinct = sum((F.bit_count(days) for days in days_seen(date)), F.max(F.col(date).isNull()).cast("int"))
    return (df.groupBy(*others, F.year(date)).agg((F.count("*") - distinct).alias("_surplus"))
            .agg(F.coalesce(F.sum("_surplus"), F.lit(0)).cast("long").alias("failing_rows"))
            .select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("check_name"), "failing_rows"))


def input_validation_report(inputs: MeasureInputs) -> DataFrame:
    """Rows of each input breaking each data rule, with the table's row count."""
    oc, mb, mt, ec = (inputs.outclaims, inputs.members, inputs.member_time,
                      inputs.exclusion_codes)
    bad_flag = F.lit(False)
    for c in CLAIM_FLAG_COLUMNS:
        bad_flag = bad_flag | F.coalesce(~F.col(c).isin(YES, NO), F.lit(False))
    stripped = F.regexp_replace(F.col("member_id"), r"^\s+|\s+$", "")
    failing = [
        _repeated_key_rows(oc, "outclaims", "repeated_key", "sequencenumber"),
        _checks(oc, "outclaims",
                null_case_inpatient=F.coalesce(is_inpatient(), F.lit(False))
                & F.col("caseadmitid").isNull(),
                null_date=F.col("prm_fromdate_case").isNull() | F.col("prm_todate_case").isNull(),
                from_after_to=F.coalesce(F.col("prm_fromdate_case") > F.col("prm_todate_case"),
                                         F.lit(False)),
                bad_flag=bad_flag,
                null_diagnosis=F.col("icddiag1").isNull()),
        _checks(mb, "members", null_dob=F.col("dob").isNull()),
        _repeated_key_rows(mb, "members", "repeated_member", "member_id"),
        _checks(mt, "member_time",
                bad_coverage=F.coalesce(~F.col("cover_medical").isin(YES, NO), F.lit(True)),
                padded_member_id=F.coalesce(F.col("member_id") != stripped, F.lit(False))),
        _surplus_dated_rows(mt, "member_time", "elig_month"),
        _surplus_rows(ec, "exclusion_codes"),
    ]
    totals = [df.agg(F.count("*").cast("long").alias("total_rows"))
              .select(F.lit(name).alias("table_name"), "total_rows")
              for name, df in [("outclaims", oc), ("members", mb), ("member_time", mt),
                               ("exclusion_codes", ec)]]
    report = failing[0]
    for df in failing[1:]:
        report = report.unionByName(df)
    total = totals[0]
    for df in totals[1:]:
        total = total.unionByName(df)
    return report.join(total, "table_name").select(
        "table_name", "check_name", "failing_rows", "total_rows")
