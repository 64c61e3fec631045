"""One periodic run: take in new extracts and corrections, recompute and publish the measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflags.functions import never_broadcast
from claimflags.operators import reports, updates
from claimflags.plans.measure import MeasurePlan
from claimflags.sources.claims_csv import claims_csv_rejects, claims_csv_scan
from claimflags.sources.schema import CLAIM_COLUMN_NAMES, CLAIM_UPDATES_SCHEMA, CLAIMS_CSV_SCHEMA
from claimflags.sources.storage import is_complete, list_subfolders, materialize
from claimflags.sources.tables import MeasureInputs, require_schema

PUBLISHED = "published"
RELEASE_TABLES = ["rejects", "claims", "flags", "rates"]


def keyed(lines: DataFrame) -> F.Column:
    return F.col("sequencenumber").isNotNull() & F.col("member_id").isNotNull()


def extract_rejects(extracts: DataFrame) -> DataFrame:
    """Extract lines set aside, with the reason: malformed, or without a line key or member."""
    scanned = claims_csv_scan(extracts)
    unkeyed = scanned.where(~keyed(scanned)).select("file_name", "line_number", F.lit("no_key").alias("reason"))
    lines = extracts.select("file_name", "line_number", "line").distinct()
    return claims_csv_rejects(extracts).unionByName(
        unkeyed.join(never_broadcast(lines), ["file_name", "line_number"]).select("file_name", "line_number", "reason", "line"))


def with_extracts(outclaims: DataFrame, extracts: DataFrame) -> DataFrame:
    """The claim lines with those of the extracts added, or put in place of the line with their key.

    Of several extract lines with one key the last counts, by file name, then line number.
    """
    scanned = claims_csv_scan(extracts)
    origin = F.struct(F.col("file_name"), F.col("line_number"))
    lines = (outclaims.select(*CLAIM_COLUMN_NAMES, F.lit(None).cast("string").alias("file_name"),
                              F.lit(None).cast("long").alias("line_number"))
             .unionByName(scanned.where(keyed(scanned))))
    content = F.struct(*[c for c in CLAIM_COLUMN_NAMES if c != "sequencenumber"])
    # NULL sorts lowest, so any extract line comes after the claim line it replaces.
    return (lines.groupBy("sequencenumber").agg(F.max_by(content, origin).alias("_line"))
            .select("sequencenumber", "_line.*"))


def release_measure(spark: SparkSession, inputs: MeasureInputs, extracts: DataFrame, claim_updates: DataFrame,
                    folder: str, run_id: str) -> DataFrame:
    """Write the claims, flags, yearly rates and rejected lines of one run, and publish them together.

    The tables lie in a folder of the run. They count as published once the list of them is written, which is the last
    step; readers go by ``published_release``. A stopped run resumes under its ``run_id``, and a finished one
    is only read. Raises before any work if an input lacks a column or has another type.
    """
    require_schema("claims_csv", extracts, CLAIMS_CSV_SCHEMA)
    require_schema("claim_updates", claim_updates, CLAIM_UPDATES_SCHEMA)
    run = f"{folder}/{run_id}"
    materialize(spark, f"{run}/rejects", lambda: extract_rejects(extracts))
    claims = materialize(spark, f"{run}/claims", lambda: updates.merge_claim_updates(
        with_extracts(inputs.outclaims, extracts), claim_updates))
    if not (is_complete(spark, f"{run}/flags") and is_complete(spark, f"{run}/rates")):
        plan = MeasurePlan(inputs.replace(outclaims=claims))
        materialize(spark, f"{run}/flags", plan.decorate)
        materialize(spark, f"{run}/rates", lambda: reports.readmission_rate_by_year(plan.snf_attribution, plan.snf_cases))
    materialize(spark, f"{run}/{PUBLISHED}", lambda: spark.createDataFrame(
        [(name,) for name in RELEASE_TABLES], "table_name string").withColumn("published_at", F.current_timestamp()))
    return spark.read.parquet(f"{run}/flags")


def published_release(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables of the newest published run under ``folder``; empty if there is none."""
    runs = [f"{folder}/{name}" for name in list_subfolders(spark, folder)]
    published = {run: spark.read.parquet(f"{run}/{PUBLISHED}").agg(F.max("published_at")).first()[0]
                 for run in runs if is_complete(spark, f"{run}/{PUBLISHED}")}
    if not published:
        return {}
    newest = max(published, key=published.get)
    return {name: spark.read.parquet(f"{newest}/{name}") for name in RELEASE_TABLES}
