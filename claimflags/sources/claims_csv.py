"""Loading claim lines from raw extract files, quarantining malformed lines.

Extract files are comma-separated with a header naming the 15 claim
columns. Lines are parsed with the declared schema only: no type is ever
inferred. A line is well-formed when it has exactly 15 fields, both integer
fields are empty or base-10 64-bit integers, and both date fields are empty
or valid ``yyyy-mm-dd`` dates. Everything runs as column expressions, so
parsing is a single map-only pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflags.sources.schema import CLAIM_COLUMNS, OUTCLAIMS_SCHEMA

_INTEGER = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _fields(line: F.Column) -> F.Column:
    """Fields after dropping one trailing CR, splitting on commas and unquoting."""
    parts = F.split(F.regexp_replace(line, r"\r\z", ""), ",", -1)
    return F.transform(parts, lambda f: F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1"))


def _checked_fields() -> list[tuple[str, T.DataType, F.Column, F.Column]]:
    """(name, type, typed value, valid) per claim column, from ``_f``."""
    out = []
    for i, (name, dtype) in enumerate(CLAIM_COLUMNS):
        raw = F.col("_f")[i]
        empty = raw == ""
        if isinstance(dtype, T.LongType):
            value = F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
            valid = empty | value.isNotNull()
        elif isinstance(dtype, T.DateType):
            value = F.when(raw.rlike(_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
            valid = empty | value.isNotNull()
        else:
            value = raw
            valid = F.lit(True)
        out.append((name, dtype, F.when(~empty, value), valid))
    return out


def classify_claim_lines(lines: DataFrame) -> DataFrame:
    """Each non-header extract line with its parsed fields and reject reason.

    ``reason`` is NULL for a well-formed line, else the first failing check:
    'field_count', 'bad_long' or 'bad_date'.
    """
    body = lines.where(F.col("line_number") != 1).withColumn("_f", _fields(F.col("line")))
    checked = _checked_fields()
    longs_ok = F.lit(True)
    dates_ok = F.lit(True)
    for _, dtype, _, valid in checked:
        if isinstance(dtype, T.LongType):
            longs_ok = longs_ok & valid
        elif isinstance(dtype, T.DateType):
            dates_ok = dates_ok & valid
    reason = (F.when(F.size("_f") != len(CLAIM_COLUMNS), F.lit("field_count"))
              .when(~longs_ok, F.lit("bad_long"))
              .when(~dates_ok, F.lit("bad_date")))
    return body.select("file_name", "line_number", "line", reason.alias("reason"),
                       *[F.when(F.size("_f") == len(CLAIM_COLUMNS), value).cast(dtype).alias(name)
                         for name, dtype, value, _ in checked])


def claims_csv_scan(lines: DataFrame) -> DataFrame:
    """Well-formed extract lines as typed claim lines, keyed by file and line."""
    return (classify_claim_lines(lines).where(F.col("reason").isNull())
            .select("file_name", "line_number", *[n for n, _ in CLAIM_COLUMNS]))


def claims_csv_rejects(lines: DataFrame) -> DataFrame:
    """Malformed extract lines with the reason they were set aside."""
    return (classify_claim_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_number", "reason", "line"))


def read_claim_extract_files(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read extract files straight from storage with the declared schema.

    In ``PERMISSIVE`` mode a malformed record is kept whole in
    ``_corrupt_record`` (its fields NULL) so it can be quarantined; in
    ``FAILFAST`` mode the first malformed record fails the job. The file of
    every row is kept from the scan's metadata.
    """
    fields = list(OUTCLAIMS_SCHEMA.fields)
    reader = spark.read.option("header", True).option("mode", mode).option(
        "dateFormat", "yyyy-MM-dd").option("enforceSchema", False)
    if mode.upper() == "PERMISSIVE":
        fields.append(T.StructField("_corrupt_record", T.StringType(), True))
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return (reader.schema(T.StructType(fields)).csv(path)
            .withColumn("file_name", F.col("_metadata.file_path")))
