"""Reading the measure's tables and binding them by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimflags.sources.schema import MEASURE_INPUT_SCHEMAS

# Older callers name the member table "member" and the code set "reference".
INPUT_ALIASES = {"member": "members", "reference": "exclusion_codes"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MeasureInputs:
    """The four inputs of the measure, already checked for their columns."""

    outclaims: DataFrame
    members: DataFrame
    member_time: DataFrame
    exclusion_codes: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "outclaims": self.outclaims,
            "members": self.members,
            "member_time": self.member_time,
            "exclusion_codes": self.exclusion_codes,
        }

    def replace(self, **tables: DataFrame) -> "MeasureInputs":
        merged = self.as_dict()
        merged.update(tables)
        return MeasureInputs(**merged)


def require_schema(name: str, df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if ``df`` lacks a column of ``schema`` (exact names) or has it with another type."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    lacking = [f.name for f in schema.fields if f.name not in found]
    if lacking:
        raise ValueError(f"input table '{name}' lacks columns {lacking}")
    mistyped = [f"{f.name} ({found[f.name]}, expected {f.dataType.simpleString()})"
                for f in schema.fields if found[f.name] != f.dataType.simpleString()]
    if mistyped:
        raise ValueError(f"input table '{name}' has mistyped columns {mistyped}")


def bind_inputs(tables: Mapping[str, DataFrame]) -> MeasureInputs:
    """Bind the measure inputs by name.

    Accepts ``outclaims``, ``members``, ``member_time`` and
    ``exclusion_codes`` (``member`` and ``reference`` are accepted as the
    older names). Other keys are ignored. A missing table raises
    ``KeyError``; a missing or mistyped column raises ``ValueError`` before
    any work. Only the required columns are kept, so extra columns cannot
    clash.
    """
    bound: dict[str, DataFrame] = {}
    for key, df in tables.items():
        name = INPUT_ALIASES.get(key, key)
        if name in MEASURE_INPUT_SCHEMAS and name not in bound:
            bound[name] = df
    for name in MEASURE_INPUT_SCHEMAS:
        if name not in bound:
            raise KeyError(f"measure input table '{name}' is missing")
        require_schema(name, bound[name], MEASURE_INPUT_SCHEMAS[name])
        bound[name] = bound[name].select(*[f.name for f in MEASURE_INPUT_SCHEMAS[name].fields])
    return MeasureInputs(**bound)


def read_measure_inputs(spark: SparkSession, folder: str) -> MeasureInputs:
    """Read and bind the four measure inputs stored under ``folder``."""
    return bind_inputs({name: read_table(spark, folder, name) for name in MEASURE_INPUT_SCHEMAS})
