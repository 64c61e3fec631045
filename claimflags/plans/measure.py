"""The skilled-nursing readmission measure as one lazy Spark plan.

``MeasurePlan`` derives each stage once from the bound inputs and shares
it between later stages, so the stays, index stays and flags appear once in
the plan however many reports read them. Nothing runs until an action.

The stays and index stays, which several stages read, are written once
as tables under the session's checkpoint folder. Every join, group and expansion is keyed by member (the code lookup
excepted), so members are independent: the plan scales out by member, and
the steps that could meet a member with a very large history are written as
map-side aggregates or equi-joins on (member, day) rather than per-member
windows or pairings.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from claimflags.operators import attribution, coverage, episodes, stays
from claimflags.session import job_folder
from claimflags.sources.tables import MeasureInputs, bind_inputs
from claimflags.spec import SPEC


class MeasurePlan:
    """All stages of the measure over one set of inputs."""

    def __init__(self, inputs: MeasureInputs | Mapping[str, DataFrame],
                 materialize: bool = True):
        self.inputs = inputs if isinstance(inputs, MeasureInputs) else bind_inputs(inputs)
        self._materialize = materialize
        self._folder: str | None = None

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """A stage read by several later stages, written once and read back.

        Catalyst pushes different filters into each copy of a reused
        subplan, so copies are not deduplicated. The stage is written as a
        Parquet table in this plan's folder under the session's checkpoint
        root (one job, unlike an eager checkpoint, which computes an
        unpersisted stage twice); reading it back cuts the lineage, so a
        lost executor does not replay the whole history, and later scans
        read only the columns they need.
        """
        if not self._materialize:
            return df
        if self._folder is None:
            self._folder = job_folder(df.sparkSession, "measure_stages")
        path = f"{self._folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def stays(self) -> DataFrame:
        """One classified line per member and date pair (members aged 65+), lazy."""
        return stays.inpatient_stays(self.inputs.outclaims, self.inputs.members,
                                     self.inputs.exclusion_codes)

    @cached_property
    def shared_stays(self) -> DataFrame:
        """The stays as every later stage reads them."""
        return self._shared(self.stays, "stays")

    @cached_property
    def index_stays(self) -> DataFrame:
        return episodes.index_stays(self.shared_stays)

    @cached_property
    def shared_index_stays(self) -> DataFrame:
        return self._shared(self.index_stays, "index_stays")

    @cached_property
    def snf_start_dates(self) -> DataFrame:
        return episodes.snf_start_dates(self.shared_stays)

    @cached_property
    def rehab_start_dates(self) -> DataFrame:
        return episodes.rehab_start_dates(self.shared_stays)

    @cached_property
    def post_acute_profile(self) -> DataFrame:
        return episodes.post_acute_profile(self.shared_index_stays, self.shared_stays)

    @cached_property
    def enrollment_counts(self) -> DataFrame:
        return coverage.enrollment_counts(self.shared_index_stays, self.inputs.member_time)

    @cached_property
    def continuous_enrollment(self) -> DataFrame:
        return self.enrollment_counts.where(
            self.enrollment_counts["enrollment_count"] >= SPEC.min_enrolled_dates)

    @cached_property
    def profile_counts(self) -> DataFrame:
        """Profile rows with their post-acute and coverage counts.

        Coverage rides along with the SNF and rehab window counts in one
        calendar join keyed by (member, day), so the measure needs no
        separate enrollment join.
        """
        return episodes.profile_counts(
            self.shared_index_stays, self.shared_stays,
            coverage.covered_dates_per_year(self.inputs.member_time))

    @cached_property
    def conditions(self) -> DataFrame:
        """Profile rows with their six denominator conditions."""
        return attribution.conditions_from_counts(self.profile_counts)

    @cached_property
    def measure_flags(self) -> DataFrame:
        return attribution.flags_from_conditions(self.conditions)

    @cached_property
    def snf_cases(self) -> DataFrame:
        return attribution.snf_cases(self.inputs.outclaims)

    @cached_property
    def snf_attribution(self) -> DataFrame:
        return attribution.snf_attribution(self.measure_flags, self.snf_cases)

    def decorate(self, columns: list[str] | None = None) -> DataFrame:
        """Every claim line with its numerator and denominator flags."""
        return attribution.decorate_lines(self.inputs.outclaims, self.snf_attribution, columns)


def calculate_snfrm_decorator(dfs_input: Mapping[str, DataFrame], **_ignored) -> DataFrame:
    """Flag every claim line for the SNF readmission measure.

    ``dfs_input`` maps names to DataFrames: ``outclaims``, ``members``,
    ``member_time`` and ``exclusion_codes`` (or ``member``/``reference``).
    Returns ``sequencenumber, snfrm_numer_yn, snfrm_denom_yn`` with one row
    per claim line. The stays and index stays are written under the
    checkpoint folder while the plan is built (they feed several stages);
    the rest runs at the caller's first action.
    """
    return MeasurePlan(dfs_input).decorate()


class SnfrmDecorator:
    """The measure as a keyed claim decoration.

    ``calc_decorator`` returns the key ``sequencenumber`` plus new columns,
    each of which must pass ``validate_decor_column_name``; callers join the
    result back to their claims on the key.
    """

    key_fields = ["sequencenumber"]

    @staticmethod
    def validate_decor_column_name(name: str) -> bool:
        return name.startswith(SPEC.decoration_prefix)

    def calc_decorator(self, dfs_input: Mapping[str, DataFrame], **kwargs) -> DataFrame:
        out = calculate_snfrm_decorator(dfs_input, **kwargs)
        bad = [c for c in out.columns
               if c not in self.key_fields and not self.validate_decor_column_name(c)]
        if bad:
            raise ValueError(f"decoration columns without the '{SPEC.decoration_prefix}' prefix: {bad}")
        return out
