"""Constants of the skilled-nursing readmission measure.

Every number and code the measure depends on lives here, so a reader can
check the rules against the measure definition in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MeasureSpec:
    """Parameters of the 30-day readmission measure after a SNF transfer."""

    # 65 years of 365.25 days, rounded up to whole days: 65 * 365.25 = 23741.25.
    min_age_days: int = 23742
    # Risk window: discharge date to 30 days later, both ends included.
    risk_window_days: int = 30
    # Coverage look-back: from the month 12 months before discharge.
    lookback_months: int = 12
    # Covered month dates needed in the coverage window.
    min_enrolled_dates: int = 13
    # A SNF case may start on the discharge day or this many days after it.
    transfer_gap_days: int = 1
    # Service categories: inpatient lines start with this letter.
    inpatient_prefix: str = "I"
    # Inpatient rehabilitation categories.
    rehab_lines: tuple[str, ...] = ("I11b", "I11c")
    # Skilled nursing facility category.
    snf_line: str = "I31"
    # SNF discharge statuses that exclude the member: left against advice, died.
    snf_excluded_statuses: tuple[str, ...] = ("07", "20")
    # Prefix that every decoration column carries.
    decoration_prefix: str = "snfrm_"


SPEC = MeasureSpec()

# Care settings assigned to inpatient lines.
STAY_ACUTE = "IP_Acute"
STAY_REHAB = "IP_Rehab"
STAY_SNF = "SNF"

YES = "Y"
NO = "N"
