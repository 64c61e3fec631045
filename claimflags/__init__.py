"""Skilled-nursing readmission measure on Spark.

Flags every health-plan claim line with the numerator and denominator of the
30-day unplanned readmission measure after an acute stay that ended in a
transfer to a skilled nursing facility, plus the reports, data checks,
claim-update merges and streams around it.
"""

from claimflags.plans.measure import MeasurePlan, SnfrmDecorator, calculate_snfrm_decorator

__all__ = ["MeasurePlan", "SnfrmDecorator", "calculate_snfrm_decorator"]
