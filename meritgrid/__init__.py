"""Hourly electricity-grid analytics on PySpark: what would replace nuclear output, and at what cost."""

from meritgrid.assumptions import ANALYSIS_YEARS, REPORT_YEARS, Assumptions

__all__ = ["ANALYSIS_YEARS", "REPORT_YEARS", "Assumptions"]
