"""panelmart: a Spark engine for periodic indicator reports.

It reads monthly indicator reports (spreadsheets or long-form exports),
turns them into clean measurements, loads a star-schema mart with
integrity checks, and reports rankings and each group's change relative
to its market. Every job is a plain function over DataFrames; nothing is
collected to the driver but counts and bounded error samples.
"""

from panelmart.constants import (
    GROUP_HEADER,
    LISTED_GROUPS,
    METRIC_HEADER,
    MONTH_ABBREVIATIONS,
    TARGET_METRIC,
)

__all__ = [
    "GROUP_HEADER",
    "LISTED_GROUPS",
    "METRIC_HEADER",
    "MONTH_ABBREVIATIONS",
    "TARGET_METRIC",
]
