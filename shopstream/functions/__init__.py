"""Column expressions shared by the reports.

All helpers build built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from shopstream.functions.channels import (
    PAID_NONBRAND,
    Segment,
    channel_group,
    normalized,
)
from shopstream.functions.rates import money_ratio, pct, ratio, rounded_ratio
from shopstream.functions.time import Period, month_start, ts, week_num

__all__ = [
    "PAID_NONBRAND",
    "Period",
    "Segment",
    "channel_group",
    "money_ratio",
    "month_start",
    "normalized",
    "pct",
    "ratio",
    "rounded_ratio",
    "ts",
    "week_num",
]
