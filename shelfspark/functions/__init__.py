"""Column expressions shared by the queries."""

from shelfspark.functions.columns import (
    exactly,
    is_blank,
    month_start,
    non_empty,
    normal_email,
    utc_date,
)

__all__ = ["exactly", "is_blank", "month_start", "non_empty", "normal_email", "utc_date"]
