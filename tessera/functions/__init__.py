"""Column expressions shared by the jobs."""

from tessera.functions.expressions import (
    calendar_date,
    finite_or_null,
    is_missing,
    iso_weekday,
    lifetime_value,
    parse_timestamp,
    per_mille,
    threshold_label,
)

__all__ = [
    "calendar_date",
    "finite_or_null",
    "is_missing",
    "iso_weekday",
    "lifetime_value",
    "parse_timestamp",
    "per_mille",
    "threshold_label",
]
