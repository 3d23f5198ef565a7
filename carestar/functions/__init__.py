"""Column expressions shared by the loads and reports (all built-in, codegen-friendly)."""

from carestar.functions.columns import (
    add_days,
    age_years,
    date_key,
    default_zero,
    full_name,
    inpatient_flag,
    length_of_stay,
    month_name,
    truncate_to_date,
    year_month,
)

__all__ = [
    "add_days", "age_years", "date_key", "default_zero", "full_name", "inpatient_flag",
    "length_of_stay", "month_name", "truncate_to_date", "year_month",
]
