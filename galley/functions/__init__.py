"""Scalar column functions: unit and currency conversions, stamps, SQL functions."""

from galley.functions.money import (
    round_half_away,
    salary_fixed_rate,
    salary_rounded_rate,
    to_whole_number,
)
from galley.functions.registry import call_by_name, register_sql_functions
from galley.functions.stamps import audit_timestamp, batch_stamps
from galley.functions.units import fahrenheit_to_celsius, inch_to_millimeter

__all__ = [
    "audit_timestamp",
    "batch_stamps",
    "call_by_name",
    "fahrenheit_to_celsius",
    "inch_to_millimeter",
    "register_sql_functions",
    "round_half_away",
    "salary_fixed_rate",
    "salary_rounded_rate",
    "to_whole_number",
]
