"""Column expressions shared by the operators (all JVM-side, inside whole-stage codegen)."""

from quantlane.functions.columns import (
    chi2_upper_tail_even,
    day_key,
    epoch_day,
    make_names,
    parse_month,
    safe_corr,
    seeded_hash,
    trim_ws,
    utc_date,
    utc_hour,
    weekday,
    which_max,
)

__all__ = [
    "chi2_upper_tail_even",
    "day_key",
    "epoch_day",
    "make_names",
    "parse_month",
    "safe_corr",
    "seeded_hash",
    "trim_ws",
    "utc_date",
    "utc_hour",
    "weekday",
    "which_max",
]
