"""Column-level helpers: date arithmetic, truncating division, rounding, text and band rules."""

from starmetrics.functions.columns import (
    concat_null_empty,
    div_trunc,
    first_of_month,
    first_of_year,
    in_list_or_all,
    int_mean,
    months_between_boundaries,
    percent_label,
    round_half_away,
    round_half_even,
    safe_ratio,
    years_between_boundaries,
)
from starmetrics.functions.rules import DEFAULT_RULES, AgeRule, CostRule, CustomerRule, ProductRule, Rules

__all__ = [
    "DEFAULT_RULES",
    "AgeRule",
    "CostRule",
    "CustomerRule",
    "ProductRule",
    "Rules",
    "concat_null_empty",
    "div_trunc",
    "first_of_month",
    "first_of_year",
    "in_list_or_all",
    "int_mean",
    "months_between_boundaries",
    "percent_label",
    "round_half_away",
    "round_half_even",
    "safe_ratio",
    "years_between_boundaries",
]
