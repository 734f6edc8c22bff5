"""Column expressions: text folding, cell cleaning and date reading."""

from crimepanel.functions.cleaning import (
    clean_counts,
    clean_weights,
    first_count,
    month_from_name,
    reference_month,
    pick_value,
    row_value,
    sex_sum,
    split_place_name,
)
from crimepanel.functions.text import normalize_key, strip_ws

__all__ = [
    "clean_counts",
    "clean_weights",
    "first_count",
    "month_from_name",
    "normalize_key",
    "reference_month",
    "pick_value",
    "row_value",
    "sex_sum",
    "split_place_name",
    "strip_ws",
]
