"""Column expressions shared by the analyses (labels, stay parsing, flags, rates)."""

from carelens.functions.expressions import (
    code_label,
    expired_flag,
    is_valid_stay,
    numeric_stay,
    safe_ratio,
    top_coded_stay,
    trim_space,
)

__all__ = [
    "code_label",
    "expired_flag",
    "is_valid_stay",
    "numeric_stay",
    "safe_ratio",
    "top_coded_stay",
    "trim_space",
]
