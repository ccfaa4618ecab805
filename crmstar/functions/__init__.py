"""Column-level building blocks shared by every model."""

from .columns import (
    NULL_KEY_TOKEN,
    audit_columns,
    cents_to_dollars,
    day_diff,
    flag,
    full_name,
    hour_diff,
    mean_of,
    pct,
    present,
    safe_divide,
    size_band,
    surrogate_key,
)

__all__ = [
    "NULL_KEY_TOKEN", "audit_columns", "cents_to_dollars", "day_diff", "flag", "full_name",
    "hour_diff", "mean_of", "pct", "present", "safe_divide", "size_band",
    "surrogate_key",
]
