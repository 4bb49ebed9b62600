"""Column expressions and per-record codecs."""

from fraudlake.functions.columns import (
    alert_id, epoch_ms, haversine_km, int_div, label01, log_amount, new_device, odd_hour,
    ratio_pct_half_up, risk_tier, safe_ratio, since_midnight, stable_hash, unit_hash,
    utc_date, utc_hour, utc_hour_start, utc_midnight_ms, utc_month_start,
)

__all__ = [
    "alert_id", "epoch_ms", "haversine_km", "int_div", "label01", "log_amount", "new_device",
    "odd_hour", "ratio_pct_half_up", "risk_tier", "safe_ratio", "since_midnight",
    "stable_hash", "unit_hash", "utc_date", "utc_hour", "utc_hour_start",
    "utc_midnight_ms", "utc_month_start",
]
