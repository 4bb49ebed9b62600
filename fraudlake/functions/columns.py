"""Column expressions shared by batch and streaming jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Calendar helpers work on epoch arithmetic and therefore give
UTC dates and hours whatever the session time zone is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- calendar
def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp (truncating sub-millisecond digits)."""
    return F.unix_millis(col(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_millis(F.floor(F.unix_millis(col(ts)) / F.lit(MS_PER_HOUR)) * MS_PER_HOUR)


def utc_month_start(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight_ms(day: str | _dt.date) -> int:
    """Epoch milliseconds of midnight UTC at the start of ``day``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp() * 1000)


def since_midnight(day: str | _dt.date, days: int) -> Column:
    """Timestamp literal of midnight UTC ``days`` days before ``day``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.timestamp_millis(F.lit(utc_midnight_ms(day - _dt.timedelta(days=days))))


# ---------------------------------------------------------------- hashing
def stable_hash(salt: str, key: str | Column) -> Column:
    """H(salt, key): the first 8 hex digits of md5(salt + ':' + key) as a bigint.

    Deterministic across runs and partitionings, so samples and injected
    patterns can be reproduced exactly.
    """
    text = F.concat(F.lit(salt), F.lit(":"), col(key))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(salt: str, key: str | Column) -> Column:
    """A uniform number in [0, 1) drawn from ``stable_hash``."""
    return stable_hash(salt, key) / F.lit(float(1 << 32))


# ---------------------------------------------------------------- numbers
def ratio_pct_half_up(num: str | Column, den: str | Column, decimals: int) -> Column:
    """100 * num / den rounded half up to ``decimals`` places from the exact ratio.

    Integer arithmetic avoids the double rounding a float or a scale-limited
    decimal quotient would bring; a zero denominator gives null.
    """
    num, den = col(num).cast("decimal(38,0)"), col(den).cast("decimal(38,0)")
    scale = 10 ** decimals
    a = F.lit(200 * scale).cast("decimal(38,0)") * num + den
    b = F.lit(2).cast("decimal(38,0)") * den
    # floor(a / b) for a >= 0, b > 0, as an exact integer division
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(den > 0, q.cast("double") / F.lit(float(scale)))


def int_div(a: str | Column, b: str | Column) -> Column:
    """floor(a / b) for non-negative integers, exact at any magnitude."""
    a, b = col(a).cast("decimal(38,0)"), col(b).cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is zero."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def log_amount(amount: str | Column) -> Column:
    """Natural log of (amount + 1)."""
    return F.log1p(col(amount).cast("double"))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km with R = 6371.0; null when a position is null.

    The asin argument is capped at 1 so antipodal points give about
    20,015.09 km rather than NaN.
    """
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = F.radians(col(lat2) - col(lat1))
    dlam = F.radians(col(lon2) - col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    root = F.sqrt(a)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(capped)


def new_device(device_id: str | Column, marker: str = "NUEVO") -> Column:
    """1 when the device id contains the marker (case-sensitive), else 0, also for null."""
    return F.when(col(device_id).contains(marker), 1).otherwise(0).cast("int")


def odd_hour(ts: str | Column, first: int = 0, last: int = 5) -> Column:
    """1 when the UTC hour lies in [first, last], else 0."""
    return F.when(utc_hour(ts).between(first, last), 1).otherwise(0).cast("int")


# Risk tiers of an alert, on its probability rounded to 4 decimals.
TIER_HIGH, TIER_MEDIUM, TIER_LOW = "ALTO", "MEDIO", "BAJO"


def risk_tier(p: str | Column, high: float = 0.85, medium: float = 0.70) -> Column:
    p = col(p)
    return (F.when(p >= high, F.lit(TIER_HIGH))
            .when(p >= medium, F.lit(TIER_MEDIUM))
            .otherwise(F.lit(TIER_LOW)))


def alert_id(txn_id: str | Column) -> Column:
    """Alert id derived from the transaction id only, so a replay gives the same id."""
    return F.concat(F.lit("ALR-"), F.md5(F.concat(F.lit("alert:"), col(txn_id))))


def label01(is_fraud: str | Column) -> Column:
    """The fraud label as 1/0 (null stays null)."""
    return col(is_fraud).cast("int")
