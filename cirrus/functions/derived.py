"""Derived scalar columns: calendar, cyclic, physical, units and risk bands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cirrus.config import HEAT_BANDS, RAIN_BANDS, WIND_BANDS

MICROS_PER_HOUR = 3_600_000_000


def hour_index(ts: Column | str) -> Column:
    """Whole hours since the epoch; independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(MICROS_PER_HOUR)).cast("long")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def add_hours(ts: Column, hours: Column | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_micros(F.unix_micros(ts) + h.cast("long") * F.lit(MICROS_PER_HOUR))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """UTC calendar parts and cyclic encodings of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(c)
    doy = F.dayofyear(c)
    month = F.month(c)
    two_pi = 2.0 * math.pi
    return {
        "hour": hour.cast("int"),
        "day": F.dayofmonth(c).cast("int"),
        "weekday": F.weekday(c).cast("int"),
        "day_of_year": doy.cast("int"),
        "week": F.weekofyear(c).cast("int"),
        "month": month.cast("int"),
        "season": (F.pmod(month, F.lit(12)).cast("int") / 3).cast("int") + 1,
        "hour_sin": F.sin(F.lit(two_pi) * hour / 24.0),
        "hour_cos": F.cos(F.lit(two_pi) * hour / 24.0),
        "doy_sin": F.sin(F.lit(two_pi) * doy / 365.25),
        "doy_cos": F.cos(F.lit(two_pi) * doy / 365.25),
    }


def physical_columns() -> dict[str, Column]:
    t = F.col("temperature_2m")
    app = F.col("apparent_temperature")
    direction = F.radians(F.coalesce(F.col("wind_direction_10m"), F.lit(0.0)))
    return {
        "apparent_filled": F.coalesce(app, t),
        "dewpoint_depression": t - F.col("dew_point_2m"),
        "feels_delta": F.when(t.isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce(app - t, F.lit(0.0))),
        "wind_dir_sin": F.sin(direction),
        "wind_dir_cos": F.cos(direction),
    }


def filled_measures(display: bool = False) -> dict[str, Column]:
    """Measure fallbacks: apparent temperature falls back to temperature; with ``display`` also
    gusts to 1.35 x wind, surface pressure to sea-level pressure and dew point to
    ``T - (100 - RH) / 5``. The display rules are estimates for showing a value, never model input."""
    t, rh = F.col("temperature_2m"), F.col("relative_humidity_2m")
    out = {"apparent_temperature": F.coalesce(F.col("apparent_temperature"), t)}
    if display:
        out.update({
            "wind_gusts_10m": F.coalesce(F.col("wind_gusts_10m"), F.col("wind_speed_10m") * 1.35),
            "surface_pressure": F.coalesce(F.col("surface_pressure"), F.col("pressure_msl")),
            "dew_point_2m": F.coalesce(F.col("dew_point_2m"), t - (F.lit(100.0) - rh) / 5.0),
        })
    return out


def unit_columns() -> dict[str, Column]:
    """Imperial and SI display units of the main measures."""
    return {
        "temperature_f": F.col("temperature_2m") * 9.0 / 5.0 + 32.0,
        "wind_mph": F.col("wind_speed_10m") * 0.621371,
        "wind_ms": F.col("wind_speed_10m") / 3.6,
        "gust_mph": F.col("wind_gusts_10m") * 0.621371,
        "pressure_inhg": F.col("pressure_msl") * 0.02953,
    }


def band(value: Column, bands: tuple[tuple[str, float], ...], floor_label: str = "minimal") -> Column:
    """The highest band whose inclusive lower bound is reached; NULL or none gives the floor."""
    expr = F.when(value.isNull(), F.lit(floor_label))
    for name, lower in bands:
        expr = expr.when(value >= lower, F.lit(name))
    return expr.otherwise(F.lit(floor_label))


def heat_risk(feels_like: Column) -> Column:
    return band(feels_like, HEAT_BANDS)


def rain_risk(rain_24h: Column) -> Column:
    return band(rain_24h, RAIN_BANDS)


def wind_risk(gust: Column) -> Column:
    return band(gust, WIND_BANDS)


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals of the decimal value, ties to even."""
    return F.bround(value, digits)
