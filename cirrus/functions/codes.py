"""Column expressions that encode weather values as categories.

All are native Catalyst expressions (``when`` chains, ``pmod``, ``element_at``) so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cirrus.config import COMPASS, CONDITIONS, RAIN_INTENSITY_BOUNDS, RAIN_THRESHOLD_MM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN and NULL both mean 'missing'; keep only NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def condition_index(code: Column | str) -> Column:
    """Weather code to condition index 0-7 (first matching rule); NULL code gives NULL."""
    c = _col(code)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == 0, 0)
        .when(c <= 2, 1)
        .when(c == 3, 2)
        .when(c.isin(45, 48), 3)
        .when(c.between(51, 57) | c.between(61, 65), 4)
        .when(c.between(66, 67) | c.between(80, 82), 5)
        .when(c.between(71, 77) | c.isin(85, 86), 6)
        .when(c >= 95, 7)
        .otherwise(2)
        .cast("int")
    )


def pick_label(index: Column | str, names: tuple[str, ...]) -> Column:
    """The name at a 0-based index; NULL or out-of-list indices give NULL.

    A ``when`` chain rather than ``element_at``: a NULL index must never select an element.
    """
    idx = _col(index).cast("int")
    expr = F.when(idx == 0, F.lit(names[0]))
    for i, name in enumerate(names[1:], start=1):
        expr = expr.when(idx == i, F.lit(name))
    return expr


def condition_label(code: Column | str) -> Column:
    """Condition name for a weather code; a NULL code reads as 'cloudy'."""
    return F.coalesce(pick_label(condition_index(code), CONDITIONS), F.lit("cloudy"))


def condition_name(index: Column | str) -> Column:
    """Name of a condition index (0-7)."""
    return pick_label(index, CONDITIONS)


def compass_index(degrees: Column | str) -> Column:
    """Sixteen-sector compass index of a direction in degrees; NULL stays NULL."""
    d = _col(degrees)
    return F.pmod(F.floor(F.pmod(d, F.lit(360.0)) / 22.5 + 0.5), F.lit(16)).cast("int")


def compass_label(index: Column | str) -> Column:
    return pick_label(index, COMPASS)


def rain_intensity(mm: Column | str) -> Column:
    """Rain intensity class of an hourly amount; NULL is no_rain."""
    c = _col(mm)
    expr = F.when(c.isNull(), F.lit("no_rain"))
    for name, upper in RAIN_INTENSITY_BOUNDS:
        expr = expr.when(c < upper, F.lit(name))
    return expr.otherwise(F.lit("very_heavy"))


def rain_flag(mm: Column | str) -> Column:
    """1.0 when the amount exceeds the rain threshold, 0.0 otherwise, NULL when unknown."""
    c = _col(mm)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise((c > RAIN_THRESHOLD_MM).cast("double"))


def weather_regime(code: Column | str, precipitation: Column | str, wind: Column | str,
                   temperature: Column | str) -> Column:
    """One regime per row by an ordered rule list; a comparison with NULL falls through.

    The rule order is deliberate: codes 63-67 match 'rainy' before 'heavy_rain'.
    """
    c, p, w, t = _col(code), _col(precipitation), _col(wind), _col(temperature)
    return (
        F.when(c <= 1, "clear")
        .when(c.between(2, 3), "cloudy")
        .when(c.between(51, 67), "rainy")
        .when(c.between(63, 67) | (p >= 7.5), "heavy_rain")
        .when(c.between(95, 99), "storm")
        .when(w >= 30, "high_wind")
        .when(t >= 40, "extreme_heat")
        .when(t <= 0, "cold")
        .otherwise("moderate")
    )


def task_encoding(task: Column | str, value: Column | str) -> Column:
    """Encode a raw source value the way a task's label is encoded."""
    tk, v = _col(task), _col(value)
    return (
        F.when(tk == "rain_occurrence", rain_flag(v))
        .when(tk == "wind_direction", compass_index(v).cast("double"))
        .when(tk == "weather_condition", condition_index(v).cast("double"))
        .otherwise(v.cast("double"))
    )
