"""Builders for small made-up observation tables used by the unit and property tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cirrus.config import MEASURES
from cirrus.sources.tables import SCHEMAS

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def base_row(i: int) -> dict:
    """One hour of the 72-hour single-station frame: smooth, in range, no rain."""
    return {
        "temperature_2m": 20 + 0.3 * (i % 24),
        "relative_humidity_2m": 60.0 + i % 12,
        "dew_point_2m": 10 + 0.2 * (i % 24),
        "apparent_temperature": 21 + 0.3 * (i % 24),
        "precipitation": 0.0, "rain": 0.0, "showers": 0.0, "snowfall": 0.0,
        "precipitation_probability": 10.0,
        "pressure_msl": 1013.0, "surface_pressure": 1010.0, "cloud_cover": 50.0, "visibility": 20000.0,
        "wind_speed_10m": 5.0, "wind_direction_10m": 180.0, "wind_gusts_10m": 8.0,
        "weather_code": 1,
    }


def observation_rows(station: str, hours, provider: str = "reanalysis", start: datetime = T0,
                     overrides: dict | None = None, ingested_after: timedelta = timedelta(hours=1)) -> list[tuple]:
    """Rows in the stored observation layout for the given hour offsets of one station."""
    rows = []
    for i in hours:
        values = base_row(i)
        values.update((overrides or {}).get(i, {}))
        t = start + timedelta(hours=i)
        rows.append((station, provider, t, *[values[m] for m in MEASURES], values["weather_code"],
                     t + ingested_after))
    return rows


def observations(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS["observations"])
