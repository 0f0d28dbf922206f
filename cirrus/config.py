"""Frozen domain configuration: measures, physical ranges, forecast tasks and thresholds.

Everything a job needs to know about the weather domain lives here so that operators stay
generic over keys and columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

STATION = "location_id"
PROVIDER = "provider"
OBS_TIME = "observation_time"

# The 16 canonical hourly measures, in canonical column order.
MEASURES: tuple[str, ...] = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "showers",
    "snowfall",
    "precipitation_probability",
    "pressure_msl",
    "surface_pressure",
    "cloud_cover",
    "visibility",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
)
WEATHER_CODE = "weather_code"
HOURLY_COLUMNS: tuple[str, ...] = MEASURES + (WEATHER_CODE,)

# Inclusive physical ranges per measure, in the order failing columns are reported.
VALID_RANGES: tuple[tuple[str, float, float], ...] = (
    ("relative_humidity_2m", 0.0, 100.0),
    ("precipitation_probability", 0.0, 100.0),
    ("cloud_cover", 0.0, 100.0),
    ("precipitation", 0.0, 600.0),
    ("rain", 0.0, 600.0),
    ("showers", 0.0, 600.0),
    ("snowfall", 0.0, 300.0),
    ("wind_speed_10m", 0.0, 150.0),
    ("wind_gusts_10m", 0.0, 200.0),
    ("wind_direction_10m", 0.0, 360.0),
    ("pressure_msl", 870.0, 1085.0),
    ("surface_pressure", 400.0, 1100.0),
    ("visibility", 0.0, 100000.0),
    ("temperature_2m", -90.0, 60.0),
    ("dew_point_2m", -100.0, 40.0),
    ("apparent_temperature", -100.0, 70.0),
)

DEFAULT_PROVIDER = "reanalysis"
FORECAST_PROVIDER = "globalmodel"

MAX_MISSING_FRACTION = 0.50
MAX_GAP_HOURS = 24
RAIN_THRESHOLD_MM = 0.2


@dataclass(frozen=True)
class Task:
    name: str
    source: str
    kind: str  # regression, binary or multiclass
    horizons: tuple[int, ...]
    classes: int = 0


# Forecast tasks: name, source column, kind and supported horizons in hours.
TASKS: tuple[Task, ...] = (
    Task("temperature", "temperature_2m", "regression", (1, 3, 6, 12, 24, 48, 72)),
    Task("apparent_temperature", "apparent_temperature", "regression", (1, 6, 24)),
    Task("humidity", "relative_humidity_2m", "regression", (6, 12, 24)),
    Task("dew_point", "dew_point_2m", "regression", (6, 24)),
    Task("pressure", "pressure_msl", "regression", (6, 24)),
    Task("surface_pressure", "surface_pressure", "regression", (24,)),
    Task("cloud_cover", "cloud_cover", "regression", (6, 12, 24)),
    Task("visibility", "visibility", "regression", (6,)),
    Task("precipitation_amount", "precipitation", "regression", (1, 6, 24)),
    Task("rain_occurrence", "precipitation", "binary", (1, 3, 6, 12, 24)),
    Task("precipitation_probability", "precipitation_probability", "regression", (1, 6, 24)),
    Task("wind_speed", "wind_speed_10m", "regression", (1, 6, 24, 48)),
    Task("wind_gusts", "wind_gusts_10m", "regression", (1, 6, 24)),
    Task("wind_direction", "wind_direction_10m", "multiclass", (1, 6, 24), classes=16),
    Task("weather_condition", "weather_code", "multiclass", (1, 6, 24), classes=8),
)
TASK_BY_NAME = {t.name: t for t in TASKS}
TASK_NAMES: tuple[str, ...] = tuple(t.name for t in TASKS)
REGRESSION_TASKS: tuple[str, ...] = tuple(t.name for t in TASKS if t.kind == "regression")
CLASS_TASKS: tuple[str, ...] = ("wind_direction", "weather_condition")
TASK_HORIZON_PAIRS: tuple[tuple[str, int], ...] = tuple((t.name, h) for t in TASKS for h in t.horizons)

TEMPERATURE_HORIZONS: tuple[int, ...] = TASK_BY_NAME["temperature"].horizons
TIMELINE_HORIZONS: tuple[int, ...] = (1, 3, 6, 12, 24, 48, 72)

# Weather condition labels; the list position is the condition index.
CONDITIONS: tuple[str, ...] = (
    "clear", "partly_cloudy", "cloudy", "fog", "rain", "heavy_rain", "snow", "thunderstorm",
)
# Sixteen compass sectors clockwise from north; the list position is the sector index.
COMPASS: tuple[str, ...] = (
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
)

# Rain intensity upper bounds in mm (exclusive) for no_rain, light, moderate, heavy; above is very_heavy.
RAIN_INTENSITY_BOUNDS: tuple[tuple[str, float], ...] = (
    ("no_rain", 0.2), ("light", 2.5), ("moderate", 7.5), ("heavy", 64.5),
)

# Risk bands, highest first: (band, inclusive lower bound).
HEAT_BANDS: tuple[tuple[str, float], ...] = (("extreme", 45.0), ("high", 40.0), ("elevated", 35.0))
RAIN_BANDS: tuple[tuple[str, float], ...] = (
    ("extreme", 120.0), ("high", 60.0), ("medium", 15.0), ("low", 2.5),
)
WIND_BANDS: tuple[tuple[str, float], ...] = (("high", 75.0), ("medium", 50.0), ("low", 30.0))

# Nine measures that are z-scored for models and sequence windows, in scaling order.
SCALED_COLUMNS: tuple[str, ...] = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "pressure_msl",
    "cloud_cover",
    "wind_speed_10m",
    "wind_gusts_10m",
)

# Measures compared between the latest week and earlier history.
DRIFT_FEATURES: tuple[str, ...] = ("temperature_2m", "relative_humidity_2m", "pressure_msl", "wind_speed_10m")
DRIFT_CURRENT_ROWS = 168
PSI_THRESHOLD = 0.25
PSI_WARNING = 0.15
KS_ALPHA = 0.05

# Provider forecast measures carried by the as-of join.
PROVIDER_MEASURES: tuple[str, ...] = (
    "temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "pressure_msl",
)

# Lead buckets for verification errors: (label, exclusive lower, inclusive upper).
VERIFICATION_BUCKETS: tuple[tuple[str, float, float], ...] = (
    ("(0,2]", 0.0, 2.0), ("(2,12]", 2.0, 12.0), ("(12,30]", 12.0, 30.0),
    ("(30,54]", 30.0, 54.0), ("(54,120]", 54.0, 120.0),
)
PROVIDER_BUCKETS: tuple[tuple[str, float, float], ...] = VERIFICATION_BUCKETS + (("(120,192]", 120.0, 192.0),)


@dataclass(frozen=True)
class GateConfig:
    """Quality gate limits for a registered model version."""

    max_mase: float = 5.0
    min_skill: float = 0.0
    must_beat_persistence: bool = False
    min_pr_auc: float = 0.05
    min_accuracy: float = 0.15


@dataclass(frozen=True)
class SplitConfig:
    train: float = 0.70
    validation: float = 0.15

    @property
    def q1(self) -> float:
        return self.train

    @property
    def q2(self) -> float:
        return self.train + self.validation


@dataclass(frozen=True)
class AlertConfig:
    cooldown_minutes: int = 30
    # Longest part of a burst of alert requests that one task takes, in cooldowns.
    chunk_cooldowns: int = 48
    confirm_drift_events: int = 2
    retrain_interval_seconds: int = 86_400
    stale_hours: int = 24
    health_tolerance: float = 1.5
    severities: dict = field(default_factory=lambda: {
        "data_drift": "WARNING",
        "stale_data": "WARNING",
        "provider_failure": "CRITICAL",
        "performance_degradation": "CRITICAL",
    })
