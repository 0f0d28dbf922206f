"""Summaries of the panel and of provider forecast runs: rollups, outlooks and risk.

Per-run work is grouped by (station, provider, issue hour); a run holds at most a few hundred
valid hours, so every group is bounded however busy a station is. Per-station top-N uses
``row_number() <= n``, which Spark plans as a partial window-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import FORECAST_PROVIDER, HOURLY_COLUMNS, TASK_BY_NAME, TASKS
from cirrus.functions import codes as C
from cirrus.functions.derived import heat_risk, rain_risk, wind_risk

RUN = ["location_id", "provider", "issue_time"]
FORECAST_KEY = RUN + ["valid_time"]


def conform_forecasts(forecasts: DataFrame) -> DataFrame:
    cols = [C.nan_to_null(c).alias(c) if c in HOURLY_COLUMNS[:-1] else F.col(c) for c in forecasts.columns]
    return forecasts.select(*cols)


def forecast_hours(forecasts: DataFrame, min_lead_exclusive: float | None = 0.0,
                   max_lead: float | None = None, provider: str | None = None,
                   columns=HOURLY_COLUMNS) -> DataFrame:
    """One row per (run, valid hour): repeated fetches carry equal values, so keep one.

    Should copies ever disagree, the latest fetch wins. Only ``columns`` are carried, so the
    scan reads just the measures a job needs. The grouping key includes the valid hour, so the
    busy station's fetch bursts spread over many tasks; partial aggregation drops the copies
    before the shuffle.
    """
    keep = [*FORECAST_KEY, "fetched_at", "request_id", "lead_time_hours", *columns]
    rows = conform_forecasts(forecasts.select(*keep))
    if provider is not None:
        rows = rows.filter(F.col("provider") == provider)
    if min_lead_exclusive is not None:
        rows = rows.filter(F.col("lead_time_hours") > min_lead_exclusive)
    if max_lead is not None:
        rows = rows.filter(F.col("lead_time_hours") <= max_lead)
    payload = ["fetched_at", "request_id", "lead_time_hours", *columns]
    picked = rows.groupBy(*FORECAST_KEY).agg(F.max(F.struct(*[F.col(c) for c in payload])).alias("_r"))
    return picked.select(*FORECAST_KEY, *[F.col(f"_r.{c}").alias(c) for c in payload])


def first_forecast_hours(forecasts: DataFrame, hours: int = 24, columns=HOURLY_COLUMNS) -> DataFrame:
    """The first ``hours`` distinct valid times with a positive lead of every run."""
    rows = forecast_hours(forecasts, columns=columns)
    w = Window.partitionBy(*RUN).orderBy("valid_time")
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= hours).drop("_rank")


def hourly_outlook(forecasts: DataFrame, hours: int = 24) -> DataFrame:
    rows = forecast_hours(forecasts, 0.0, float(hours), columns=(
        "temperature_2m", "precipitation_probability", "wind_speed_10m", "precipitation", "wind_gusts_10m"))
    return rows.groupBy(*RUN).agg(
        F.count(F.lit(1)).cast("int").alias("n_hours"),
        F.avg("temperature_2m").alias("mean_temp"),
        F.avg("precipitation_probability").alias("mean_rain_prob"),
        F.avg("wind_speed_10m").alias("mean_wind"),
        F.sum("precipitation").alias("total_rain"),
        F.max("wind_gusts_10m").alias("max_gust"),
    )


def _earliest_max(value: str, at: str) -> Column:
    """``at`` of the largest ``value`` (ties to the earliest), NULL when every value is NULL."""
    order = F.struct(F.col(value), (-F.unix_micros(at)).alias("_neg"))
    return F.when(F.max(value).isNotNull(), F.max_by(F.col(at), order))


def rain_outlook(forecasts: DataFrame, hours: int = 24) -> DataFrame:
    rows = first_forecast_hours(forecasts, hours, columns=("precipitation_probability", "precipitation"))
    return rows.groupBy(*RUN).agg(
        (F.max("precipitation_probability") / 100.0).alias("max_prob"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("total_mm"),
        _earliest_max("precipitation", "valid_time").alias("peak_time"),
        F.max("precipitation").alias("peak_mm"),
        F.count_if(F.col("precipitation_probability") >= 40).cast("int").alias("wet_hours"),
    )


def wind_outlook(forecasts: DataFrame, hours: int = 24) -> DataFrame:
    rows = first_forecast_hours(forecasts, hours, columns=("wind_speed_10m", "wind_gusts_10m", "wind_direction_10m"))
    speeds = rows.groupBy(*RUN).agg(
        F.avg("wind_speed_10m").alias("mean_speed"),
        F.max("wind_speed_10m").alias("max_speed"),
        F.max("wind_gusts_10m").alias("max_gust"),
    )
    sectors = (rows.filter(F.col("wind_direction_10m").isNotNull())
               .withColumn("sector_index", C.compass_index("wind_direction_10m"))
               .groupBy(*RUN, "sector_index").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(*RUN).agg(F.max_by("sector_index", F.struct(F.col("_n"), -F.col("sector_index")))
                                  .alias("_prevailing")))
    return speeds.join(sectors, RUN, "left").select(
        *RUN, "mean_speed", "max_speed", "max_gust", C.compass_label("_prevailing").alias("prevailing"))


def risk_signals(forecasts: DataFrame, hours: int = 24) -> DataFrame:
    rows = forecast_hours(forecasts, 0.0, float(hours),
                          columns=("apparent_temperature", "precipitation", "wind_gusts_10m"))
    agg = rows.groupBy(*RUN).agg(
        F.max("apparent_temperature").alias("feels_like"),
        F.sum("precipitation").alias("rain_24h"),
        F.max("wind_gusts_10m").alias("gust"),
    )
    return agg.select(*RUN, "feels_like", "rain_24h", "gust",
                      heat_risk(F.col("feels_like")).alias("heat_risk"),
                      rain_risk(F.col("rain_24h")).alias("rain_risk"),
                      wind_risk(F.col("gust")).alias("wind_risk"))


def forecast_run_headers(forecasts: DataFrame) -> DataFrame:
    return forecasts.groupBy(*RUN).agg(
        F.count_distinct("request_id").alias("fetches"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("valid_time").alias("valid_hours"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
        F.max_by("request_id", F.struct("fetched_at", "request_id")).alias("request_id"),
        F.min("lead_time_hours").alias("min_lead"),
        F.max("lead_time_hours").alias("max_lead"),
    )


def daily_rollup(panel: DataFrame) -> DataFrame:
    return panel.groupBy("location_id", F.to_date("observation_time").alias("day")).agg(
        F.max("temperature_2m").alias("temp_max"),
        F.min("temperature_2m").alias("temp_min"),
        F.avg("temperature_2m").alias("temp_mean"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("rain_sum"),
        F.avg("relative_humidity_2m").alias("humidity_mean"),
        F.avg("wind_speed_10m").alias("wind_mean"),
        F.max("wind_speed_10m").alias("wind_max"),
        F.count(F.lit(1)).alias("hours"),
    )


def history_summary(daily: DataFrame, days: int = 7) -> DataFrame:
    w = Window.partitionBy("location_id").orderBy(F.col("day").desc())
    recent = daily.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= days)
    # Sums are compared at 1e-6 mm so that summation order cannot break a tie between days.
    wettest = F.max_by(F.col("day"), F.struct(F.round("rain_sum", 6), (-F.datediff("day", F.lit("1970-01-01")))))
    return recent.groupBy("location_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.avg("temp_mean").alias("mean_temp"),
        F.max("temp_max").alias("max_temp"),
        F.min("temp_min").alias("min_temp"),
        F.sum("rain_sum").alias("total_rain"),
        F.count_if(F.col("rain_sum") > 0.1).cast("int").alias("rainy_days"),
        F.avg("wind_mean").alias("mean_wind"),
        wettest.alias("wettest_date"),
        (F.max("humidity_mean") - F.min("humidity_mean")).alias("humidity_range"),
    )


def latest_observation(panel: DataFrame) -> DataFrame:
    cols = ["observation_time", "temperature_2m", "relative_humidity_2m", "precipitation", "pressure_msl",
            "wind_speed_10m", "wind_gusts_10m", "weather_code"]
    latest = panel.groupBy("location_id").agg(F.max_by(F.struct(*cols), "observation_time").alias("_r"))
    return latest.select("location_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def recent_observations(panel: DataFrame, n: int = 48) -> DataFrame:
    w = Window.partitionBy("location_id").orderBy(F.col("observation_time").desc())
    ranked = panel.withColumn("recency", F.row_number().over(w)).filter(F.col("recency") <= n)
    return ranked.select("location_id", "observation_time", "recency", "temperature_2m", "precipitation",
                         "wind_speed_10m")


def lead_bucket(lead: Column, buckets) -> Column:
    expr = None
    for label, lo, hi in buckets:
        cond = (lead > lo) & (lead <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def error_stats(err: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    ]


def provider_lead_errors(forecasts: DataFrame, panel: DataFrame, buckets) -> DataFrame:
    """Provider forecast errors against the clean panel by provider, lead bucket and variable."""
    variables = ("temperature_2m", "wind_speed_10m", "pressure_msl")
    fc = forecast_hours(forecasts, columns=variables).select(
        "location_id", "provider", F.col("valid_time").alias("observation_time"), "lead_time_hours",
        *[F.col(v).alias(f"f_{v}") for v in variables])
    obs = panel.select("location_id", "observation_time", *[F.col(v).alias(f"a_{v}") for v in variables])
    joined = fc.join(obs, ["location_id", "observation_time"]).withColumn(
        "bucket", lead_bucket(F.col("lead_time_hours"), buckets)).filter(F.col("bucket").isNotNull())
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(f"f_{v}").alias("f"), F.col(f"a_{v}").alias("a"))
                      for v in variables])
    long = joined.select("provider", "bucket", F.inline(pairs)).filter(
        F.col("f").isNotNull() & F.col("a").isNotNull())
    return long.groupBy("provider", "bucket", "variable").agg(*error_stats(F.col("f") - F.col("a")))


NEAREST_LEAD_TASKS = ("temperature", "wind_speed", "rain_occurrence", "wind_direction", "weather_condition")


def nearest_lead_forecast(forecasts: DataFrame, provider: str = FORECAST_PROVIDER,
                          tasks=NEAREST_LEAD_TASKS) -> DataFrame:
    """Fallback forecast per station, task and horizon from the newest run at the closest lead."""
    needed = sorted({TASK_BY_NAME[t].source for t in tasks} | {"precipitation_probability"})
    rows = forecast_hours(forecasts, None, None, provider, columns=needed)
    newest = rows.groupBy("location_id").agg(F.max("issue_time").alias("issue_time"))
    run = rows.join(newest, ["location_id", "issue_time"], "left_semi")
    spec = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(h).cast("int").alias("horizon_hours"))
                     for t in tasks for h in TASK_BY_NAME[t].horizons])
    value = F.when(F.col("task") == "rain_occurrence", F.col("precipitation_probability") / 100.0) \
        .when(F.col("task") == "wind_direction", C.compass_index("wind_direction_10m").cast("double")) \
        .when(F.col("task") == "weather_condition", C.condition_index("weather_code").cast("double"))
    for t in TASKS:
        if t.kind == "regression" and t.source in needed:
            value = value.when(F.col("task") == t.name, F.col(t.source).cast("double"))
    cand = run.select("location_id", "issue_time", "lead_time_hours", F.inline(spec), value.alias("forecast_value"))
    order = F.struct(F.abs(F.col("lead_time_hours") - F.col("horizon_hours")), F.col("lead_time_hours"))
    best = cand.groupBy("location_id", "task", "horizon_hours").agg(
        F.min_by(F.struct("issue_time", "lead_time_hours", "forecast_value"), order).alias("_r"))
    fv = F.col("_r.forecast_value")
    return best.select(
        "location_id", "task", "horizon_hours", F.col("_r.issue_time").alias("issue_time"),
        F.col("_r.lead_time_hours").alias("lead_time_hours"), fv.alias("forecast_value"),
        F.when(F.col("task") == "rain_occurrence", fv >= 0.45).alias("rain_flag"))


def resolve_horizons(stations: DataFrame, max_requested: int = 96, tasks=TASKS) -> DataFrame:
    """Closest supported horizon of every task for requested horizons 1..max (ties to the smaller)."""
    spec = F.array(*[F.struct(F.lit(t.name).alias("task"),
                              F.array(*[F.lit(h) for h in t.horizons]).alias("horizons")) for t in tasks])
    base = stations.select("location_id").distinct().select("location_id", F.inline(spec))
    req = base.withColumn("requested_hours", F.explode(F.sequence(F.lit(1), F.lit(max_requested))))
    closest = F.array_min(F.transform("horizons", lambda h: F.struct(
        F.abs(h - F.col("requested_hours")).alias("d"), h.alias("h"))))
    return req.select("location_id", "task", F.col("requested_hours").cast("int").alias("requested_hours"),
                      closest["h"].cast("int").alias("resolved_hours"))
