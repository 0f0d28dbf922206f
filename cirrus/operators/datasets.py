"""Training datasets: chronological splits, folds, multi-horizon training sets, feature table,
sequence windows, manifests and leakage audits.

Split bounds are global time quantiles. The exact variant uses ``percentile`` over hour
values, whose partial aggregation holds one counter per distinct hour, so it stays small at
any row count; the approximate variant uses a ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cirrus.config import SCALED_COLUMNS, TASKS, TEMPERATURE_HORIZONS, SplitConfig
from cirrus.functions.codes import task_encoding
from cirrus.functions.derived import calendar_columns, physical_columns
from cirrus.operators import features as FE
from cirrus.operators.asof import asof_provider_forecast
from cirrus.operators.targets import label_column, task_pairs, values_at_offsets, wide_targets
from cirrus.operators.windows import at_offset, chunk_window, finish, halo_chunks

KEY = ["location_id", "observation_time"]


def _split_label(us: Column, q1: Column, q2: Column) -> Column:
    return F.when(us <= q1, F.lit("train")).when(us <= q2, F.lit("validation")).otherwise(F.lit("test"))


def split_bounds(panel: DataFrame, cfg: SplitConfig = SplitConfig(), approximate: bool = False,
                 accuracy: int = 10_000) -> DataFrame:
    """One row with the two split quantiles of observation time, in microseconds."""
    us = F.unix_micros("observation_time")
    qs = F.array(F.lit(cfg.q1), F.lit(cfg.q2))
    q = F.percentile_approx(us, qs, accuracy) if approximate else F.percentile(us, qs)
    return panel.agg(q.alias("_q")).select(F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q2"))


def with_split(rows: DataFrame, panel: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """``rows`` with the ``split`` their hour has in ``panel``: a comparison with two bounds, not a join."""
    label = _split_label(F.unix_micros("observation_time"), F.col("_q1"), F.col("_q2"))
    return rows.crossJoin(F.broadcast(split_bounds(panel, cfg))).withColumn("split", label).drop("_q1", "_q2")


def chronological_split(panel: DataFrame, cfg: SplitConfig = SplitConfig(), approximate: bool = False) -> DataFrame:
    bounds = split_bounds(panel, cfg, approximate)
    rows = panel.select(*KEY).crossJoin(F.broadcast(bounds))
    split = _split_label(F.unix_micros("observation_time"), F.col("_q1"), F.col("_q2"))
    out = rows.withColumn("split", split)
    if approximate:
        return out.select(*KEY, "split", F.timestamp_micros(F.col("_q1").cast("long")).alias("q1"),
                          F.timestamp_micros(F.col("_q2").cast("long")).alias("q2"))
    return out.select(*KEY, "split")


def expanding_folds(panel: DataFrame, split: DataFrame, k: int = 2) -> DataFrame:
    """k expanding folds over the distinct training hours: test blocks are the last k runs of
    ``n // (k+1)`` hours, each trained on every earlier hour.

    Ranking runs over the distinct training hours, a small dimension (one row per hour of the
    data), never over the fact rows.
    """
    train = panel.select(*KEY).join(split.filter(F.col("split") == "train").select(*KEY), KEY, "left_semi")
    hours = train.select("observation_time").distinct()
    ranked = hours.withColumn("_rank", F.row_number().over(Window.orderBy("observation_time")))
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    folds = n.select(F.explode(F.sequence(F.lit(1), F.lit(k))).alias("fold"), "_n") \
        .withColumn("_size", (F.col("_n") / (k + 1)).cast("long")) \
        .withColumn("_lo", F.col("_n") - (F.lit(k) - F.col("fold") + 1) * F.col("_size") + 1) \
        .withColumn("_hi", F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_size"))
    roles = ranked.crossJoin(F.broadcast(folds)).withColumn(
        "role", F.when(F.col("_rank") < F.col("_lo"), F.lit("train"))
        .when(F.col("_rank") <= F.col("_hi"), F.lit("test"))).filter(F.col("role").isNotNull())
    return train.join(roles.select("observation_time", "fold", "role"), "observation_time").select(
        F.col("fold").cast("int").alias("fold"), "location_id", "observation_time", "role")


def labelled_hours(panel: DataFrame) -> DataFrame:
    """One row per station hour with its split and a label column per task and horizon."""
    return with_split(wide_targets(panel), panel)


def training_set(hours: DataFrame) -> DataFrame:
    """Every labelled (station hour, task, horizon) with its split, from ``labelled_hours``."""
    labels = F.array(*[F.struct(F.lit(t.name).alias("task"), F.lit(h).cast("int").alias("horizon_hours"),
                                F.col(label_column(t.name, h)).cast("double").alias("label")) for t in TASKS for h in t.horizons])
    return hours.select("location_id", "observation_time", "split", F.inline(labels)).filter(F.col("label").isNotNull()).select(
        "location_id", "observation_time", "task", "horizon_hours", "label", "split")


FEATURE_NAMES: tuple[str, ...] = (
    "hour", "day", "weekday", "day_of_year", "week", "month", "season",
    "hour_sin", "hour_cos", "doy_sin", "doy_cos",
    "apparent_filled", "dewpoint_depression", "feels_delta", "wind_dir_sin", "wind_dir_cos",
    *[f"temp_lag_{k}" for k in FE.TEMP_LAGS], *[f"{n}_lag_24" for n, _ in FE.DAILY_LAG_COLUMNS],
    *[f"{p}_{n}" for p, _, _, n in FE.ROLLING_SPECS],
    *[f"tendency_{k}" for k in FE.TENDENCY_STEPS],
    "provider_lead_hours", "provider_temperature_2m", "provider_relative_humidity_2m", "provider_precipitation",
    "provider_wind_speed_10m", "provider_pressure_msl", "provider_err_prev", "provider_bias_24", "provider_mae_24",
    "latitude", "longitude", "elevation",
    *[f"s_{c}" for c in SCALED_COLUMNS],
)


def provider_error_features(asof: DataFrame, panel: DataFrame) -> DataFrame:
    """Previous hour's provider error and its bias and MAE over the previous 24 full hours."""
    rows = asof.select(*KEY, "provider_temperature_2m").join(panel.select(*KEY, "temperature_2m"), KEY)
    rows = rows.withColumn("_err", F.col("provider_temperature_2m") - F.col("temperature_2m"))
    chunked = halo_chunks(rows.select(*KEY, "_err"), "observation_time", lookback=24)
    w = chunk_window(["location_id"])
    frame = w.rangeBetween(-24, -1)
    full = F.count("_err").over(frame) == 24
    out = chunked.select(*KEY, "_chunk", "_home", "_hour",
                         at_offset("_err", w, -1).alias("err_prev"),
                         F.when(full, F.avg("_err").over(frame)).alias("bias_24"),
                         F.when(full, F.avg(F.abs(F.col("_err"))).over(frame)).alias("mae_24"))
    return finish(out)


def feature_table(panel: DataFrame, forecasts: DataFrame, stations: DataFrame, stats: DataFrame, labelled: bool = False) -> DataFrame:
    """All model inputs per clean panel hour in one plan.

    Lags, rolling statistics, tendencies and provider error features share one chunked window
    (one shuffle and sort); calendar, physical and scaling columns are projections; the as-of
    provider join and station coordinates are joins on (station, hour) and station.
    ``labelled`` adds the labels of ``wide_targets``, looked up in the same window, as one array
    ``labels``: with a column each, rows would be too wide for Spark to generate code for.
    """
    pairs = task_pairs() if labelled else []
    asof = asof_provider_forecast(panel, forecasts)
    base = panel.join(asof, KEY, "left").withColumn(
        "_err", F.col("provider_temperature_2m") - F.col("temperature_2m"))
    lookups = [("temperature_2m", -k) for k in FE.TEMP_LAGS] + [(s, -24) for _, s in FE.DAILY_LAG_COLUMNS] \
        + [("pressure_msl", -k) for k in FE.TENDENCY_STEPS]
    chunked = halo_chunks(base, "observation_time", lookback=48, lookahead=max([h for *_, h in pairs], default=0))
    w = chunk_window(["location_id"])
    cols = [F.col(c) for c in base.columns]
    sources = sorted({src for _, src, _ in pairs})
    for ahead in sorted({h for *_, h in pairs}):
        cols.append(at_offset(F.array(*[F.col(src).cast("double") for src in sources]), w, ahead).alias(f"_row_{ahead}"))
    for src, off in sorted(set(lookups)):
        cols.append(at_offset(src, w, off).alias(f"_at_{src}_{-off}"))
    for prefix, src, stat, n in FE.ROLLING_SPECS:
        frame = w.rangeBetween(-n, -1)
        value = F.avg(src).over(frame) if stat == "mean" else F.stddev_samp(src).over(frame)
        cols.append(F.when(F.count(src).over(frame) == n, value).alias(f"{prefix}_{n}"))
    err_frame = w.rangeBetween(-24, -1)
    full = F.count("_err").over(err_frame) == 24
    cols += [at_offset("_err", w, -1).alias("provider_err_prev"),
             F.when(full, F.avg("_err").over(err_frame)).alias("provider_bias_24"),
             F.when(full, F.avg(F.abs(F.col("_err"))).over(err_frame)).alias("provider_mae_24")]
    windowed = finish(chunked.select(*cols, "_chunk", "_home", "_hour"))
    derived = {**calendar_columns("observation_time"), **physical_columns()}
    derived.update({f"temp_lag_{k}": F.col(f"_at_temperature_2m_{k}") for k in FE.TEMP_LAGS})
    derived.update({f"{n}_lag_24": F.col(f"_at_{s}_24") for n, s in FE.DAILY_LAG_COLUMNS})
    derived.update({f"tendency_{k}": F.col("pressure_msl") - F.col(f"_at_pressure_msl_{k}")
                    for k in FE.TENDENCY_STEPS})
    labels = {"labels": F.array(*[
        task_encoding(F.lit(name), F.col(f"_row_{h}")[sources.index(src)].cast(panel.schema[src].dataType)).cast("double")
        for name, src, h in pairs])} if labelled else {}
    enriched = windowed.select("*", *[c.alias(n) for n, c in {**derived, **labels}.items()])
    coords = stations.select("location_id", "latitude", "longitude", "elevation")
    with_coords = enriched.drop("latitude", "longitude", "elevation").join(coords, "location_id", "left") \
        .fillna(0.0, ["latitude", "longitude", "elevation"])
    scaled = FE.apply_standardize(with_coords, stats)
    keep = [*KEY, *[c for c in panel.columns if c not in KEY], "provider_issue_time", *FEATURE_NAMES, *labels]
    return scaled.select(*keep)


def sequence_windows(panel: DataFrame, stats: DataFrame, seq_len: int = 24, horizon: int = 24,
                     source: str = "temperature_2m") -> DataFrame:
    """Windows of ``seq_len`` consecutive hourly scaled feature rows per station, labelled by the
    target of the last row; incomplete windows and NULL labels are dropped."""
    scaled = FE.apply_standardize(panel, stats)
    vec = F.array(*[F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) for c in SCALED_COLUMNS])
    rows = scaled.select(*KEY, source, vec.alias("_vec"))
    chunked = halo_chunks(rows, "observation_time", lookback=seq_len - 1, lookahead=horizon)
    w = chunk_window(["location_id"])
    frame = w.rangeBetween(-(seq_len - 1), 0)
    seq = F.collect_list(F.struct(F.col("_hour").alias("h"), F.col("_vec").alias("v"))).over(frame)
    out = chunked.select(*KEY, "_chunk", "_home", "_hour", seq.alias("_seq"),
                         at_offset(source, w, horizon).alias("label"))
    done = finish(out).filter((F.size("_seq") == seq_len) & F.col("label").isNotNull())
    return done.select("location_id", F.col("observation_time").alias("end_time"),
                       F.transform(F.array_sort("_seq"), lambda x: x["v"]).alias("features"),
                       F.col("label").cast("double").alias("label"))


def climatology_forecast(panel: DataFrame, split: DataFrame, horizons: Sequence[int] = TEMPERATURE_HORIZONS,
                         column: str = "temperature_2m") -> DataFrame:
    """Mean training label by (hour, month) of the issue time, else the overall mean, per horizon."""
    wide, names = values_at_offsets(panel.select(*KEY, column), [(column, h) for h in horizons])
    arr = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon_hours"), F.col(names[(column, h)]).alias("label"))
                    for h in horizons])
    # Joined before each hour becomes a row per horizon, so the join moves hours only.
    long = wide.join(split.select(*KEY, "split"), KEY).select(*KEY, "split", F.inline(arr))
    long = long.withColumn("_hour", F.hour("observation_time")).withColumn("_month", F.month("observation_time"))
    train = long.filter((F.col("split") == "train") & F.col("label").isNotNull())
    cells = train.groupBy("horizon_hours", "_hour", "_month").agg(F.avg("label").alias("_cell"))
    overall = train.groupBy("horizon_hours").agg(F.avg("label").alias("_all"))
    out = long.join(F.broadcast(cells), ["horizon_hours", "_hour", "_month"], "left") \
        .join(F.broadcast(overall), "horizon_hours", "left")
    return out.select(*KEY, "horizon_hours", F.coalesce("_cell", "_all").alias("forecast"))


def label_leakage_audit(panel: DataFrame, split: DataFrame, horizons: Sequence[int] = TEMPERATURE_HORIZONS,
                        column: str = "temperature_2m") -> DataFrame:
    wide, names = values_at_offsets(panel.select(*KEY, column), [(column, h) for h in horizons])
    arr = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon_hours"), F.col(names[(column, h)]).alias("label"))
                    for h in horizons])
    long = wide.select(*KEY, F.inline(arr))
    per = long.groupBy("location_id", "horizon_hours").agg(
        F.max(F.when(F.col("label").isNotNull(), F.col("observation_time"))).alias("last_labeled"))
    ends = panel.groupBy("location_id").agg(F.max("observation_time").alias("data_end"))
    bounds = split_bounds(panel)
    fit = split.filter(F.col("split") == "train").agg(F.max("observation_time").alias("_fit_max"))
    scaler = fit.crossJoin(bounds).select(
        F.coalesce(F.unix_micros("_fit_max") > F.col("_q1"), F.lit(False)).alias("scaler_violation"))
    reach = F.unix_micros("last_labeled") + F.col("horizon_hours").cast("long") * 3_600_000_000
    limit = F.unix_micros("data_end") + 60_000_000
    out = per.join(ends, "location_id").crossJoin(F.broadcast(scaler))
    return out.select("location_id", "horizon_hours", "last_labeled", "data_end",
                      F.coalesce(reach > limit, F.lit(False)).alias("label_violation"), "scaler_violation")


NON_CAUSAL_PREFIXES = ("lead_", "future_")
DEFAULT_ISSUED_AT = datetime(2024, 12, 31, tzinfo=timezone.utc)


def feature_leakage_audit(features: DataFrame, issued_at: datetime = DEFAULT_ISSUED_AT) -> DataFrame:
    """Per station: rows after the issue time, forecasts issued after their row, bad column names."""
    bad = sum(1 for c in features.columns if c.lower().startswith(NON_CAUSAL_PREFIXES))
    agg = features.groupBy("location_id").agg(
        F.count_if(F.col("observation_time") > F.lit(issued_at)).alias("future_rows"),
        F.count_if(F.col("provider_issue_time") > F.col("observation_time")).alias("late_forecast_rows"))
    return agg.select("location_id", "future_rows", "late_forecast_rows", F.lit(bad).cast("int").alias("bad_columns"),
                      (F.col("future_rows") + F.col("late_forecast_rows") + F.lit(bad)).alias("violations"))


def assert_causal(features: DataFrame, issued_at: datetime = DEFAULT_ISSUED_AT) -> None:
    """Strict mode: raise when the feature table has any leakage violation."""
    bad = feature_leakage_audit(features, issued_at).filter(F.col("violations") > 0).limit(1).count()
    if bad:
        raise ValueError("feature table leaks information from after its issue time")



def dataset_manifest(hours: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per split its labelled rows, station hours and time bounds, with a content-derived dataset id.

    ``hours`` has one row per station hour, with its split and a label column per task and horizon, so
    hours are counted without a row for each of their labels. The id hashes a canonical JSON of split
    bounds, counts, tasks and feature names (never row values), built and hashed on the executors.
    """
    pairs = [(t.name, label_column(t.name, h)) for t in TASKS for h in t.horizons]
    n = sum(F.col(c).isNotNull().cast("long") for _, c in pairs)
    labelled = hours.withColumn("_n", n).filter(F.col("_n") > 0)
    any_label = {t.name: F.bool_or(F.coalesce(*[label_column(t.name, h) for h in t.horizons]).isNotNull()) for t in TASKS}
    per_split = labelled.groupBy("split").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("station_hours"),
        F.min("observation_time").alias("first_time"), F.max("observation_time").alias("last_time"))
    tasks = labelled.agg(F.sort_array(F.array_compact(F.array(*[F.when(found, F.lit(t)) for t, found in any_label.items()]))).alias("tasks"))
    summary = per_split.agg(F.sort_array(F.collect_list(F.struct(
        "split", "row_count", "station_hours",
        F.date_format("first_time", "yyyy-MM-dd'T'HH:mm:ss").alias("first_time"),
        F.date_format("last_time", "yyyy-MM-dd'T'HH:mm:ss").alias("last_time")))).alias("splits"))
    doc = summary.crossJoin(tasks).select(F.to_json(F.struct(
        F.array(*[F.lit(n) for n in feature_names]).alias("features"), "splits", "tasks")).alias("_json"))
    ident = doc.select(F.concat(F.lit("ds_"), F.substring(F.sha2("_json", 256), 1, 16)).alias("dataset_version_id"),
                       "_json")
    return per_split.crossJoin(F.broadcast(ident)).select(
        "split", "row_count", "station_hours", "first_time", "last_time", "dataset_version_id")


def feature_version_id(feature_names: Sequence[str] = FEATURE_NAMES) -> str:
    """'feat_' plus 16 hex digits of SHA-256 of the ordered feature list."""
    import hashlib
    import json

    digest = hashlib.sha256(json.dumps(list(feature_names)).encode("utf-8")).hexdigest()
    return f"feat_{digest[:16]}"
